import random
import re

from boxframe.frames import create_local_dataframe
from boxframe.llm.text_columns import WORD, count_words, split_into_words


def test_splits_words_on_ascii_whitespace_only(spark):
    rng = random.Random(1)
    characters = "ab é🙂\t\n\v\f\r\x00\x08\x0e\x1c\x85\xa0\u2028\u3000"
    texts = [
        None,
        "",
        " ",
        "a",
        *("".join(rng.choices(characters, k=n % 40)) for n in range(400)),
    ]
    texts_df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    for text, words, n_words in texts_df.select(
        "text", split_into_words("text"), count_words("text")
    ).collect():
        assert words == re.findall(WORD, text or "") and n_words == len(words)
