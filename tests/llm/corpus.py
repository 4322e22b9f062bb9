"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boxframe.frames import create_local_dataframe

_SYLLABLES = "an ba co de el fi go hu in jo ka lu mé ño or pa qu ra si tü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "\t\n \r\n",
    "It's they're we'll I'd 're 'ra ''ve 'l 'lL x'S' '",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ Å e\u0301 \u1100\u1161\u11a8",
    "日本語のテキスト 🙂🙂 ½ ٣٤ 12345 3.14",
    "one\u00a0two\u2003three\u0085four\x1cfive\x00six\ufeff",
    "before<|endoftext|>after <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
    "spaces   between\n\n\n  lines  \n ",
    "a" * 700,
    "ha" * 301 + "!" * 333,
    "twice",
    "twice",
]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words))


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    return create_local_dataframe(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(n_partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, to test for collisions with an operator's internal columns."""
    return df.withColumns({name: lit(name) for name in ("row", "a.b", *names)})


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in df.collect()}
