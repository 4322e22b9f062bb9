"""Byte-level BPE encoding and decoding in SQL, run by an embedded DuckDB inside each task.

Each word is represented as one row per token position. A recursive query joins these rows to the merge table and merges
each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding is an ordered aggregation.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain, count, islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from boxframe.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    flat_lists,
    concat_ranges,
    to_list_array,
    bounds_to_segment_ids,
    make_text_udf,
)
from boxframe.llm.vocabularies import BYTE_LEVEL_PATTERN, read_ranks
from boxframe.workers import WorkerCache

_MAX_KNOWN_WORDS = 600_000
_TOKENS_PER_QUERY = 1 << 18
_WINDOW_BYTES, _WINDOW_STRIDE = 128, 96
_NEVER_ASSIGNED = "\U0010ffff"

MERGE_TABLE = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS next_token, whole.id AS merged
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each word's best pair is packed into one integer: rank in the high 32 bits, position in the low 32 bits.
MERGE_TO_FIXPOINT = """
WITH RECURSIVE tokens(word, position, token, next_token, finished) AS (
    SELECT word, position, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH best_pairs AS (
            SELECT word, min((merged::BIGINT << 32) + position) AS pair
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT finished
            GROUP BY word
        ), contractions AS (
            SELECT word, (pair >> 32)::INTEGER AS merged, (pair & 4294967295)::INTEGER AS place FROM best_pairs
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN merged ELSE token END,
               CASE WHEN position = place - 1 THEN merged ELSE next_token END,
               place IS NULL
        FROM tokens LEFT JOIN contractions USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM tokens WHERE finished ORDER BY word, position
"""

JOIN_TOKENS = """
SELECT document, unhex(string_agg(hex, '' ORDER BY position)) AS content, count(*) AS n_known
FROM document_tokens JOIN vocabulary USING (id)
GROUP BY document
ORDER BY document
"""


def encode(
    docs: DataFrame,
    ranks_file: str,
    text: str = "text",
    output: str = "ids",
    pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Add the token ids of each full text, matching `tiktoken` without special tokens. Requires no shuffle.

    Each match of `pattern` is encoded independently. Null and empty texts have no ids; duplicate rows are each encoded.
    Empty input produces empty output, and an existing `output` column is overwritten.
    """
    tokenizer = WorkerCache(docs.sparkSession, BpeTokenizer(ranks_file, pattern))
    return docs.withColumn(
        output,
        make_text_udf(lambda texts: tokenizer.value.encode(texts), "array<int>")(text),
    )


def decode(
    docs: DataFrame, ranks_file: str, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add the decoded bytes of each id list: empty for a null or empty list, null if any id is unknown."""
    tokenizer = WorkerCache(docs.sparkSession, BpeTokenizer(ranks_file))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return tokenizer.value.decode(id_lists)

    return docs.withColumn(output, arrow_udf(decode_batch, "binary")(ids))


def round_trip(
    docs: DataFrame,
    ranks_file: str,
    text: str = "text",
    pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Add `ids` and `decoded`, equivalent to `encode` followed by `decode` but in a single Python UDF."""
    tokenizer = WorkerCache(docs.sparkSession, BpeTokenizer(ranks_file, pattern))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.value.decode(ids)], ["ids", "decoded"]
        )

    result = make_text_udf(
        encode_and_decode, "ids array<int>, decoded binary", 2 * CHUNK_BYTES
    )(text)
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _find_unsupported_characters() -> str:
    """Return the letters and numbers that `regex` recognizes but the Unicode tables of `tiktoken` do not yet have."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(regex.findall(pattern + "+", all_chars))
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars)
            - set(encoding.decode(encoding.encode_ordinary(regex_chars)))
        )
    )


class _PreTokenizer:
    """Splits texts into pattern matches, treating characters as unassigned wherever `tiktoken` does."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._unassigned = f"[{_find_unsupported_characters()}{_NEVER_ASSIGNED}]"

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        texts = texts.fill_null("")
        masked_texts = pc.replace_substring_regex(
            texts, self._unassigned, _NEVER_ASSIGNED
        )
        for text, masked in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if text == masked:
                yield self._pattern.findall(text, concurrent=False)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked)
                ]


class BpeTokenizer:
    """Tokenizer for one vocabulary. Each worker has its own in-memory database and bounded cache of encoded words."""

    def __init__(self, ranks_file: str, pattern: str = BYTE_LEVEL_PATTERN):
        ranks = read_ranks(ranks_file)
        self._vocabulary = pa.table(
            {
                "id": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            }
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_bytes = {rank: len(token) for token, rank in ranks.items()}
        self._splitter = _PreTokenizer(pattern)
        self._database = self._word_numbers = None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._word_numbers is None or len(self._word_numbers) > _MAX_KNOWN_WORDS:
            self._word_numbers = defaultdict(count().__next__)
            self._word_tokens, self._word_bounds = np.zeros(0, np.int32), np.zeros(
                1, np.int64
            )
        get_word_id = self._word_numbers.__getitem__
        word_ids_by_text = [
            list(map(get_word_id, words)) for words in self._splitter.split(texts)
        ]
        self._encode_new_words()
        word_ids = np.fromiter(chain.from_iterable(word_ids_by_text), np.int64)
        starts = self._word_bounds.take(word_ids)
        lengths = self._word_bounds.take(word_ids + 1) - starts
        text_bounds = lengths_to_bounds(lengths)[
            lengths_to_bounds([len(ids) for ids in word_ids_by_text])
        ]
        return to_list_array(
            self._word_tokens.take(concat_ranges(starts, lengths)), text_bounds
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        bounds = flat_lists(id_lists)[1]
        contents, (sizes, n_known) = [np.zeros(0, np.uint8)], np.zeros(
            (2, len(id_lists)), np.int64
        )
        for start in range(0, len(ids), _TOKENS_PER_QUERY):
            chunk = ids[start : start + _TOKENS_PER_QUERY]
            doc_ids = bounds_to_segment_ids(
                bounds.clip(start, start + len(chunk))
            ).astype(np.int32)
            rows = pa.table(
                {
                    "document": doc_ids,
                    "position": np.arange(len(chunk), dtype=np.int32),
                    "id": chunk,
                }
            )
            joined = self._query(JOIN_TOKENS, "document_tokens", rows)
            content, content_bounds = flatten_bytes(joined["content"].combine_chunks())
            contents.append(content)
            sizes[joined["document"].to_numpy()] += np.diff(content_bounds)
            n_known[joined["document"].to_numpy()] += joined["n_known"].to_numpy()
        decoded = to_binary_array(np.concatenate(contents), lengths_to_bounds(sizes))
        return decoded.take(
            pa.array(np.arange(len(id_lists)), mask=n_known != np.diff(bounds))
        )

    def _encode_new_words(self) -> None:
        n_new = len(self._word_numbers) - (len(self._word_bounds) - 1)
        words = [word.encode() for word in islice(reversed(self._word_numbers), n_new)][
            ::-1
        ]
        tokens, bounds = self._merge(
            [word if len(word) <= _WINDOW_BYTES else b"" for word in words]
        )
        lengths = np.diff(bounds)
        if len(long_idx := np.flatnonzero(lengths == 0)):
            spliced = self._merge_in_windows([words[i] for i in long_idx])
            lengths[long_idx] = list(map(len, spliced))
            tokens = np.insert(
                tokens,
                np.repeat(bounds[long_idx], lengths[long_idx]),
                np.concatenate(spliced),
            )
        self._word_bounds = np.append(
            self._word_bounds, len(self._word_tokens) + np.cumsum(lengths)
        )
        self._word_tokens = np.append(self._word_tokens, tokens)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the concatenated token ids with per-word bounds."""
        data, bounds = flatten_bytes(pa.array(words, pa.large_binary()))
        word_ids = bounds_to_segment_ids(bounds)
        token_ids = self._byte_ids.take(data)
        rows = {
            "word": word_ids.astype(np.int32),
            "position": (np.arange(len(data)) - bounds[word_ids]).astype(np.int32),
            "token": token_ids,
            "next_token": np.where(
                np.diff(word_ids, append=len(words)) == 0, np.roll(token_ids, -1), -1
            ),
        }
        merged = self._query(MERGE_TO_FIXPOINT, "word_bytes", pa.table(rows))
        return merged["token"].to_numpy(), lengths_to_bounds(
            np.bincount(merged["word"].to_numpy(), minlength=len(words))
        )

    def _merge_in_windows(self, words: list[bytes]) -> list[list[int]]:
        """Encode long words as overlapping windows batched into one query, since each merge costs a recursion step."""
        window_cache = {}
        tokens_by_word = [[] for _ in words]
        pending = {
            word[i : i + _WINDOW_BYTES]
            for word in words
            for i in range(0, len(word), _WINDOW_STRIDE)
        }
        splicers = [
            self._splice(word, window_cache, tokens)
            for word, tokens in zip(words, tokens_by_word)
        ]
        while windows := list(pending):
            ids, bounds = self._merge(windows)
            window_cache.update(zip(windows, np.split(ids, bounds[1:-1])))
            requests = {
                splicer: window
                for splicer in splicers
                if (window := next(splicer, None))
            }
            splicers, pending = list(requests), set(requests.values())
        return [[token for _, token in tokens] for tokens in tokens_by_word]

    def _splice(
        self,
        word: bytes,
        window_cache: dict[bytes, np.ndarray],
        tokens: list[tuple[int, int]],
    ) -> Iterator[bytes]:
        """Fill `tokens` with the word's (offset, id) pairs, yielding windows the caller must first add to the cache.

        A token sequence is the word's encoding if every adjacent pair re-encodes to itself. Two encodings can therefore
        be spliced at a token they share at the same offset. A window with no shared token is extended backwards.
        """
        for start in range(0, len(word), _WINDOW_STRIDE):
            end = start + _WINDOW_BYTES
            first_idx = bisect_left(tokens, (start,))
            lookback = 1
            while True:
                if (window := word[start:end]) not in window_cache:
                    yield window
                ids = window_cache[window].tolist()
                window_tokens = list(
                    zip(accumulate(map(self._token_bytes.get, ids), initial=start), ids)
                )
                if (
                    common := set(window_tokens) & set(tokens[first_idx:])
                ) or not start:
                    break
                first_idx = max(first_idx - lookback, 0)
                lookback = 2 * lookback
                start = tokens[first_idx][0]
            splice_point = min(common) if start else (0,)
            tokens[bisect_left(tokens, splice_point) :] = window_tokens[
                bisect_left(window_tokens, splice_point) :
            ]

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        if self._database is None:
            self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
            self._database.from_arrow(self._vocabulary).create("vocabulary")
            self._database.execute(MERGE_TABLE)
        return self._database.register(name, rows).sql(sql).to_arrow_table()
