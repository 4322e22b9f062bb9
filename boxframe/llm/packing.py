"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Chunks of equal length are interchangeable, as are sequences with equal free space. The packing plan for the whole
corpus can therefore be computed from the histogram of chunk lengths, whose size depends only on the capacity. Each
chunk is then assigned a position from its rank among the chunks of the same length.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from boxframe.frames import materialize, materialize_compact, create_local_dataframe
from boxframe.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_segment_ids,
    text_batches,
)
from boxframe.llm.vocabularies import BYTE_LEVEL_PATTERN, unicode_to_bytes, chunk_text
from boxframe.session import shuffle_partitions
from boxframe.workers import WorkerCache

_SECTION_CHARS = 50_000
# Outside these stable Unicode blocks, `tiktoken` and `tokenizers` may classify letters and numbers differently.
_UNSTABLE_UNICODE_PATTERN = re.compile(
    "[^\x00-\u052f\u1e00-\u1eff\u2000-\u2064\u20ac\u2122\u3000-\u303f\u4e00-\u9fa5]"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_token_id`, and split only documents longer than `capacity`.

    Returns doc_id, piece (0-based chunk index), start, length and ids (little-endian uint32). Every chunk except a
    document's first is full. A null or empty text yields one chunk containing `eos_token_id`. Rows with a null or
    duplicate doc_id are processed normally, and extra columns are ignored. Empty input returns no chunks.
    """
    encoder = WorkerCache(docs.sparkSession, _Encoder(tokenizer_file))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            encoded = [
                encoder.value.encode(text or "", eos_token_id)
                for text in batch["text"].to_pylist()
            ]
            n_tokens = np.array([len(ids) for ids in encoded])
            chunk_bounds = lengths_to_bounds(-(-n_tokens // capacity))
            doc_index = bounds_to_segment_ids(chunk_bounds)
            chunk_index = np.arange(len(doc_index)) - chunk_bounds[doc_index]
            end = (n_tokens[doc_index] - 1) % capacity + 1 + chunk_index * capacity
            start = np.maximum(end - capacity, 0)
            ids = to_binary_array(
                np.concatenate(encoded), lengths_to_bounds(end - start)
            )
            columns = [
                batch["doc_id"].take(doc_index),
                chunk_index.astype(np.int32),
                start,
                end - start,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(
    chunks: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` in that sequence. Both are 0-based and have no gaps.

    The result matches a single best-fit decreasing pass over all chunks. Ties in `length` are broken using `keys`, and
    duplicate rows are placed separately. A chunk whose length is null or outside 1 to `capacity` gets nulls. The
    chunks are materialized once and shuffled once, with each length salted across all partitions. Empty input returns
    no rows.
    """
    spark = chunks.sparkSession
    salt = pmod(xxhash64(*keys), lit(shuffle_partitions(spark)))
    size = coalesce(col("length").cast("bigint"), lit(0))
    salted = materialize(
        chunks.select(size.alias("size"), salt.alias("lane"), struct("*").alias("row"))
    )
    bucket_counts = materialize_compact(salted.groupBy("size", "lane").count())
    histogram = (
        bucket_counts.where(col("size").between(1, capacity))
        .groupBy("size")
        .sum("count")
        .collect()
    )
    placements = best_fit_decreasing(dict(histogram), capacity)
    plan = create_local_dataframe(
        spark, placements, ", ".join(f"{name} bigint" for name in Placement._fields)
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - col("count")
    rank_in_bucket = row_number().over(
        Window.partitionBy("size", "lane").orderBy(*(col("row")[key] for key in keys))
    )
    ranked = salted.join(
        bucket_counts.select("size", "lane", bucket_offset.alias("before")),
        ["size", "lane"],
    ).select("size", "row", (col("before") + rank_in_bucket - 1).alias("rank"))
    join_condition = expr(
        "size = length AND rank >= first_rank AND rank < first_rank + n_pieces"
    )
    packed_row = col("row").withField(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    packed_row = packed_row.withField(
        "offset", expr("first_offset + (rank - first_rank) % per_sequence * length")
    )
    return (
        ranked.join(broadcast(plan), join_condition, "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated `ids`, plus chunk `doc_ids` and `offsets` for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.where(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces, X'', (so_far, piece) -> concat(so_far, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class Placement(NamedTuple):
    """Assignment of equal-length, consecutively ranked chunks to consecutive sequences, `per_sequence` to each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign `histogram[length]` chunks of each length, longest first, to the fullest sequence that can hold them.

    A sequence remains the best fit until it cannot hold another chunk of that length, so whole ranges of sequences are
    filled at once. Each length splits off at most two ranges, and filling a range at least halves its free space, so
    there are O(capacity log capacity) placements regardless of the number of chunks.
    """
    sequences = _OpenSequences(capacity)
    sequences.put(capacity, range(sum(histogram.values())))
    placements = []
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            free_space, sequence_ids = sequences.take_tightest(length)
            per_sequence = min(free_space // length, n_remaining)
            filled = sequence_ids[: n_remaining // per_sequence]
            placements.append(
                Placement(
                    length,
                    n_placed,
                    per_sequence * len(filled),
                    filled.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            sequences.put(free_space, sequence_ids[len(filled) :])
            sequences.put(free_space - per_sequence * length, filled)
            n_placed += per_sequence * len(filled)
    return placements


class _OpenSequences:
    """Sequence id ranges keyed by free space, indexed by a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._runs: dict[int, list[range]] = {}

    def put(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs.setdefault(free_space, []).append(sequence_ids)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._n_leaves
        sequence_ids = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, sequence_ids

    def _refresh(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


class _Encoder:
    """Produces the same ids as `tokenizers`, using the faster `tiktoken` for standard byte-level BPE where safe."""

    def __init__(self, tokenizer_file: str):
        self._source = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(self._source)
        self._ranks = _extract_bpe_ranks(spec)
        self._specials = [token["content"] for token in spec["added_tokens"]]
        self._general = self._plain = None

    def encode(self, text: str, eos_token_id: int) -> np.ndarray:
        if self._ranks is None or any(
            special_token in text for special_token in self._specials
        ):
            parts = [self._encode_general(text)]
        else:
            parts = [
                self._encode_section(section)
                for section in chunk_text(text, _SECTION_CHARS)
            ]
        return np.concatenate([*parts, np.array([eos_token_id], "<u4")])

    def _encode_section(self, text: str) -> np.ndarray:
        if (
            len(text) > 2 * _SECTION_CHARS
            or not text.isascii()
            and _UNSTABLE_UNICODE_PATTERN.search(text)
        ):
            return self._encode_general(text)
        if self._plain is None:
            self._plain = tiktoken.Encoding(
                "plain",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        return self._plain.encode_to_numpy(text, disallowed_special=())

    def _encode_general(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._source)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(self._general.encode(text, add_special_tokens=False).ids, "<u4")


def _extract_bpe_ranks(spec: dict) -> dict[bytes, int] | None:
    """Return `tiktoken` ranks for byte-level BPE with standard pre-tokenization and ids in merge order, else None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    has_standard_split = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    if model.get("type") != "BPE" or spec["normalizer"] or not has_standard_split:
        return None
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    if merged_ids != list(range(256, len(model["vocab"]))):
        return None
    byte_decoder = str.maketrans(unicode_to_bytes())
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }
