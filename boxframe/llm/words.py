"""Vectorized tokenization and 64-bit hashing of words and n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from boxframe.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(
    separators: str = string.whitespace, lower_case: bool = False
) -> np.ndarray:
    """Build a byte translation table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if lower_case else bytes(range(256))
    return np.frombuffer(
        table.translate(bytes.maketrans(separators.encode(), b" " * len(separators))),
        np.uint8,
    )


PRESERVE_CASE = build_translation_table()
LOWER_CASE = build_translation_table(lower_case=True)


class Words(NamedTuple):
    """A tokenized batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array, translation_table: np.ndarray = PRESERVE_CASE
) -> Words:
    """Split texts into hashed words using a table from `build_translation_table`.

    Byte offsets refer to the concatenated texts. Null texts produce no words.
    """
    data, text_bounds = flatten_bytes(texts)
    data = translation_table.take(data)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        data[in_word], lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return Words(
        hashes.take(encoded.indices.to_numpy()),
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for every complete window of `ngram_size` consecutive words."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + n_ngrams]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
