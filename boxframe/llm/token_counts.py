"""Count tokens without materializing them by compiling an end-of-word-suffix BPE tokenizer into two transducers.

The first transducer reads character classes and marks word ends. The second reads the bytes of those words, and each
transition emits the number of tokens it finalizes. Both run over chunks whose state maps are composed by a
prefix scan (see `transducers`).
"""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from boxframe.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_bounds,
    iter_chunk_slices,
    make_text_udf,
)
from boxframe.llm.transducers import START, transduce
from boxframe.llm.vocabularies import unicode_to_bytes, chunk_text
from boxframe.workers import WorkerCache

# The pre-tokenizer pattern and normalizers that the word splitter emulates, as they appear in a tokenizer file.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_SPACE, _DIGIT, _MARK, _APOSTROPHE, _LETTER, _STMD, _RV, _E, _L = range(9)
_CONTRACTION_CLASSES = (
    {"'": _APOSTROPHE, "e": _E, "l": _L}
    | dict.fromkeys("stmd", _STMD)
    | dict.fromkeys("rv", _RV)
)
_UNSEEN = 255
_BETWEEN, _IN_LETTERS, _IN_MARKS, _AFTER_APOSTROPHE, _WANTS_E, _WANTS_L = range(6)
# Flags emitted by the splitter: a word ends at the current character, one character back, or two characters back.
_ENDS_HERE = 1
_ENDED_ONE_BACK = 2
_ENDED_TWO_BACK = 4

# Merge transducer symbols are byte values, with this offset added to the last byte of a word.
_WORD_END = 256
_SYMBOL_BITS = 9
_SLOT_BITS = 21
_MAX_TRANSITIONS = 600_000


def with_token_count(
    docs: DataFrame, tokenizer_file: str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each full text, matching the `tokenizers` library. Does not shuffle.

    BOS and EOS tokens are not added; a special token in the text counts as one. Null and empty texts have 0 tokens,
    and long texts are counted in chunks. Duplicate rows are each counted, and empty input gives empty output.
    Raises ValueError unless the tokenizer is a lowercasing BPE with an end-of-word suffix.
    """
    counter = WorkerCache(docs.sparkSession, TokenCounter(tokenizer_file))
    return docs.withColumn(
        output, make_text_udf(lambda texts: counter.value.count(texts), "bigint")(text)
    )


def _split_transition(state: int, kind: int) -> tuple[int, int]:
    is_letter = kind >= _LETTER
    is_punctuation = kind in (_MARK, _APOSTROPHE)
    if (state, kind) in ((_AFTER_APOSTROPHE, _STMD), (_WANTS_E, _E), (_WANTS_L, _L)):
        return _BETWEEN, _ENDS_HERE
    if state == _AFTER_APOSTROPHE and kind in (_RV, _L):
        return (_WANTS_E if kind == _RV else _WANTS_L), 0
    if state in (_WANTS_E, _WANTS_L):
        next_state, flags = _split_transition(_IN_LETTERS, kind)
        return next_state, flags | _ENDED_TWO_BACK
    if state == _IN_LETTERS and is_letter:
        return _IN_LETTERS, 0
    if state in (_IN_MARKS, _AFTER_APOSTROPHE) and is_punctuation:
        return _IN_MARKS, 0
    next_states = {
        _SPACE: _BETWEEN,
        _DIGIT: _BETWEEN,
        _MARK: _IN_MARKS,
        _APOSTROPHE: _AFTER_APOSTROPHE,
    }
    return next_states.get(kind, _IN_LETTERS), _ENDED_ONE_BACK * (
        state != _BETWEEN
    ) | _ENDS_HERE * (kind == _DIGIT)


class _WordSplitter:
    """Transducer that implements the word pattern, mapping character classes to word-end flags."""

    padding = _SPACE

    def __init__(self):
        table = [
            _split_transition(state, kind)
            for state in range(_WANTS_L + 1)
            for kind in range(_L + 1)
        ]
        self._targets, self._flags = np.array(table).T.copy()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = states * (_L + 1) + symbols
        return self._targets.take(transitions), self._flags.take(transitions)


class _MergeCounter:
    """Transducer that implements BPE, mapping word bytes to token counts.

    A state is the word suffix after the last token boundary that no later byte can change. The full state space would
    not fit in memory, so transitions are compiled on first use, as in a lazy DFA regex engine.
    """

    padding = _WORD_END

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self._ranks = ranks
        self._token_beginnings = {
            (left + right)[:n]
            for left, right in ranks
            for n in range(len(left + right))
        }
        self.forget()

    def forget(self) -> None:
        """Clear the cache of compiled transitions."""
        self.transitions: dict[int, int] = {}
        self._pending, self._state_of, self._known_boundaries = [""], {"": START}, {}
        self._slot_keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._slot_values = np.zeros(1 << _SLOT_BITS, np.int64)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states << _SYMBOL_BITS | symbols
        slots = keys * 0x2545F4914F6CDD1D >> 64 - _SLOT_BITS
        values = self._slot_values.take(slots)
        if len(misses := np.flatnonzero(self._slot_keys.take(slots) != keys)):
            values[misses] = [
                self.transitions.get(key) or self._compile(key)
                for key in keys[misses].tolist()
            ]
            self._slot_keys[slots[misses]], self._slot_values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values >> 32, values & 0xFFFFFFFF

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        word = self._pending[state] + chr(symbol)
        if symbol >= _WORD_END:
            final_boundaries = boundaries = self._boundaries(word)
        else:
            # The token containing the next byte must start where the remaining suffix is a token prefix. The text
            # before that position encodes as it would on its own, so boundaries shared by all such encodings are final.
            final_boundaries = boundaries = self._remembered_boundaries(word)
            for n in range(len(word)):
                if word[n:] in self._token_beginnings:
                    final_boundaries &= self._remembered_boundaries(word[:n])
        last_boundary = final_boundaries.bit_length() - 1
        next_state = self._state_of.setdefault(
            suffix := word[last_boundary:], len(self._pending)
        )
        if next_state == len(self._pending):
            self._pending.append(suffix)
        value = self.transitions[key] = (
            next_state << 32 | (boundaries & (1 << last_boundary) - 1).bit_count()
        )
        return value

    def _remembered_boundaries(self, word: str) -> int:
        return self._known_boundaries.get(word) or self._known_boundaries.setdefault(
            word, self._boundaries(word)
        )

    def _boundaries(self, word: str) -> int:
        """Return a bitmask of the positions in `word` where a token starts or ends."""
        tokens = list(word)
        get_rank = self._ranks.get
        no_merge_rank = len(self._ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(min_rank)
            tokens[idx] += tokens.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], tokens[idx]), no_merge_rank)
            if idx < len(ranks):
                ranks[idx] = get_rank((tokens[idx], tokens[idx + 1]), no_merge_rank)
        mask = 1
        for token in reversed(tokens):
            mask = mask << len(token) | 1
        return mask


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _Alphabet:
    """Cached lowercase and character class lookups. Uses `tokenizers`, as its Unicode tables differ from Python's."""

    def __init__(self):
        self._lower = np.zeros(0x110000, "<u4")
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._split = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        ).pre_tokenize_str

    @staticmethod
    def compose(text: str) -> str:
        """Normalize to NFC and expand U+0130, the only uppercase letter that lowercases to two characters."""
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return text.replace("İ", "i\u0307")

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercase code point and class of each character in a text normalized by `compose`."""
        code_points = _code_points(text)
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNSEEN]
        ).tolist():
            lower = normalizers.Lowercase().normalize_str(chr(code_point))
            self._lower[code_point], self._classes[code_point] = ord(
                lower
            ), self._classify(lower)
        return self._lower.take(code_points), self._classes.take(code_points)

    def _classify(self, character: str) -> int:
        if character in _CONTRACTION_CLASSES:
            return _CONTRACTION_CLASSES[character]
        if not self._split(character):
            return _SPACE
        return {1: _LETTER, 2: _MARK, 3: _DIGIT}[len(self._split("a" + 2 * character))]


class TokenCounter:
    """Token counter for one tokenizer file. Its transducers are built lazily on the worker."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        suffix = config["model"].get("end_of_word_suffix")
        split_pattern = (
            (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
        )
        normalizer_steps = (config["normalizer"] or {}).get("normalizers")
        if (
            not suffix
            or split_pattern != {"Regex": _WORD_PATTERN}
            or normalizer_steps != _NORMALIZERS
        ):
            raise ValueError(
                f"{tokenizer_file} is not a lower-casing BPE tokenizer with word ends"
            )
        byte_decoder = str.maketrans(unicode_to_bytes())

        def to_symbols(token: str) -> str:
            decoded = token.removesuffix(suffix).translate(byte_decoder)
            return (
                decoded[:-1] + chr(ord(decoded[-1]) + _WORD_END)
                if token.endswith(suffix)
                else decoded
            )

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {
            (to_symbols(left), to_symbols(right)): rank
            for rank, (left, right) in enumerate(merges)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._machines = None

    def count(self, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        row_indices, parts = [], []
        for row_idx, text in enumerate(texts.to_pylist()):
            segments = self._special.split(text or "")
            counts[row_idx] = len(segments) - 1
            parts += [
                _Alphabet.compose(part) + " "
                for segment in segments
                for part in chunk_text(segment, CHUNK_BYTES)
            ]
            row_indices += [row_idx] * (len(parts) - len(row_indices))
        for batch_slice in iter_chunk_slices(
            pa.array(parts, pa.large_string()), 2 * CHUNK_BYTES
        ):
            np.add.at(
                counts, row_indices[batch_slice], self._count_parts(parts[batch_slice])
            )
        return pa.array(counts)

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        """Count the tokens in each part. Parts must be normalized, contain no special tokens and end in a space."""
        self._machines = self._machines or (
            _Alphabet(),
            _WordSplitter(),
            _MergeCounter(self._ranks),
        )
        alphabet, splitter, merge_counter = self._machines
        if len(merge_counter.transitions) > _MAX_TRANSITIONS:
            merge_counter.forget()

        code_points, classes = alphabet.read("".join(parts))
        flags = np.append(
            transduce(splitter, classes).emitted.astype(np.uint8), np.uint8(0)
        )
        ends_word = (
            flags[:-2] & _ENDS_HERE
            | flags[1:-1] & _ENDED_ONE_BACK
            | flags[2:] & _ENDED_TWO_BACK
        )

        non_space_idx = np.flatnonzero(classes != _SPACE)
        utf8_bytes = np.frombuffer(
            code_points.take(non_space_idx).tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        symbols = utf8_bytes.astype(np.int16)
        symbols[char_offsets[1:][ends_word.take(non_space_idx) != 0] - 1] += _WORD_END
        part_bounds = char_offsets[
            np.searchsorted(
                non_space_idx, lengths_to_bounds([len(part) for part in parts])
            )
        ]
        return np.diff(transduce(merge_counter, symbols).total_before(part_bounds))
