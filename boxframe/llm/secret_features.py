"""Candidate detection and feature extraction for the secret classifier."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Candidate patterns. In each, the capture group is the candidate value. Only standalone tokens have a minimum
# length; for the other patterns, length is left to the classifier.
_PEM_HEADER = r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:\s|\\[rn])*"
_COMPLETE_KEY = r"([^\s-](?:[^-]*-(?!----))*[^-]*[^\s-])\s*-----END "
_TRUNCATED_KEY = r"([A-Za-z0-9+/=][A-Za-z0-9+/=\s\\]*[A-Za-z0-9+/=])"
_URL_PASSWORD = r"://[^\s:/@]*:([^\s/@]+)@"
_URL_PARAMETER = r"""[?&][\w-]+=([^\s"'&#,;]+)"""
_ASSIGNMENT = r"(?:=>?|:)[ \t]*"
# Don't capture an assigned PEM key or URL as a single value; the other patterns match the secret inside it.
_NO_KEY_OR_URL = r"""(?!["']?(?:-----BEGIN |(?:[A-Za-z][A-Za-z0-9+]*:){1,3}//)|//)"""
_QUOTED = r""""((?:[^\s"\\]|\\\S)+)"|'((?:[^\s'\\]|\\\S)+)'"""
# Match multi-word quoted strings with a lookahead, so candidates nested inside them are still found.
_QUOTED_WORDS = r"""(?="((?:[^\n"\\]|\\.)+)"|'((?:[^\n'\\]|\\.)+)')"""
# A comma or semicolon ends an unquoted value only before whitespace, a quote or the next assignment.
_UNQUOTED = r"""["']?([^\s"'=:>,;](?:[^\s"',;]|[,;](?=[^\s"'])(?!\w+(?: \w+)?=))*)"""
_TOKEN = r"([A-Za-z0-9][A-Za-z0-9_+/.-]{14,}[A-Za-z0-9_+/-]={0,2})"
_CANDIDATE_PATTERNS = [
    f"{_PEM_HEADER}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})",
    _URL_PASSWORD,
    _URL_PARAMETER,
    f"{_ASSIGNMENT}{_NO_KEY_OR_URL}(?:{_QUOTED}|{_QUOTED_WORDS}|{_UNQUOTED})",
    _TOKEN,
]

# Prefilter that matches every text containing a candidate. Avoids lookaheads, which Arrow's regex engine lacks.
SCREENING_PATTERN = f"[=:]|PRIVATE KEY|{_TOKEN}"
CONTEXT_CHARS = 60

_CANDIDATE = re.compile("|".join(_CANDIDATE_PATTERNS), re.ASCII)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHAR_CLASSES = "aA0-"
_BYTE_TO_CHAR_CLASS = bytes(
    ord("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-")
    for c in map(chr, range(256))
)
_NEIGHBOURS, _PREFIX_CHARS = 3, 4
_SHORTEST_WORD, _LONGEST_WORD = 3, 12
_MIN_OCCURRENCES = 12


class Candidate(NamedTuple):
    """A potential secret with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield (start offset, candidate) in text order. Candidates overlap only inside multi-word quoted strings."""
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, Candidate(text[start:end], before, after, path)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _context_words(candidate: Candidate) -> list[list[str]]:
    """Return the words per context slot: previous word, preceding words, value prefix, following words and path."""
    before, after, path = map(_words, candidate[1:])
    return [
        before[-1:],
        before[-_NEIGHBOURS:],
        [candidate.value[:_PREFIX_CHARS]],
        after[:_NEIGHBOURS],
        path,
    ]


@dataclass(frozen=True)
class Lexicon:
    """Common-word dictionary and word log-odds per context slot, learned from labelled findings."""

    dictionary: frozenset[str]
    evidence: Sequence[dict[str, float]]

    @classmethod
    def learn(
        cls,
        candidates: Sequence[Candidate],
        labels: Sequence[bool],
        dictionary_size: int,
    ) -> "Lexicon":
        word_counts = Counter()
        for candidate, is_secret in zip(candidates, labels):
            word_counts.update(
                _words(
                    f"{candidate.before} {'' if is_secret else candidate.value} {candidate.after}"
                )
            )
        dictionary = frozenset(
            word
            for word, count in word_counts.most_common(dictionary_size)
            if count > 1
        )
        return cls(
            dictionary,
            [
                _log_odds(slot_words, labels)
                for slot_words in zip(*map(_context_words, candidates))
            ],
        )

    def describe(self, candidate: Candidate) -> list[float]:
        """Extract features: length, entropy, character transitions, dictionary coverage, delimiters, context, path."""
        value, n = candidate.value, len(candidate.value)
        char_classes = (
            value.encode("latin-1", "replace").translate(_BYTE_TO_CHAR_CLASS).decode()
        )
        transitions = Counter(zip(char_classes, char_classes[1:]))
        features = [
            n,
            -sum(count / n * math.log2(count / n) for count in Counter(value).values()),
            sum(
                0 <= ord(second) - ord(first) <= 1
                for first, second in zip(value, value[1:])
            )
            / n,
            sum(
                count
                for (first, second), count in transitions.items()
                if first != second
            )
            / n,
            *(
                transitions[first, second] / n
                for first in _CHAR_CLASSES
                for second in _CHAR_CLASSES
            ),
            sum(map(self._covered_letters, _words(value))) / n,
            value.count(" ") / n,
            not value.strip(string.hexdigits),
            candidate.before.rstrip(" \t\"'").endswith(("=", ":", "=>")),
            candidate.after.startswith(("'", '"')),
            candidate.after.startswith("@"),
        ]
        for words, log_odds in zip(_context_words(candidate), self.evidence):
            weights = [log_odds.get(word, 0.0) for word in words] or [0.0]
            features += [min(weights), max(weights)]
        return features

    def _covered_letters(self, word: str) -> int:
        """Count the letters covered by dictionary words, using greedy longest match from left to right."""
        start = covered = 0
        while start <= len(word) - _SHORTEST_WORD:
            lengths = range(
                min(_LONGEST_WORD, len(word) - start), _SHORTEST_WORD - 1, -1
            )
            length = next(
                (n for n in lengths if word[start : start + n] in self.dictionary), 0
            )
            start, covered = start + max(length, 1), covered + length
        return covered


def _log_odds(
    word_lists: Iterable[list[str]], labels: Sequence[bool]
) -> dict[str, float]:
    """Return each word's log-odds of a secret relative to the prior, smoothed towards zero. Rare words are omitted."""
    total_counts, secret_counts = Counter(), Counter()
    for words, is_secret in zip(word_lists, labels):
        total_counts.update(set(words))
        secret_counts.update(set(words) if is_secret else ())
    prior = (sum(labels) + 1) / (len(labels) + 2)
    smoothed_rates = {
        word: (secret_counts[word] + _MIN_OCCURRENCES * prior) / (n + _MIN_OCCURRENCES)
        for word, n in total_counts.items()
        if n >= _MIN_OCCURRENCES
    }
    return {
        word: math.log(rate / (1 - rate) * (1 - prior) / prior)
        for word, rate in smoothed_rates.items()
    }
