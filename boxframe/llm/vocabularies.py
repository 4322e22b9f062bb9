"""Helpers for pretrained tokenizer vocabulary files, which are read once on the driver and sent to the tasks."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

# Pre-tokenization pattern that byte-level BPE uses to split text into words before applying merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line. The rank is also the token ID."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def unicode_to_bytes() -> dict[str, int]:
    """Map the characters used in byte-level JSON vocabularies to byte values.

    Printable, non-space Latin-1 bytes represent themselves; the rest are assigned code points from U+0100 onwards.
    """
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in non_printable}
    return printable | {chr(256 + idx): byte for idx, byte in enumerate(non_printable)}


def chunk_text(text: str, n_chars: int) -> Iterator[str]:
    """Yield chunks of roughly `n_chars`, splitting before a space that follows a word so no token spans two chunks."""
    start = 0
    while len(text) - start > n_chars and (
        space := _SPACE_AFTER_WORD.search(text, start + n_chars)
    ):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]
