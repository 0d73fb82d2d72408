"""The split pattern of the byte-level BPE vocabularies, and bounded slices of a batch."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import regex

#: Splits a text into the pieces that byte-level BPE encodes one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same split in the faster engine of the standard library, for texts whose characters both class alike.
_latin = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+""").findall
_beyond_latin = re.compile("[\x1c-\x1f²³¹¼½¾\u0250-\U0010ffff]").search
_any = regex.compile(PATTERN).findall


def split(text: str) -> list[str]:
    """The pieces of a text, in order; joined they give the text."""
    return _any(text) if _beyond_latin(text) else _latin(text)


def slices(texts: Sequence[str], max_chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with at most ``max_chars`` characters each, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
