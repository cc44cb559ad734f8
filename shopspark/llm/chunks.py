"""Byte-level BPE over whole texts, one space-separated chunk at a time.

The split pattern of byte-level vocabularies never joins a character with the single space after it, so
a text is the sequence of its chunks (a word with its leading space), and each chunk is encoded once and
remembered. A text in which white space follows a space is encoded as one chunk instead.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_REMEMBERED = 150_000
LONGEST_REMEMBERED = 100

_SPACE_THEN_SPACE = re.compile(r" (?:\s|$)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Chunks(dict):
    """Remembers what ``encode`` gives for a chunk; a bounded number of short chunks are kept."""

    def __init__(self, encode: Callable[[str], object]):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> object:
        value = self.encode(chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[chunk] = value
        return value

    def of(self, text: str) -> list:
        """The encoded chunks of a text, in order."""
        if not text:
            return []
        if _SPACE_THEN_SPACE.search(text):
            return [self.encode(text)]
        first, *rest = text.split(" ")
        return [*([self[first]] if first else []), *[self[" " + chunk] for chunk in rest]]
