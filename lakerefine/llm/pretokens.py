"""Splitting text into the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import regex

#: The split pattern of the public byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def splitter(pattern: str = PATTERN):
    """A function giving the list of pieces of a text."""
    return regex.compile(pattern).findall


class Remembered(dict):
    """Results by piece, computed once while they fit.

    Words repeat, so most pieces are looked up.  Very long pieces are not
    kept, and the table starts anew at `most` entries, which bounds memory
    without changing any result.
    """

    def __init__(self, compute, most: int = 400_000):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, piece: str):
        value = self._compute(piece)
        if len(piece) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[piece] = value
        return value
