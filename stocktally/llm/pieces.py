"""Cut texts where every byte-level BPE of this family starts a new token."""

from __future__ import annotations

import re
from collections.abc import Callable

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACED_GAP = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")


class PieceValues(dict):
    """Bytes that stand for the pieces of texts, each worked out once.

    Texts are cut before each space that a non-space follows.  The split
    pattern attaches one space to the word behind it, so no token crosses such
    a cut and each piece can be encoded by itself.  Keys are the pieces without
    their leading space.
    """

    def __init__(self, value: Callable[[str], bytes]):
        self.value = value

    def __missing__(self, piece: str) -> bytes:
        self[piece] = found = self.value(" " + piece)
        return found

    def of(self, text: str) -> bytes:
        """The joined values of all pieces of a text."""
        pieces = text.split(" ") if _SPACED_GAP.search(text) is None else _WORD_START.split(text)
        return self.value(pieces[0]) + b"".join(map(self.__getitem__, pieces[1:]))
