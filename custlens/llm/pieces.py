"""Cutting texts into pieces that a byte-level BPE tokenizer treats alone.

Such a tokenizer never lets a token run over a space or line break that follows
a visible character, or over a stop that follows a letter.  Texts are cut there,
on their bytes, and each distinct piece needs encoding only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import regex

from custlens.llm import words

#: The split pattern of byte-level BPE vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces that one process remembers by default, at about 200 bytes each; the memory is emptied when it is full.
REMEMBERED = 300_000

_BREAK, _STOP, _LETTER = (np.isin(np.arange(256), list(characters)) for characters in (b" \n", b",.;:!?", ascii_letters.encode()))
_VISIBLE = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
#: First bytes of two-byte characters, but for those that include white space.
_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) < 0xE0)


def special_pattern(special: Iterable[str]) -> re.Pattern | None:
    """Finds the tokens that stand for themselves, such as an end-of-text mark; they hold no white space or stop."""
    ordered = sorted(special, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, ordered)) + ")") if ordered else None


def piece_begins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of every piece of the texts that begin at ``offsets``."""
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = _BREAK[data[1:]] & _VISIBLE[data[:-1]] | _STOP[data[1:]] & _LETTER[data[:-1]]
    begins[2:] |= _BREAK[data[2:]] & (data[1:-1] >= 0x80) & _LEAD[data[:-2]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class PieceIds:
    """Token ids of pieces, encoded together when first met."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], kind: str = "<u4", remembered: int = REMEMBERED):
        """``encode`` gives each piece's ids, packed as numpy's ``kind``."""
        self._encode, self._kind, self._remembered = encode, kind, remembered
        self.forget()

    def forget(self) -> None:
        """Empty the memory and give it back to the system."""
        self._numbers: dict[str, int] = {}
        self._ids, self._edges = np.empty(0, self._kind), np.zeros(1, np.int64)
        pa.default_memory_pool().release_unused()

    def _number(self, found: list[str]) -> np.ndarray:
        if len(self._numbers) > self._remembered:
            self.forget()
        new = [piece for piece in found if piece not in self._numbers]
        packed = list(self._encode(new)) if new else []
        edges = np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed))) // self._ids.itemsize
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new))))
        self._edges = np.concatenate([self._edges, edges + len(self._ids)])
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(packed), self._kind)])
        return np.fromiter(map(self._numbers.__getitem__, found), np.int64, len(found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin, with the end added; a null text has none."""
        data, offsets = words.text_bytes(texts)
        begins = piece_begins(data, offsets)
        edges = np.append(begins, len(data))
        found = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        piece = self._number(found.dictionary.to_pylist())[found.indices.to_numpy()]
        first = self._edges[piece]
        sizes = self._edges[piece + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(begins, offsets)]
