"""Words of whole Arrow text columns as numpy arrays, found on the UTF-8 bytes.

Texts are cut at ASCII characters only, so bytes decide where words begin and
end, and no Python string is made for a word.  A word is named by a 64-bit
hash of its bytes that is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 4 << 20
_HASH_BLOCK = 1 << 19
_RADIX = 0x9E3779B97F4A7C15 | 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
NOT_WHITE = np.ones(256, dtype=bool)
NOT_WHITE[list(WHITE_SPACE)] = False
#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([c >= 0x80 or chr(c).isdigit() or "a" <= chr(c) <= "z" for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_RADIX, _HASH_BLOCK)
_INVERSE = _powers(pow(_RADIX, -1, 2**64), _HASH_BLOCK)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``size`` bytes of text each, one row at least."""
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins, with the end added; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and the number of words before each text."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = inside[data]
    step = np.diff(word)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(word[cuts] == 1) & (word[cuts + 1] == 1)]  # a word runs on into the next text
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _HASH_BLOCK, "right")))
        if ends[j - 1] - low > _HASH_BLOCK:
            out[i] = _long_word(data[low : ends[i]])
        else:
            sums = np.zeros(int(ends[j - 1]) - low + 1, dtype=np.uint64)
            np.cumsum((data[low : ends[j - 1]].astype(np.uint64) + np.uint64(1)) * _POWERS[: len(sums) - 1], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _INVERSE[starts[i:j] - low]
        i = j
    return mix(out)


def _long_word(word: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for k in range(0, len(word), _HASH_BLOCK):
        part = word[k : k + _HASH_BLOCK].astype(np.uint64) + np.uint64(1)
        total += scale * int((part * _POWERS[: len(part)]).sum())
        scale = scale * pow(_RADIX, len(part), 2**64) % 2**64
    return np.uint64(total % 2**64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, by the run's first word; fewer words have none."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_RADIX)
        out += words[k : k + n]
    return mix(out)


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often the mask holds within each text."""
    sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
