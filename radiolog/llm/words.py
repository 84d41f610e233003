"""Vectorised splitting and hashing of words over whole Arrow batches.

A batch of texts is one byte array with offsets. Word borders come from a table of
256 byte classes, and word hashes from one running polynomial sum, so the cost is a
few numpy passes over the bytes and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Everything but ASCII white space (tab, line feed, vertical tab, form feed, return, space).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes of which one running sum is made. The tables of powers have one value for each.
_STEP = 1 << 17


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(_STEP + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSE_POWERS = _powers(_BASE), _powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes, so that working arrays stay small; a
    longer text is a range of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word
    (one more entry closes the last row)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    borders = offsets[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(data))])
    met = borders[inside[borders] & inside[borders - 1]]
    starts[borders] = inside[borders]
    ends[met] = True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, offsets)


def _running_sums(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The polynomial sum of all bytes before each of the ascending ``places``."""
    out = np.zeros(len(places), dtype=np.uint64)
    before, scale, done = np.zeros(1, dtype=np.uint64), np.ones(1, dtype=np.uint64), 0
    for low in range(0, len(data), _STEP):
        part = _LOWER[data[low : low + _STEP]].astype(np.uint64) + np.uint64(1)
        sums = np.cumsum(part * _POWERS[: len(part)], dtype=np.uint64)
        upto = np.searchsorted(places, low + len(part), side="right")
        own = places[done:upto] - low
        out[done:upto] = before + scale * np.where(own > 0, sums[own - 1], np.uint64(0))
        before, scale, done = before + scale * sums[-1:], scale * _POWERS[_STEP:], upto
    return out


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word after lower-casing A-Z. Apart from one value for each word,
    working arrays are small however long the text is."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    blocks = np.full(starts[-1] // _STEP + 1, _INVERSE_POWERS[_STEP], dtype=np.uint64)
    blocks[0] = 1
    blocks = np.cumprod(blocks, dtype=np.uint64)
    inverse = blocks[starts // _STEP] * _INVERSE_POWERS[starts % _STEP]
    return mix((_running_sums(data, ends) - _running_sums(data, starts)) * inverse)


def hashed_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block of rows and, for each row, the index of its first word."""
    starts, ends, first = word_spans(data, offsets, word_bytes)
    return word_hashes(data, starts, ends), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words (order matters)."""
    out = np.zeros(max(0, len(words) - length + 1), dtype=np.uint64)
    for i in range(length):
        out = mix(out * _BASE + words[i : i + len(out)])
    return out
