"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

Equality of words, lines and runs of words is tested on 64-bit hashes: a
random value per byte, weighted by powers of an odd base, so that running
sums give the hash of any span.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
PIECE_ROWS = 8192
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Spans longer than this are few, so their checksums are taken one by one.
LONG_SPAN = 64
# A table lookup continues a CRC-32 by one byte.
CRC_TABLE = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int, log_size: int) -> np.ndarray:
    out = np.full(1 << log_size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    return _powers(base, max(20, int(n).bit_length()))[:n]


def pieces(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most PIECE_ROWS rows and PIECE_BYTES of text, or one longer text."""
    sizes = np.asarray(pc.binary_length(batch[text]).fill_null(0))
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + PIECE_ROWS, int(np.searchsorted(ends, before + PIECE_BYTES, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


class Texts:
    """The UTF-8 bytes of a column of texts, with NULL as an empty one."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        held = column.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
        self.bytes = data[offsets[0] : offsets[-1]]
        self.at = offsets - offsets[0]
        if lower:
            self.bytes = LOWER[self.bytes]

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> Texts:
        """One text of bytes that may begin or end inside a character."""
        texts = cls(pa.array([""]))
        texts.bytes, texts.at = data, np.array([0, len(data)])
        return texts

    def __len__(self) -> int:
        return len(self.at) - 1

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[self.at])

    def of(self, position: np.ndarray) -> np.ndarray:
        """The row of the text that holds each byte position."""
        return np.searchsorted(self.at, position, "right") - 1

    @property
    def running(self) -> np.ndarray:
        """Sums from which ``span_hashes`` takes the hash of any span."""
        if not hasattr(self, "_running"):
            self._running = np.zeros(len(self.bytes) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.bytes] * powers(_BASE, len(self.bytes)), out=self._running[1:])
        return self._running

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = powers(_INVERSE, len(self.bytes) + 1)[start]
        return mixed((self.running[end] - self.running[start]) * back + (end - start).astype(np.uint64))

    def span_crcs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unsigned CRC-32 of each span, all spans at once, byte by byte."""
        order = np.argsort(start - end, kind="stable")
        start, size = start[order], (end - start)[order]
        found = np.full(len(start), 0xFFFFFFFF, np.uint32)
        long = int(np.searchsorted(-size, -LONG_SPAN))
        for i in range(int(size[long]) if long < len(size) else 0):
            now = slice(long, int(np.searchsorted(-size, -i)))
            found[now] = CRC_TABLE[(found[now] ^ self.bytes[start[now] + i]) & 255] ^ (found[now] >> 8)
        found ^= np.uint32(0xFFFFFFFF)
        for i in range(long):
            found[i] = zlib.crc32(self.bytes[start[i] : start[i] + size[i]])
        out = np.empty_like(found)
        out[order] = found
        return out

    def words(self, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of bytes that are not white space, or not marked in ``between``."""
        inside = np.zeros(len(self.bytes) + 2, bool)
        inside[1:-1] = ~between[self.bytes]
        edge = np.zeros(len(self.bytes) + 1, bool)
        edge[self.at] = True
        starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        return starts, np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each line; every text has at least one."""
        breaks = np.flatnonzero(self.bytes == 10)
        return np.sort(np.concatenate([self.at[:-1], breaks + 1])), np.sort(np.concatenate([self.at[1:], breaks]))


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(row[:n] == row[size - 1 :])
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        out = mixed(out * np.uint64(_BASE) + hashes[first + i])
    return first, out


def repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the values that occur more than once, and of those that have occurred before."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    twice, again = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again
