"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow string column.

Splitting and hashing run as array operations over many texts at once. A separator byte is always an
ASCII byte, so UTF-8 texts can be cut without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once, which bounds the temporary arrays to about 40 times as much.
CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def byte_classes(separators: bytes) -> np.ndarray:
    """Lookup from byte to folded byte: A-Z become a-z, separators become 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    table[0] = 0 if 0 in separators else 255  # 255 never occurs in UTF-8
    return table


# Words end at ASCII white space.
SPACED = byte_classes(bytes([0x20, *range(0x09, 0x0E)]))
# Words are letters, digits and everything beyond ASCII; the rest of ASCII separates.
ALPHANUMERIC = byte_classes(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; changes `h` in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def constants(n: int, salt: int) -> np.ndarray:
    """`n` fixed odd 64-bit constants."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER) + np.uint64(salt)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null texts are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take `limit` bytes at most (a longer text stands alone)."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordHasher:
    """Hashes the words of texts; `classes` says which bytes separate words."""

    def __init__(self, classes: np.ndarray):
        self.classes = classes
        self.values = constants(256, 7)
        self.inverse = pow(_MULTIPLIER, -1, 1 << 64)
        self._grow(CHUNK_BYTES + 1)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_MULTIPLIER, n), _powers(self.inverse, n)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in text order, and n + 1 offsets of each text's words."""
        data, offsets = text_bytes(column)
        hashes, starts = [], []
        at, end = int(offsets[0]), int(offsets[-1])
        while at < end:
            stop = min(at + CHUNK_BYTES, end)
            stop = self._next_break(data, offsets, stop, end)
            begins, found = self._chunk(data[at:stop], offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at)
            hashes.append(found)
            starts.append(begins + at)
            at = stop
        if not hashes:
            return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)

    def _next_break(self, data: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
        """The first position from `at` on where no word is cut."""
        limit = int(offsets[np.searchsorted(offsets, at)])
        while at < limit:
            gaps = np.flatnonzero(self.classes[data[at:min(at + 4096, limit)]] == 0)
            if len(gaps):
                return at + int(gaps[0])
            at = min(at + 4096, limit)
        return min(at, end)

    def _chunk(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) + 1 > len(self.up):
            self._grow(len(data) + 1)
        folded = self.classes[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = folded != 0
        first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        breaks = breaks[breaks < len(data)]
        first[breaks] |= inside[1:-1][breaks]
        later = breaks[breaks > 0]
        last[later - 1] |= inside[1:-1][later - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[folded] * self.up[:len(data)], out=sums[1:])
        return begins, mix((sums[ends] - sums[begins]) * self.down[begins])
