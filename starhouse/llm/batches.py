"""Vectorised views of text columns inside a task.

Arrow keeps a column's texts as one run of UTF-8 bytes with offsets. These
helpers find words in that run and hash them with numpy, a few megabytes at
a time, so memory stays bounded whatever the batch holds; only a single text
longer than the bound is taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Space and the control characters from tab to carriage return.
ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts: ``(first row, end row,
    bytes, offsets)``. A NULL text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes outside ``separator`` (a table of 256 flags), never
    crossing texts: their starts, ends, and for each text the index of its
    first word (with the number of all words at the end)."""
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal bytes: the
    difference of running polynomial sums, moved to a common power."""
    global _powers
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, BLOCK_BYTES + 1)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, x, np.uint64))]) for x in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    up, down = _powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def count_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


class SegmentCache(dict):
    """Results of ``compute`` for recurring text segments. Two generations
    of at most ``size`` entries are kept, so frequent segments stay while
    memory is bounded."""

    def __init__(self, compute, size: int = 150_000):
        super().__init__()
        self.compute, self.size, self.old = compute, size, {}

    def fill(self, segments: set[str], compute_all) -> None:
        """Make ``segments`` present; what isn't known is computed at once."""
        new = segments.difference(self)
        if len(self) + len(new) > self.size:
            self.old = dict(self)
            self.clear()
            new = segments
        known = {s: self.old[s] for s in new if s in self.old}
        new = [s for s in new if s not in known]
        self.update(known)
        self.update(zip(new, compute_all(new)))

    def __missing__(self, segment: str):
        value = self.old.get(segment)
        if value is None:
            value = self.compute(segment)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[segment] = value
        return value
