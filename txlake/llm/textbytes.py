"""Words and lines of whole Arrow batches, found and hashed with numpy.

A batch's texts are read as one UTF-8 buffer with document offsets, so no
Python string is made for a word. White space is the six ASCII characters
space, tab, line feed, vertical tab, form feed and carriage return; every other
byte belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(_ODD, SLICE_BYTES + 1), powers(_ODD_INVERSE, SLICE_BYTES + 1)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range; equal contents hash alike wherever they stand."""
    n = len(values)
    up, down = (_UP, _DOWN) if n < len(_UP) else (powers(_ODD, n + 1), powers(_ODD_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + length * np.uint64(0xA0761D6478BD642F))


@dataclass
class Texts:
    """UTF-8 bytes of several documents; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs without a separator; no run crosses documents."""
        inside = np.empty(len(self.data) + 1, bool)
        np.logical_not(separators[self.data], out=inside[:-1])
        inside[-1] = False
        edge = np.empty(len(inside), bool)
        edge[0] = inside[0]
        np.not_equal(inside[1:], inside[:-1], out=edge[1:])
        starts = np.flatnonzero(edge & inside)
        ends = np.flatnonzero(edge & ~inside)
        cuts = np.unique(self.offsets[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        return starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """64-bit hashes of the bytes of rising, disjoint spans."""
        letter = mix(np.arange(256, dtype=np.uint64), seed + 1)
        out = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            base = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            part = letter[self.data[base : ends[last - 1]]]
            out[first:last] = range_hashes(part, starts[first:last] - base, ends[first:last] - base)
            first = last
        return out

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The document that each span lies in."""
        return np.searchsorted(self.offsets, starts, "right") - 1

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """Document i owns the spans from ``bounds[i]`` up to ``bounds[i + 1]``."""
        return np.searchsorted(starts, self.offsets)


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(raw, at - at[0])


def in_pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that each holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.diff(texts_of(batch.column(column)).offsets)
        total = np.cumsum(sizes)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive values, from blocks of doubling width."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    block, size, done, out = values, 1, 0, None
    while True:
        if width & size:
            part = block[done : done + n]
            out = part.copy() if out is None else out * np.uint64(pow(int(_ODD), size, 1 << 64)) + part
            done += size
        if done == width:
            return mix(out)
        block = block[:-size] * np.uint64(pow(int(_ODD), size, 1 << 64)) + block[size:]
        size *= 2


def inside_documents(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which windows of ``width`` consecutive spans lie in one document, by their first span."""
    total = int(bounds[-1])
    ok = np.ones(max(0, total - width + 1), bool)
    for back in range(1, width):
        at = bounds[1:-1] - back
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys), bool)
    if len(keys) > 1:
        equal = ordered[1:] == ordered[:-1]
        same[1:] |= equal
        same[:-1] |= equal
    out = np.empty(len(keys), bool)
    out[order] = same
    return out


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(total + width + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:total] > 0


def count_in(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])
