"""UTF-8 text columns as flat byte arrays, cut into words and hashed without loops over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def flat_bytes(column: pa.Array) -> np.ndarray:
    """All bytes of a binary column without nulls."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes (a longer row alone): first row, end row, bytes, offsets."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling, so that sums and products of hashes behave as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a run of rows: maximal byte runs outside ``separators``, never across rows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        inside = ~separators[data]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        previous, following = np.zeros(len(data), bool), np.zeros(len(data), bool)
        previous[1:], following[:-1] = inside[:-1], inside[1:]
        self.starts = np.flatnonzero(inside & (~previous | edges[:-1]))
        self.ends = np.flatnonzero(inside & (~following | edges[1:])) + 1
        #: The first word of each row, and the number of words at the end.
        self.rows = np.searchsorted(self.starts, offsets)
        powers = np.full(len(data) + 1, _BASE)
        inverse = np.full(len(data) + 1, _BASE_INVERSE)
        powers[0] = inverse[0] = 1
        self._inverse = np.cumprod(inverse, dtype=np.uint64)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * np.cumprod(powers, dtype=np.uint64)[:-1], dtype=np.uint64, out=self._sums[1:])

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of their first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mixed((self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts])
