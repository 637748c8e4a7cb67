"""NumPy helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_POSITION_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the length of the array."""
    is_bound = np.empty(len(values) + 1, bool)
    is_bound[0] = is_bound[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_bound[1:-1])
    return is_bound.nonzero()[0]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of an array as Arrow cells, one between every two bounds, without copying."""
    buffers = (bounds * items.itemsize).astype(np.int32), items.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def concat_binary_values(cells: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The binary cells between every two bounds as one cell, without copying their bytes."""
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(cells) + 1, 4 * cells.offset)[bounds]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), data]
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Slices that cover an array, each weighing less than ``limit`` without its last item."""
    bounds = run_bounds(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes, the position of the smallest.

    Hashes are compared by their upper 32 bits and the leftmost wins a tie, so equal windows
    choose the same place wherever they stand.
    """
    smallest = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    return (_sliding_minima(smallest, width) & _POSITION_MASK).view(np.int64)


class Minimizers:
    """Finds in every ``width`` consecutive bytes the string of ``length`` with the smallest hash.

    The hash only has to choose the same place in equal windows, so it shares 32 bits with the
    position, and its powers are worked out once for all arrays of up to ``max_size``.
    """

    def __init__(self, width: int, length: int, max_size: int):
        self._choices = width - length + 1
        self._length = length
        kind = np.uint32 if max_size < 2**18 else np.uint64
        self._powers, self._inverse_powers = (
            np.full(max_size, base, np.uint64).cumprod().astype(kind)
            for base in (_HASH_BASE, _INVERSE_HASH_BASE)
        )
        self._inverse_powers *= self._powers[0]
        self._positions = np.arange(max_size, dtype=kind)
        self._position_bits = kind(2 ** max_size.bit_length() - 1)

    def of(self, symbols: np.ndarray) -> np.ndarray:
        """Where each window's string starts. The leftmost wins a tie."""
        sums = np.zeros(len(symbols) + 1, self._powers.dtype)
        np.cumsum(
            self._powers[: len(symbols)] * symbols, dtype=sums.dtype, out=sums[1:]
        )
        smallest = sums[self._length :] - sums[: -self._length]
        smallest *= self._inverse_powers[: len(smallest)]
        smallest &= ~self._position_bits
        smallest |= self._positions[: len(smallest)]
        return _sliding_minima(smallest, self._choices) & self._position_bits


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class SpanHashes:
    """Polynomial hashes of any spans of an array, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full(len(symbols), _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(symbols) + 1, _INVERSE_HASH_BASE, np.uint64
        ).cumprod()
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers * symbols, out=self._sums[1:])

    def between(self, starts, stops) -> np.ndarray:
        """The hashes of the spans ``[start, stop)``, given as index arrays or slices."""
        return mix64(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def of_width(self, width: int) -> np.ndarray:
        """The hashes of all spans of one width, in order."""
        count = max(len(self._sums) - width, 0)
        return self.between(slice(count), slice(width, None))
