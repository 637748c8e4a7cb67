"""External-memory arrays and a priority queue for data that does not fit in a task's memory."""

import mmap
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from pricepanel.llm.arrays import run_bounds

_EMPTY_SLOT = -2


@dataclass(frozen=True)
class Storage:
    """Array allocator that spills arrays larger than ``memory_items`` to ``folder``.

    Arrays are processed in blocks of ``block_items``. Spill files are anonymous and memory-mapped:
    they are private to one task attempt and are released with their arrays, even if the task is
    killed. Without a folder, everything stays in memory.
    """

    folder: str | None = None
    memory_items: int = 2**21
    block_items: int = 2**15

    def zeros(self, size: int, dtype) -> np.ndarray:
        """Allocate a zero-filled array."""
        if self.folder is None or size <= self.memory_items:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            file.truncate(size * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def joined(self, chunks: Iterable[bytes]) -> np.ndarray:
        """Concatenate a byte stream of unknown length into a single array."""
        spill_threshold = self.memory_items if self.folder else 0
        with tempfile.SpooledTemporaryFile(spill_threshold, dir=self.folder) as file:
            for chunk in chunks:
                file.write(chunk)
            size = file.tell()
            file.seek(0)
            buffer = (
                mmap.mmap(file.fileno(), 0)
                if 0 < spill_threshold < size
                else file.read()
            )
            return np.frombuffer(buffer, np.uint8)

    def blocks(
        self, stop: int, start: int = 0, *, backwards: bool = False
    ) -> Iterator[slice]:
        """Yield slices of at most ``block_items`` items that cover ``[start, stop)``."""
        for block_start in range(start, stop, self.block_items)[
            :: -1 if backwards else 1
        ]:
            yield slice(block_start, min(block_start + self.block_items, stop))


class SuffixQueue:
    """A monotone priority queue of (suffix, common prefix length with the previous suffix) tuples.

    The number of tuples per priority is known in advance, so each priority appends to its own
    preallocated bucket in the backing files. Popping reads the files sequentially, and once the
    queue is drained they hold the sorted output.
    """

    def __init__(
        self, storage: Storage, capacities: np.ndarray, *, with_prefixes: bool
    ):
        self._block_items = storage.block_items
        self._popped = 0
        self._heads = storage.zeros(len(capacities) + 1, capacities.dtype)
        np.cumsum(capacities, dtype=capacities.dtype, out=self._heads[1:])
        self._tails = storage.zeros(len(capacities), capacities.dtype)
        self._tails[:] = self._heads[:-1]
        size = int(self._heads[-1])
        self.suffixes = storage.zeros(size, capacities.dtype)
        self.suffixes.fill(_EMPTY_SLOT)
        self.prefixes = storage.zeros(size, capacities.dtype) if with_prefixes else None

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, prefixes: np.ndarray | None
    ):
        """Add tuples, which must be sorted by priority. Ties are popped in FIFO order."""
        bounds = run_bounds(priorities)
        run_starts = bounds[:-1]
        counts = bounds[1:] - bounds[:-1]
        buckets = priorities[run_starts]
        tails = self._tails[buckets]
        slots = (tails - run_starts).repeat(counts) + np.arange(len(priorities))
        self._tails[buckets] = tails + counts
        self.suffixes[slots] = suffixes
        if prefixes is not None:
            self.prefixes[slots] = prefixes

    def pushed(self, priority: int) -> slice:
        """Return the slots of the tuples pushed so far with the given priority."""
        return slice(int(self._heads[priority]), int(self._tails[priority]))

    def drain(self) -> Iterator[slice]:
        """Pop all tuples in order, yielding slices of slots that no later push can precede."""
        while len(
            block := self.suffixes[self._popped : self._popped + self._block_items]
        ):
            first_gap = int(block.argmin())
            n_ready = first_gap if block[first_gap] == _EMPTY_SLOT else len(block)
            if not n_ready:
                raise RuntimeError("the smallest tuple was never pushed")
            self._popped += n_ready
            yield slice(self._popped - n_ready, self._popped)
