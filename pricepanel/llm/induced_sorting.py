"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting (SA-IS).

This follows Nong, Zhang and Chan (2009), with LCP values induced as in Fischer (2011) and on-disk
queues as in Bingmann, Fischer and Osipov (2013). A suffix is *S-type* (``small``) if it sorts
before the next one, otherwise *L-type*. An S-type suffix that follows an L-type one is an *LMS*
suffix (``stars``). Given the sorted LMS suffixes, an ascending pass places the L-type suffixes and
a descending pass the S-type ones. The LMS suffixes are sorted by the same passes plus recursion on
a reduced text of at most half the length. Once that text fits in memory it is sorted by prefix
doubling, because its alphabet is so large that a pass would advance only a few suffixes at a time.

Every text-sized array is allocated in a :class:`Storage` and processed in blocks. Queues are
written and read sequentially; symbol lookups go through the operating system's page cache.
"""

import numpy as np

from pricepanel.llm.arrays import concat_ranges, run_bounds
from pricepanel.llm.external import Storage, SuffixQueue

# The first entry of a priority bucket has no predecessor there; its LCP is computed when popped.
_UNKNOWN = -1
_LONG_RUN_LENGTH = 4
# Two ranks and a position must fit into one int64.
_MAX_PREFIX_DOUBLING_SIZE = 2**21


def sort_suffixes(data: np.ndarray, storage: Storage) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array, and each suffix's LCP with its predecessor."""
    if not len(data):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    text = storage.zeros(len(data) + 1, np.uint16)
    np.add(data, 1, out=text[:-1], dtype=np.uint16)
    suffixes, lcp = _RecursionLevel(text, 257, storage).sorted()
    return suffixes[1:], lcp[1:]


class _RecursionLevel:
    """One SA-IS recursion level. The text ends in a unique 0 sentinel, which may be indexed as -1.

    ``codes`` holds twice each symbol, plus one if its suffix is S-type, which gives the bucket
    order. ``repeats`` holds the length of the run of equal symbols starting at each position.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, storage: Storage):
        self.storage, self.size = storage, len(text)
        self.index = np.int32 if 2 * self.size < 2**31 else np.int64
        self.top = 2 * alphabet_size - 1
        self.codes = storage.zeros(
            self.size, np.uint16 if self.top < 2**16 else self.index
        )
        self.repeats = self._array(self.size)
        self.counts = self._array(self.top + 1)
        self._classify(text)
        positions = (
            np.arange(block.start, block.stop) for block in storage.blocks(self.size)
        )
        self.stars = self._stars_among(positions)

    def sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP array."""
        order, names, n_names = self._name_stars()
        if n_names == len(names):
            reduced_lcp = self._array(len(names))
        elif len(names) < min(self.storage.memory_items, _MAX_PREFIX_DOUBLING_SIZE):
            order, reduced_lcp = _sort_by_prefix_doubling(names, n_names)
        else:
            order, reduced_lcp = _RecursionLevel(names, n_names, self.storage).sorted()
        queue = self._sweep_twice(order, self._star_prefixes(order, reduced_lcp))
        # The last pass is descending, so its LCP values are relative to the next larger suffix.
        lcp = self._array(self.size)
        lcp[1:] = queue.prefixes[:0:-1]
        return queue.suffixes[::-1], lcp

    def _array(self, size: int) -> np.ndarray:
        return self.storage.zeros(size, self.index)

    def _classify(self, text: np.ndarray) -> None:
        self.codes[-1] = self.repeats[-1] = self.counts[1] = 1
        for block in self.storage.blocks(self.size - 1, backwards=True):
            symbols = text[block.start : block.stop + 1]
            bounds = run_bounds(symbols)
            run_symbols = symbols[bounds[:-1]]
            lengths = np.diff(bounds)
            stops = bounds[1:]
            is_s_type = np.append(
                run_symbols[:-1] < run_symbols[1:], self.codes[block.stop] & 1
            )
            stops[-1] += self.repeats[block.stop] - 1
            self.codes[block] = (2 * run_symbols + is_s_type).repeat(lengths)[:-1]
            self.repeats[block] = stops.repeat(lengths)[:-1] - np.arange(
                len(symbols) - 1
            )
            np.add.at(self.counts, self.codes[block], self.index(1))

    def _stars_among(self, blocks) -> np.ndarray:
        lms, count = self._array(self.size // 2 + 1), 0
        for suffixes in blocks:
            is_lms = self.codes.take(suffixes) & ~self.codes.take(suffixes - 1) & 1
            found = suffixes.take(is_lms.astype(bool).nonzero()[0])
            lms[count : count + len(found)] = found
            count += len(found)
        return lms[:count]

    def _name_stars(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sort the LMS substrings and assign each distinct one an integer name (its rank)."""
        lms, blocks = self.stars, self.storage.blocks
        suffixes = self._sweep_twice(None, None).suffixes[::-1]
        order = self._stars_among(suffixes[block] for block in blocks(self.size))
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_index = self._array((self.size + 1) // 2)
        for block in blocks(len(lms)):
            lms_index[lms[block] >> 1] = np.arange(block.start, block.stop)
        for block in blocks(len(lms)):
            order[block] = lms_index.take(order[block] >> 1)
        names, last_name = self._array(len(lms)), 0
        for block in blocks(len(lms), 1):
            indices = order[block.start - 1 : block.stop]
            starts = lms.take(indices)
            lengths = lms.take(indices + 1, mode="clip") - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            differs = self._matching(starts[:-1], starts[1:], limits) < lengths[1:]
            new_names = last_name + differs.cumsum()
            names[indices[1:]], last_name = new_names, int(new_names[-1])
        return order, names, last_name + 1

    def _star_prefixes(self, order: np.ndarray, reduced_lcp: np.ndarray) -> np.ndarray:
        """Convert the reduced text's LCP array to LCPs of the sorted LMS suffixes, in symbols."""
        lcp = self._array(len(order))
        for block in self.storage.blocks(len(order), 1):
            indices = order[block]
            block_lcp = reduced_lcp[block]
            left = self.stars.take(order[block.start - 1 : block.stop - 1] + block_lcp)
            right = self.stars.take(indices + block_lcp)
            remainder = self._matching(left, right, np.full(len(indices), self.size))
            lcp[block] = right - self.stars.take(indices) + remainder
        return lcp

    def _matching(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each suffix pair's match length, comparing run by run until it reaches its limit."""
        matched = np.zeros(len(left), np.int64)
        active = limits.nonzero()[0]
        while len(active):
            offsets = matched.take(active)
            advance = self._shared_run(
                left.take(active) + offsets, right.take(active) + offsets
            )
            offsets += advance
            matched[active] = offsets
            active = active.take(
                ((advance > 0) & (offsets < limits.take(active))).nonzero()[0]
            )
        return matched

    def _shared_run(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        same_symbol = self.codes.take(left) ^ self.codes.take(right) < 2
        return (
            np.minimum(self.repeats.take(left), self.repeats.take(right)) * same_symbol
        )

    def _sweep_twice(
        self, order: np.ndarray | None, lms_lcp: np.ndarray | None
    ) -> SuffixQueue:
        """Induce all suffixes, descending, from the LMS suffixes in ``order`` (any order if None)."""
        capacities = self._array(self.top + 1)
        capacities[::2] = self.counts[::2]
        for block in self.storage.blocks(len(self.stars)):
            np.add.at(capacities, self.codes.take(self.stars[block]), self.index(1))
        ascending = SuffixQueue(
            self.storage, capacities, with_prefixes=order is not None
        )
        for block in self.storage.blocks(len(self.stars)):
            if order is None:
                lms = self.stars[block].take(
                    _stable_argsort(self.codes.take(self.stars[block]))
                )
                ascending.push(self.codes.take(lms), lms, None)
            else:
                lms = self.stars.take(order[block])
                lcp = lms_lcp[block]
                ascending.push(self.codes.take(lms), lms, np.where(lcp, lcp, _UNKNOWN))
        self._induce(ascending, small=False)

        descending = SuffixQueue(
            self.storage, self.counts[::-1], with_prefixes=order is not None
        )
        for block in self.storage.blocks(len(ascending.suffixes), backwards=True):
            codes = self.codes.take(ascending.suffixes[block.start : block.stop + 1])
            l_indices = (codes[: block.stop - block.start] & 1 == 0).nonzero()[0][::-1]
            slots = l_indices + block.start
            l_codes = codes.take(l_indices)
            lcp = None
            if order is not None:
                same_bucket = (
                    np.append(codes, self.index(-1)).take(l_indices + 1) == l_codes
                )
                next_lcp = ascending.prefixes.take(slots + 1, mode="clip")
                lcp = np.where(same_bucket, next_lcp, _UNKNOWN)
            descending.push(self.top - l_codes, ascending.suffixes.take(slots), lcp)
        del ascending
        self._induce(descending, small=True)
        return descending

    def _induce(self, queue: SuffixQueue, *, small: bool) -> None:
        """Pop each suffix and push its text predecessor if that is S-type (``small``) or L-type
        (not ``small``)."""
        tracker = (
            None if queue.prefixes is None else _LcpTracker(self._array(self.top + 1))
        )
        completed_code = -1
        for slots in queue.drain():
            previous = queue.suffixes[slots] - 1
            codes = self.codes.take(previous)
            sources = ((codes & 1 == small) & (codes != completed_code)).nonzero()[0]
            priorities = (
                self.top - codes.take(sources) if small else codes.take(sources)
            )
            order = _stable_argsort(priorities)
            sources = sources.take(order)
            priorities = priorities.take(order)
            induced_lcp = None
            if tracker:
                heads = slots.start + (queue.prefixes[slots] == _UNKNOWN).nonzero()[0]
                neighbours = queue.suffixes.take(heads), queue.suffixes.take(heads - 1)
                queue.prefixes[heads] = self._shared_run(*neighbours)
                induced_lcp = tracker.induce(
                    slots.start, queue.prefixes[slots], sources, priorities
                )
            queue.push(priorities, previous.take(sources), induced_lcp)
            code = codes[-1]
            in_long_run = (
                self.repeats[previous[-1]] >= _LONG_RUN_LENGTH and code & 1 == small
            )
            if (
                in_long_run
                and code != completed_code
                and self.counts[code] <= self.storage.block_items
            ):
                self._complete_bucket(
                    queue, self.top - code if small else code, self.counts[code]
                )
                completed_code = code

    def _complete_bucket(self, queue: SuffixQueue, priority: int, count: int) -> None:
        """Bulk-push the suffixes that runs of one symbol would add to their bucket pop by pop.

        The bucket holds the last suffix of every run, then, in the same order, the second-to-last
        suffix of every run that is long enough, and so on.
        """
        pushed = queue.pushed(priority)
        ends = queue.suffixes[pushed]
        ends = ends[self.repeats.take(ends) == 1]
        lengths = np.ones(len(ends), np.int64)
        for bit in reversed(range(int(count - len(ends)).bit_length())):
            trial_lengths = lengths + (1 << bit)
            in_run = (
                self.repeats.take(ends - trial_lengths + 1, mode="clip")
                == trial_lengths
            )
            lengths[in_run] = trial_lengths[in_run]
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        order = _stable_argsort(depths)[pushed.stop - pushed.start - 1 :]
        runs = np.arange(len(ends)).repeat(lengths)[order]
        depths = depths[order]
        lcp = None
        if queue.prefixes is not None:
            range_min = np.minimum.reduceat(
                np.append(queue.prefixes[pushed], 0), runs + 1
            )[:-1]
            lcp = depths[1:] + range_min * (depths[1:] == depths[:-1])
        queue.push(np.full(len(order) - 1, priority), (ends[runs] - depths)[1:], lcp)


class _LcpTracker:
    """State needed to induce LCP values during a pass.

    The LCP of two suffixes pushed consecutively with the same priority is one more than the
    minimum LCP popped between their sources. For sources in earlier batches, that range minimum
    is read from a monotonic stack of the popped LCP values.
    """

    def __init__(self, slot_after_source: np.ndarray):
        self._after_source = slot_after_source
        self._slots = self._minima = self._end = np.array(
            [np.iinfo(slot_after_source.dtype).max]
        )

    def induce(
        self,
        first_slot: int,
        popped_lcp: np.ndarray,
        sources: np.ndarray,
        priorities: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP values of the suffixes induced by ``sources`` in the popped batch."""
        bounds = run_bounds(priorities)
        heads = bounds[:-1]
        buckets = priorities.take(heads)
        range_starts = self._after_source.take(buckets)
        lcp = np.empty(len(sources), popped_lcp.dtype)
        if len(heads) < len(sources):
            lcp[1:] = np.minimum.reduceat(
                np.append(popped_lcp, popped_lcp[:1]), sources + 1
            )[:-1]
        prior_min = self._minima.take(self._slots.searchsorted(range_starts))
        range_min = np.minimum(
            prior_min, np.minimum.accumulate(popped_lcp).take(sources.take(heads))
        )
        lcp[heads] = np.where(range_starts, range_min, _UNKNOWN - 1)
        self._after_source[buckets] = first_slot + 1 + sources.take(bounds[1:] - 1)

        suffix_min = np.minimum.accumulate(popped_lcp[::-1])[::-1]
        run_ends = run_bounds(suffix_min)[1:] - 1
        n_kept = self._minima.searchsorted(suffix_min[0])
        self._slots = np.concatenate(
            [self._slots[:n_kept], first_slot + run_ends, self._end]
        )
        self._minima = np.concatenate(
            [self._minima[:n_kept], suffix_min[run_ends], self._end]
        )
        return lcp + 1


def _sort_by_prefix_doubling(
    names: np.ndarray, n_names: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays of a text that has a repeated name and ends in a unique 0.

    Substrings of length 2, 4, 8 and so on are ranked by their halves (Manber and Myers, 1993).
    """
    ranks, span = [names], 1
    while n_names < len(names):
        sort_keys = ranks[-1].astype(np.int64) * n_names
        sort_keys[:-span] += ranks[-1][span:]
        order = _stable_argsort(sort_keys)
        sizes = np.diff(run_bounds(sort_keys.take(order)))
        n_names, span = len(sizes), 2 * span
        ranks.append(np.empty_like(names))
        ranks[-1][order] = np.arange(n_names, dtype=names.dtype).repeat(sizes)
    lcp = np.zeros(len(names), np.int64)
    for power, rank in reversed(list(enumerate(ranks[:-1]))):
        same_rank = rank.take(order[1:] + lcp[1:]) == rank.take(order[:-1] + lcp[1:])
        lcp[1:] += same_rank * (1 << power)
    return order, lcp


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using radix sort for uint16 and packed (value, index) otherwise."""
    if values.dtype == np.uint16:
        return values.argsort(kind="stable")
    bits = len(values).bit_length()
    packed = values.astype(np.int64) << bits | np.arange(len(values))
    packed.sort()
    return packed & (1 << bits) - 1
