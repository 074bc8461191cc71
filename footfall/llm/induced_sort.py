"""Build the suffix array of one shard's bytes by induced sorting, in bounded memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory". A suffix is
*LMS* (leftmost S-type) if it is smaller than the suffixes on both sides of it. Given the sorted LMS suffixes,
an ascending sweep over a priority queue induces the L-type suffixes (those larger than their successor), and
a descending sweep induces the S-type ones. The LMS order comes from recursively sorting a reduced text at
most half as long.

Queues hold (key, position, payload value) tuples. The key is twice the suffix's first symbol, negated in the
descending sweep, plus one for a seed, so that seeds sort after the induced suffixes of the same bucket.
Queues spill to disk, and the text of each recursion level is a memory-mapped file.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.spill import SpillQueue, Spool, SpillConfig, stable_argsort

KEY, POSITION, VALUE = range(3)


def iter_suffix_array_blocks(
    padded_text: np.ndarray, max_lcp: int, spill_config: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array in reverse, as blocks of positions and longest common prefix (LCP) lengths.

    Each LCP is measured in bytes against the previously yielded suffix and capped at ``max_lcp``.
    ``padded_text`` is the text followed by ``max_lcp`` arbitrary padding bytes.
    """
    level = _RecursionLevel(padded_text[:-max_lcp], spill_config)
    payload = _LcpPayload(sliding_window_view(padded_text, max_lcp))
    for block in level.sweeps(
        level.turned(payload.of_seeds(level.sorted_valleys()), payload), payload
    ):
        yield block[POSITION], block[VALUE]


class _SweepPayload:
    """Computes the values of a sweep's tuples and holds state between blocks. The base class is a no-op."""

    def visit(
        self, block: np.ndarray, inducers: np.ndarray, induced_keys: np.ndarray
    ) -> tuple:
        """Return the block's values, the values for the predecessors of ``inducers``, and the updated state."""
        return block[VALUE], block[VALUE].take(inducers), self

    def turned(self, blocks: Iterable[np.ndarray]) -> Iterable[np.ndarray]:
        """Adjust the values of blocks that are read back in reverse order."""
        return blocks


@dataclass(frozen=True)
class _LmsNamePayload(_SweepPayload):
    """Assigns the same integer name to suffixes that match up to their next LMS position."""

    name: int = 0
    last: tuple[int, int] | None = None

    def visit(
        self, block: np.ndarray, inducers: np.ndarray, induced_keys: np.ndarray
    ) -> tuple:
        keys, _, values = block
        is_new = np.empty(keys.size, bool)
        is_new[0] = (keys[0], values[0]) != self.last
        is_new[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
        names = self.name + is_new.cumsum(dtype=block.dtype)
        return (
            names,
            names.take(inducers),
            _LmsNamePayload(int(names[-1]), (keys[-1], values[-1])),
        )


@dataclass(frozen=True)
class _LcpPayload(_SweepPayload):
    """Computes each suffix's LCP, in bytes, with the previous suffix in the sweep.

    The LCP of two suffixes induced consecutively into the same bucket is one plus the LCP of their inducers.
    That is the range minimum between the two inducers, which ``least_since`` tracks across blocks.
    """

    windows: np.ndarray
    last: tuple[int, int] | None = None
    least_since: np.ndarray = field(default_factory=lambda: np.zeros(256, np.int64))

    def compared(
        self, left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        differs = self.windows[left_positions] != self.windows[right_positions]
        first_diff = differs.argmax(axis=1)
        lcp = np.where(
            differs[np.arange(first_diff.size), first_diff],
            first_diff,
            self.windows.shape[1],
        )
        return np.minimum(
            lcp, len(self.windows) - 1 - np.maximum(left_positions, right_positions)
        )

    def of_seeds(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        prev_position = 0
        for block in blocks:
            block[VALUE] = self.compared(
                block[POSITION], np.append(prev_position, block[POSITION, :-1])
            )
            prev_position = block[POSITION, -1]
            yield block

    def visit(
        self, block: np.ndarray, inducers: np.ndarray, induced_keys: np.ndarray
    ) -> tuple:
        keys, positions, values = block
        max_lcp = self.windows.shape[1]
        last_key, last_position = self.last or (keys[0] - 1, len(self.windows) - 1)
        lcp = np.append(values, max_lcp).astype(np.min_scalar_type(max_lcp + 1))
        bounds = np.flatnonzero(keys != np.append(last_key, keys[:-1]))
        lcp[bounds] = self.compared(
            positions[bounds], np.where(bounds, positions[bounds - 1], last_position)
        )

        running_min = np.minimum(self.least_since, lcp.min())
        induced_lcp = np.empty(inducers.size, block.dtype)
        if inducers.size:
            order = stable_argsort(induced_keys)
            inducers = inducers.take(order)
            induced_keys = induced_keys.take(order)
            starts = np.flatnonzero(
                np.append(True, induced_keys[1:] != induced_keys[:-1])
            )
            buckets = abs(induced_keys[starts]) // 2
            range_min = np.roll(np.minimum.reduceat(lcp, inducers + 1), 1)
            range_min[starts] = np.minimum(
                np.minimum.accumulate(lcp)[inducers[starts]], self.least_since[buckets]
            )
            induced_lcp[order] = np.minimum(range_min + 1, max_lcp)
            running_min[buckets] = np.minimum.accumulate(lcp[::-1])[::-1][
                inducers[np.roll(starts, -1) - 1] + 1
            ]
        return (
            lcp[:-1],
            induced_lcp,
            replace(self, last=(keys[-1], positions[-1]), least_since=running_min),
        )

    def turned(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        prev_lcp = 0
        for block in blocks:
            block[VALUE], prev_lcp = (
                np.append(prev_lcp, block[VALUE, :-1]),
                block[VALUE, -1],
            )
            yield block


def _rank_induced_tuples(keys: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Rank the induced tuples at the end of ``keys`` by key, then by the order of their parents.

    ``parents`` holds the index in ``keys`` of each one's inducer. The remaining tuples are already sorted and
    precede induced tuples with the same key. Pointer jumping doubles the number of ancestors that a rank
    covers on each pass, so a run of equal symbols takes a logarithmic number of passes.
    """
    n_sorted = keys.size - parents.size
    is_chained = parents >= n_sorted
    parent_order = np.where(
        is_chained,
        2 * keys[:n_sorted].searchsorted(keys[parents], side="right"),
        2 * parents + 1,
    )
    ranks = keys[n_sorted:].astype(np.int64) * (2 * n_sorted + 1) + parent_order
    ancestors = np.where(is_chained, parents - n_sorted, np.arange(parents.size))
    while True:
        distinct, ranks = np.unique(ranks, return_inverse=True)
        if distinct.size == ranks.size:
            return ranks
        ranks = ranks * ranks.size + ranks.take(ancestors)
        ancestors = ancestors.take(ancestors)


class _RecursionLevel:
    """Sorts the suffixes of the text at one level of the recursion."""

    def __init__(self, text: np.ndarray, spill_config: SpillConfig):
        self.text, self.storage = text, spill_config
        self.chunk = max(1, spill_config.tuples // 8)
        self.dtype = np.promote_types(
            text.dtype, np.int32 if text.size < 2**30 else np.int64
        )

    def sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes as seed blocks, in descending order."""
        positions, names = self._named_valleys()
        if positions.size:
            reduced = _RecursionLevel(names, self.storage)
            for block in reduced.sweeps(
                reduced.turned(reduced.sorted_valleys(), _SweepPayload()),
                _SweepPayload(),
            ):
                yield self._seeds(positions.take(block[POSITION]))

    def sweeps(
        self, lms_seeds: Iterable[np.ndarray], payload: _SweepPayload
    ) -> Iterator[np.ndarray]:
        """Yield all suffixes in descending order, induced from LMS seeds given in ascending order."""
        if not self.text.size:
            return
        asc_queue = SpillQueue(self.storage)
        desc_queue = SpillQueue(self.storage)
        for seeds in lms_seeds:
            asc_queue.push(seeds)
        # The empty suffix is the smallest, so the suffix at the last symbol is induced first.
        asc_queue.push(
            np.array([[2 * int(self.text[-1])], [self.text.size - 1], [0]], self.dtype)
        )
        induced = (
            block.compress(block[KEY] & 1 == 0, axis=1)
            for block in self._sweep(asc_queue, 1, payload)
        )
        for seeds in self.turned(induced, payload):
            seeds[KEY] = 1 - seeds[KEY]
            desc_queue.push(seeds)
        yield from self._sweep(desc_queue, -1, payload)

    def turned(
        self, blocks: Iterable[np.ndarray], payload: _SweepPayload
    ) -> Iterable[np.ndarray]:
        """Spill the tuples to disk and read them back in reverse order."""
        tuples = self.storage.spooled(
            (block.T for block in blocks), self.dtype
        ).reshape(-1, 3)[::-1]
        return payload.turned(
            tuples[i : i + self.chunk].T.copy()
            for i in range(0, len(tuples), self.chunk)
        )

    def _named_valleys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the LMS positions in text order and the lexicographic names of their LMS substrings."""
        position_queue = SpillQueue(self.storage)
        for block in self.sweeps(map(self._seeds, self._valleys()), _LmsNamePayload()):
            keys, positions, _ = block = block.compress(block[KEY] & 1 == 0, axis=1)
            is_lms = (positions > 0) & (self.text.take(positions - 1) > -keys >> 1)
            position_queue.push(block[POSITION:].compress(is_lms, axis=1))
        positions = Spool(self.storage, self.dtype)
        names = Spool(self.storage, self.dtype)
        for lms_positions, descending_names in position_queue.drain():
            positions.append(lms_positions)
            names.append(self.text.size - descending_names)
        return positions.close(), names.close()

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions, where the symbol decreases and the next change is an increase."""
        changes = np.empty(0, np.intp)
        for start in range(1, self.text.size, self.chunk):
            symbols = self.text[start - 1 : start + self.chunk]
            changes = np.append(
                changes[-1:], start + np.flatnonzero(symbols[1:] != symbols[:-1])
            )
            is_decrease = self.text.take(changes) < self.text.take(changes - 1)
            yield changes[:-1].compress(is_decrease[:-1] & ~is_decrease[1:])

    def _seeds(self, positions: np.ndarray) -> np.ndarray:
        keys = 2 * self.text.take(positions).astype(self.dtype) + 1
        return np.stack([keys, positions, np.zeros_like(keys)], dtype=self.dtype)

    def _sweep(
        self, queue: SpillQueue, direction: int, payload: _SweepPayload
    ) -> Iterator[np.ndarray]:
        """Pop suffixes in order, and push each one's predecessor if it sorts later in this sweep."""
        for popped in queue.drain():
            block, slots = self._completed(popped, direction)
            inducers, induced = self._predecessors(block, direction)
            is_in_block = induced[KEY] < block[KEY, -1]
            in_block_indices = np.flatnonzero(is_in_block)
            values, induced_values, next_payload = payload.visit(
                block, inducers, induced[KEY]
            )
            while not np.array_equal(
                block[VALUE, slots], induced_values[in_block_indices]
            ):
                block[VALUE, slots] = induced_values[in_block_indices]
                values, induced_values, next_payload = payload.visit(
                    block, inducers, induced[KEY]
                )
            block[VALUE], induced[VALUE], payload = values, induced_values, next_payload
            queue.push(
                induced.compress(~is_in_block, axis=1)
                if in_block_indices.size
                else induced
            )
            yield block

    def _completed(
        self, popped: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a popped block with the suffixes it induces within its own key range.

        Return the merged block and the indices of the inserted suffixes, in the order of their inducers.
        """
        last_key = popped[KEY, -1]
        generations = [popped]
        parents = []
        offset = 0
        frontier = popped[:, : popped[KEY].searchsorted(last_key)]
        while frontier.size:
            inducers, induced = self._predecessors(frontier, direction)
            [in_block_indices] = (induced[KEY] < last_key).nonzero()
            parents.append(offset + inducers.take(in_block_indices))
            offset += generations[-1].shape[1]
            generations.append(frontier := induced.take(in_block_indices, axis=1))
        parents = np.concatenate([np.empty(0, np.intp), *parents])
        n_popped = popped.shape[1]
        if not parents.size:
            return popped, parents
        tuples = np.concatenate(generations, axis=1)
        insertion_points = popped[KEY].searchsorted(
            tuples[KEY, n_popped:], side="right"
        )
        ranks = np.arange(tuples.shape[1])
        ranks[:n_popped] += np.bincount(insertion_points, minlength=n_popped).cumsum()
        ranks[n_popped:] = insertion_points + _rank_induced_tuples(tuples[KEY], parents)
        order = np.empty_like(ranks)
        order[ranks] = np.arange(ranks.size)
        return tuples.take(order, axis=1), ranks[n_popped:].take(
            stable_argsort(ranks.take(parents))
        )

    def _predecessors(
        self, block: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce the suffix one symbol earlier, and the induced tuples."""
        prev_positions = np.subtract(block[POSITION], 1, dtype=np.intp)
        symbols = self.text.take(prev_positions)
        keys = np.multiply(symbols, 2 * direction, dtype=self.dtype)
        [inducers] = ((keys >= block[KEY]) & (block[POSITION] > 0)).nonzero()
        induced = np.zeros((3, inducers.size), self.dtype)
        induced[KEY], induced[POSITION] = keys.take(inducers), prev_positions.take(
            inducers
        )
        return inducers, induced
