"""Disk-backed arrays and a spillable priority queue for data that exceeds a task's memory.

Spill files are anonymous temporary files. They are deleted when the task ends, and a retried task creates its own.
"""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: a mounted ``folder``, and per-queue limits on in-memory ``tuples`` and on-disk ``runs``."""

    folder: str
    tuples: int
    runs: int = 64

    def blank(self, shape: tuple[int, int], dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled, memory-mapped array."""
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def spooled(
        self, chunks: Iterable[np.ndarray], dtype: np.dtype | type
    ) -> np.ndarray:
        spool = Spool(self, dtype)
        for chunk in chunks:
            spool.append(chunk)
        return spool.close()


class Spool:
    """An array that is written to disk in chunks and then memory-mapped."""

    def __init__(self, config: SpillConfig, dtype: np.dtype | type):
        self._dtype = np.dtype(dtype)
        self._file = tempfile.TemporaryFile(dir=config.folder)

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, self._dtype).ravel())

    def close(self) -> np.ndarray:
        """Return all values as a flat array. The backing file exists as long as the array or any view of it does."""
        with self._file:
            self._file.flush()
            return (
                np.asarray(np.memmap(self._file, self._dtype))
                if self._file.tell()
                else np.empty(0, self._dtype)
            )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort integers using NumPy's fastest paths: radix sort, or keys with the index packed into the low bits."""
    if not keys.size:
        return np.empty(0, np.intp)
    keys = keys - keys.min()
    if (max_key := keys.max()) < 2**16:
        return keys.astype(np.min_scalar_type(max_key)).argsort(kind="stable")
    index_bits = keys.size.bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(keys.size)) & (
        2**index_bits - 1
    )


def merge_by_key(*batches: np.ndarray) -> np.ndarray:
    """Concatenate batches and stably sort their tuples by key. Each column is a tuple, with its key in row 0."""
    tuples = np.concatenate(batches, axis=1)
    keys = tuples[0]
    return (
        tuples
        if (keys[:-1] <= keys[1:]).all()
        else tuples.take(stable_argsort(keys), axis=1)
    )


class SpillQueue:
    """A priority queue of integer tuples that buffers a bounded number in memory and spills the rest to disk.

    Tuples are pushed and popped in batches, as the columns of an array whose row 0 is the key. Equal keys
    are popped in FIFO order. The queue is a list of sorted runs, oldest first. Each on-disk run keeps a
    file open and is searched for every output block, so runs are merged to limit their number.
    """

    def __init__(self, config: SpillConfig):
        self._storage = config
        self._block = max(1, config.tuples // 32)
        self._on_disk: list[np.ndarray] = []
        self._held: list[np.ndarray] = []
        self._held_count = 0

    def push(self, tuples: np.ndarray) -> None:
        if not tuples.size:
            return
        self._held.append(merge_by_key(tuples))
        self._held_count += tuples.shape[1]
        if self._held_count > self._storage.tuples:
            run = merge_by_key(*self._held)
            self._on_disk.append(
                self._storage.spooled([run], run.dtype).reshape(run.shape)
            )
            self._held, self._held_count = [], 0
            if len(self._on_disk) > self._storage.runs:
                self._merge_shortest()

    def drain(self) -> Iterator[np.ndarray]:
        """Pop the smallest tuples in sorted blocks until the queue is empty. Pushing during iteration is allowed."""
        while runs := self._on_disk + self._held:
            counts = self._next_counts(runs)
            tails = [run[:, count:] for run, count in zip(runs, counts)]
            self._held = [tail for tail in tails[len(self._on_disk) :] if tail.size]
            self._on_disk = [tail for tail in tails[: len(self._on_disk)] if tail.size]
            yield merge_by_key(*(run[:, :count] for run, count in zip(runs, counts)))

    def _merge_shortest(self) -> None:
        """Merge the contiguous half of the on-disk runs with the fewest tuples, so long runs are rarely copied."""
        fan_in = max(2, self._storage.runs // 2)
        sizes = np.convolve(
            [run.shape[1] for run in self._on_disk], np.ones(fan_in, int), "valid"
        )
        start = int(sizes.argmin())
        merge_queue = SpillQueue(self._storage)
        first_run, *_ = merge_queue._on_disk = self._on_disk[start : start + fan_in]
        merged = self._storage.blank(
            (len(first_run), int(sizes[start])), first_run.dtype
        )
        offset = 0
        for block in merge_queue.drain():
            merged[:, offset : offset + block.shape[1]] = block
            offset += block.shape[1]
        self._on_disk[start : start + fan_in] = [merged]

    def _next_counts(self, runs: list[np.ndarray]) -> list[int]:
        """Return how many tuples to take from each run for the next block, estimating its cutoff key from a sample."""
        stride = max(1, self._block // (2 * len(runs)))
        samples_per_block = self._block // stride
        sample = np.concatenate(
            [run[0, stride - 1 : self._block : stride] for run in runs]
        )
        if sample.size < samples_per_block:
            return [run.shape[1] for run in runs]
        sample = np.sort(
            np.partition(sample, samples_per_block - 1)[:samples_per_block]
        )
        # A single-key block needs no sorting, so end the block at the smallest key if it is frequent.
        cutoff = (
            sample[0] if sample[0] == sample[samples_per_block // 4] else sample[-1]
        )
        bounds = np.array([cutoff, cutoff + 1], sample.dtype)
        tie_budget = self._block
        counts = []
        for run in runs:
            ties_start, ties_end = run[0].searchsorted(bounds).tolist()
            num_ties = min(ties_end - ties_start, tie_budget)
            counts.append(ties_start + num_ties)
            tie_budget -= num_ties
        return counts
