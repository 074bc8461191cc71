"""Vectorised anchor selection for sliding byte windows over batches of texts.

A window's anchor is its substring with the smallest key, leftmost on ties. These are the minimisers of Schleimer,
Wilkerson and Aiken, "Winnowing": identical windows have identical anchors, and adjacent windows usually share one.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WINDOW_BYTES = 2**15

# Odd multipliers with well-mixed bits, for the three 4-byte words of a key and the four 8-byte words of a hash.
_KEY_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)
# A key's low bits are replaced with its position in the slice, so taking the minimum also breaks ties.
_POSITION_MASK = np.uint32(2 * MAX_WINDOW_BYTES - 1)
_CHUNK_BYTES = 2**20


class TextChunk(NamedTuple):
    """A batch of ``rows`` with their ``bytes`` concatenated into ``data``. ``offsets`` marks the row boundaries."""

    rows: pa.RecordBatch
    data: bytes
    offsets: np.ndarray

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, side="right") - 1


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TextChunk]:
    """Yield chunks of about 1 MB of ``bytes``, not counting each chunk's last text, which can be any length."""
    for batch in batches:
        offsets = np.append(
            0, pc.binary_length(batch["bytes"]).to_numpy().cumsum(dtype=np.int64)
        )
        chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            rows = batch.slice(start, end - start)
            yield TextChunk(
                rows,
                b"".join(rows["bytes"].to_pylist()),
                offsets[start : end + 1] - offsets[start],
            )


def find_anchors(chunk: TextChunk, window_bytes: int) -> np.ndarray:
    """Return a 4 x N array with a column per anchor: window range start, exclusive end, position and hash.

    Windows that cross a text boundary are excluded, so a text's anchors do not depend on adjacent texts.
    """
    multipliers = _HASH_MULTIPLIERS[: window_bytes // 8]
    num_windows = len(chunk.data) - window_bytes + 1
    if num_windows < 1:
        return np.empty((4, 0), np.int64)
    bases = range(0, num_windows, MAX_WINDOW_BYTES)
    runs = np.concatenate(
        [
            _find_minimizers(chunk.data, base, window_bytes, 8 * multipliers.size)
            for base in bases
        ],
        axis=1,
    )
    starts, positions = runs.compress(np.diff(runs[1], prepend=-1) != 0, axis=1)
    rows = chunk.row_at(positions)
    ends = np.append(starts[1:], num_windows)
    starts = np.maximum(starts, chunk.offsets[rows])
    ends = np.minimum(ends, chunk.offsets[rows + 1] - window_bytes + 1)
    starts, ends, positions = np.stack([starts, ends, positions]).compress(
        starts < ends, axis=1
    )
    words = np.ndarray(len(chunk.data) - 7, "<u8", chunk.data, strides=1)
    hashes = sum(
        words[positions + 8 * index] * multiplier
        for index, multiplier in enumerate(multipliers)
    )
    return np.stack([starts, ends, positions, hashes.view(np.int64)])


def _find_minimizers(
    data: bytes, base: int, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window offsets where the anchor changes, and the new anchor positions, for the slice at ``base``."""
    num_keys = (
        min(len(data) - base, MAX_WINDOW_BYTES + window_bytes - 1) - anchor_bytes + 1
    )
    last_offset = anchor_bytes - 4
    words = np.ndarray(num_keys + last_offset, "<u4", data, base, strides=1).copy()
    keys = sum(
        words[i : i + num_keys] * mult
        for i, mult in zip((0, last_offset // 2, last_offset), _KEY_MULTIPLIERS)
    )
    min_keys = keys & ~_POSITION_MASK | np.arange(num_keys, dtype=np.uint32)
    span = 1
    while step := min(span, window_bytes - anchor_bytes + 1 - span):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    starts = np.append(0, np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1)
    return base + np.stack([starts, min_keys[starts] & _POSITION_MASK])
