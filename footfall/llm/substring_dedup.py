"""Deduplicate long byte substrings across a corpus using disk-backed suffix arrays.

A *window* is a substring of the minimum match length. A suffix array over the whole corpus would not fit on
one machine, so windows are partitioned such that identical windows always land in the same shard:

1. A window's *anchor* is its 32-byte substring with the smallest key, so identical windows share an anchor.
   Windows whose anchor occurs only once in the corpus cannot be duplicates and are not sharded.
2. The rest are shuffled as *pieces*: runs of consecutive windows with the same *route* (partition key). A rare
   anchor is keyed by one document that contains it, which keeps a copied passage in one piece. A frequent anchor
   is keyed by its own hash, and a hot anchor by up to the whole window, which spreads it across all shards.
3. Identical pieces are deduplicated. Each shard then builds its suffix array by external induced sorting. Among
   adjacent suffixes that share a full window, only the first occurrence in the corpus is kept as the *original*.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from footfall.llm.anchors import (
    MAX_WINDOW_BYTES,
    TextChunk,
    iter_text_chunks,
    find_anchors,
)
from footfall.llm.documents import (
    IDENTITY,
    with_doc_identity,
    or_empty,
    restore_doc_columns,
)
from footfall.llm.induced_sort import iter_suffix_array_blocks
from footfall.llm.spill import Spool, SpillConfig
from footfall.operators import skew
from footfall.session import rebind_to_session, clone_session
from footfall.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
    new_scratch_path,
)

# Session config key for a spill folder mounted on every executor. Needed if the shared folder is not mounted.
SPILL_FOLDER_KEY = "spark.footfall.spillFolder"

_RANGES = pa.schema(
    {
        "doc_order": pa.int64(),
        "doc_digest": pa.int64(),
        "start": pa.int64(),
        "windows": pa.int64(),
    }
)
_PIECES = pa.schema(
    [
        *_RANGES,
        ("route", pa.int64()),
        ("may_repeat", pa.bool_()),
        ("bytes", pa.binary()),
    ]
)
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CUT = pa.struct({"kept": pa.binary(), "spans": _SPANS})

_PIECES_PER_BATCH = 20_000
_MIN_SHARD_BYTES = 2**18

# Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class TuningConfig:
    """Partitioning and memory settings. None of them affect the result."""

    # Occurrence thresholds for partitioning an anchor by its own hash, by most of the window, and by the full window.
    frequent: int = 64
    hot: int = 1024
    hottest: int = 100_000
    # Number of tuples a priority queue holds before spilling. Each takes 12 bytes, or 24 in a gigabyte-sized shard.
    queue_tuples: int = 2**20
    # Maximum average shard size, which bounds the work redone when a task fails. Larger inputs use more shards.
    shard_bytes: int = 2**29


def dedupe_substrings(
    docs: DataFrame, min_bytes: int = 100, tuning: TuningConfig = TuningConfig()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs earlier in the corpus.

    "Earlier" means a smaller ``doc_id``, or a smaller offset in the same document. Matches may overlap, never
    cross documents, and are evaluated against the original input.

    Returns the input rows with ``kept``, the remaining UTF-8 bytes, and ``removed_spans``, the maximal removed
    ranges as ``start`` and exclusive ``end``. ``kept`` is binary because a span can end mid-character. Existing
    columns with these two names are replaced. Null text is treated as empty. Rows with the same id and text
    count as one document and get the same result, null ids sort last, and empty input returns no rows.

    Shards spill to the shared folder and memory-map their files from there. If that folder is not on a mounted
    file system, set ``spark.footfall.spillFolder`` to one that is.
    """
    if not 8 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 8 to {MAX_WINDOW_BYTES}")
    spill_config = SpillConfig(_spill_folder(docs.sparkSession), tuning.queue_tuples)
    windows = _Windows(min_bytes, tuning, spill_config)
    keyed_docs = with_doc_identity(docs)
    text_bytes = or_empty("doc.text").cast("binary")
    texts = rebind_to_session(
        keyed_docs.select(*IDENTITY, text_bytes.alias("bytes")),
        clone_session(docs.sparkSession, _STEP_SETTINGS),
    )
    pieces, total_bytes = materialize_observed(
        _pieces(texts, windows), F.sum(F.length("bytes"))
    )
    shards = _deduplicate_and_shard(pieces, total_bytes or 0, tuning)
    originals = materialize(
        shards.mapInArrow(windows.originals, from_arrow_schema(_RANGES))
    )

    window_range = F.array("start", "windows")
    ranges = pieces.select(*IDENTITY, window_range.alias("suspect")).unionByName(
        originals.select(*IDENTITY, window_range.alias("original")),
        allowMissingColumns=True,
    )
    ranges_by_doc = ranges.groupBy(IDENTITY).agg(
        *(F.collect_set(name).alias(name) for name in ("suspect", "original"))
    )

    @F.arrow_udf(from_arrow_type(_CUT))
    def remove_duplicate_spans(
        texts: pa.Array, candidate_ranges: pa.Array, original_ranges: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(windows.without_repeats, texts, candidate_ranges, original_ranges), _CUT
        )

    joined = keyed_docs.join(ranges_by_doc, IDENTITY, "left")
    joined = joined.withColumn(
        "cut",
        remove_duplicate_spans(
            F.when(F.col("suspect").isNotNull(), text_bytes), "suspect", "original"
        ),
    )
    return restore_doc_columns(
        joined,
        kept=F.coalesce("cut.kept", text_bytes),
        removed_spans=F.col("cut.spans"),
    )


def _spill_folder(spark: SparkSession) -> str:
    if configured_folder := spark.conf.get(SPILL_FOLDER_KEY, None):
        return configured_folder
    folder = new_scratch_path(spark).absolute
    if not folder.uri.startswith("file:"):
        raise RuntimeError(
            f"files in {folder.parent} cannot be mapped; set {SPILL_FOLDER_KEY} to a mounted folder"
        )
    folder.make_folder()
    return folder.uri.removeprefix("file:")


def _pieces(texts: DataFrame, windows: "_Windows") -> DataFrame:
    """Return the pieces, with their partition keys, of all windows whose anchor occurs more than once."""
    anchors, num_anchors = materialize_counted(
        texts.mapInArrow(windows.anchors, "doc_digest BIGINT, anchor BIGINT")
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"), F.min("doc_digest").alias("owner")
    )
    repeated_anchors = skew.join_dimension(
        anchors,
        materialize(anchor_counts.where("count > 1")).hint("shuffle_hash"),
        "anchor",
        "inner",
        num_anchors,
    )
    anchor_stats = F.flatten(F.collect_set(F.array("anchor", "count", "owner")))
    anchors_by_doc = repeated_anchors.groupBy("doc_digest").agg(
        anchor_stats.alias("shared")
    )
    return texts.join(anchors_by_doc.hint("shuffle_hash"), "doc_digest").mapInArrow(
        windows.pieces, from_arrow_schema(_PIECES)
    )


def _deduplicate_and_shard(
    pieces: DataFrame, total_bytes: int, tuning: TuningConfig
) -> DataFrame:
    """Keep each piece's first occurrence, repartition by route and sort in corpus order. Each partition is a shard."""
    first_occurrence = F.min(F.struct(*_RANGES.names)).alias("first")
    distinct_pieces = pieces.groupBy("route", "may_repeat", "bytes").agg(
        first_occurrence
    )
    target_parallelism = min(
        skew.shuffle_partitions(pieces.sparkSession),
        math.ceil(total_bytes / _MIN_SHARD_BYTES),
    )
    num_shards = max(1, target_parallelism, math.ceil(total_bytes / tuning.shard_bytes))
    # A piece's windows are distinct unless it repeats an anchor, so it can skip sorting if no other shares its route.
    is_singleton = ~F.col("may_repeat") & (
        F.count("*").over(Window.partitionBy("route")) == 1
    )
    sharded = distinct_pieces.repartition(num_shards, "route").select(
        "first.*", "bytes", is_singleton.alias("is_alone")
    )
    return sharded.sortWithinPartitions(*IDENTITY, "start")


@dataclass(frozen=True)
class _Windows:
    """Executor-side operations on fixed-length byte windows."""

    length: int
    tuning: TuningConfig
    storage: SpillConfig

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            _, _, positions, hashes = find_anchors(chunk, self.length)
            yield pa.record_batch(
                {
                    "doc_digest": chunk.rows["doc_digest"].take(
                        chunk.row_at(positions)
                    ),
                    "anchor": hashes,
                }
            )

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for routed_pieces in self._routes(chunk):
                for starts, ends, routes, may_repeat in _blocks(
                    routed_pieces, _PIECES_PER_BATCH
                ):
                    row_indices, piece_bytes = chunk.row_at(starts), _substrings(
                        chunk, starts, ends + self.length - 1
                    )
                    identity_columns = [
                        chunk.rows[name].take(row_indices) for name in IDENTITY
                    ]
                    range_columns = [starts - chunk.offsets[row_indices], ends - starts]
                    yield pa.record_batch(
                        [
                            *identity_columns,
                            *range_columns,
                            routes,
                            may_repeat != 0,
                            piece_bytes,
                        ],
                        schema=_PIECES,
                    )

    def _routes(self, chunk: TextChunk) -> Iterator[np.ndarray]:
        """Yield pieces as stacked start, end, route and ``may_repeat``. A window's route depends only on its bytes."""
        anchors = find_anchors(chunk, self.length)
        starts, ends, _, hashes = anchors
        anchor_stats = chunk.rows["shared"].flatten().to_numpy().reshape(-1, 3)
        anchor_stats = anchor_stats[anchor_stats[:, 0].argsort()]
        lookup_hashes, counts, owners = anchor_stats.take(
            anchor_stats[:, 0].searchsorted(hashes), axis=0, mode="clip"
        ).T
        counts = np.where(lookup_hashes == hashes, counts, 1)
        is_rare = (counts > 1) & (counts < self.tuning.frequent)
        is_frequent = (counts > 1) & ~is_rare
        is_hot = is_frequent & (counts >= self.tuning.hot)

        yield _merge_anchor_windows(anchors[:, is_rare], owners[is_rare])
        yield np.stack([starts, ends, hashes, np.zeros_like(starts)])[
            :, is_frequent & ~is_hot
        ]
        hot_anchors = np.vstack(
            [anchors[:3, is_hot], np.where(counts[is_hot] < self.tuning.hottest, 8, 1)]
        )
        for block in _blocks(hot_anchors, max(1, 8 * _PIECES_PER_BATCH // self.length)):
            yield self._classes(chunk, *block)

    def _classes(
        self,
        chunk: TextChunk,
        starts: np.ndarray,
        ends: np.ndarray,
        anchor_positions: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        """Bucket windows by distance to their anchor, and key each bucket by a hash of the bytes its windows share."""
        last_starts = starts + (anchor_positions - starts) % widths
        num_buckets = (ends + widths - 2 - last_starts) // widths + 1
        bucket_indices = np.arange(num_buckets.sum()) - np.repeat(
            num_buckets.cumsum() - num_buckets, num_buckets
        )
        starts, ends, last_starts, widths = np.repeat(
            [starts, ends, last_starts, widths], num_buckets, axis=1
        )
        last_starts += bucket_indices * widths
        common_bytes = _substrings(
            chunk, last_starts, last_starts + self.length - widths + 1
        )
        routes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, common_bytes), np.uint64
        ).view(np.int64)
        bounds = [
            np.maximum(starts, last_starts - widths + 1),
            np.minimum(ends, last_starts + 1),
        ]
        return np.stack([*bounds, routes, np.zeros_like(routes)])

    def originals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ranges of windows that are first occurrences within the shard."""
        text, window_flags, piece_ranges, offsets = (
            Spool(self.storage, dtype) for dtype in (np.uint8, bool, np.int64, np.int64)
        )
        total_bytes = 0
        for batch in batches:
            is_singleton = batch["is_alone"].to_numpy(zero_copy_only=False)
            yield batch.filter(is_singleton).select(_RANGES.names).cast(_RANGES)
            batch = batch.filter(~is_singleton)
            window_counts = batch["windows"].to_numpy()
            run_lengths = np.stack(
                [window_counts, np.full_like(window_counts, self.length - 1)], axis=1
            )
            text.append(np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8))
            window_flags.append(
                np.repeat(np.tile([True, False], len(batch)), run_lengths.ravel())
            )
            piece_ranges.append(
                np.stack([batch[name].to_numpy() for name in _RANGES.names], axis=1)
            )
            offsets.append(
                total_bytes + run_lengths.sum(axis=1).cumsum() - run_lengths.sum(axis=1)
            )
            total_bytes += int(run_lengths.sum())
        text.append(np.zeros(self.length, np.uint8))
        is_original = window_flags.close()
        piece_ranges = piece_ranges.close().reshape(-1, 4)
        offsets = offsets.close()

        self._clear_repeats(text.close(), is_original)
        for block_start in range(0, total_bytes, 2**20):
            starts, ends = block_start + _find_true_runs(
                is_original[block_start : block_start + 2**20]
            )
            piece_indices = offsets.searchsorted(starts, side="right") - 1
            doc_order, doc_digest, piece_start, _ = piece_ranges[piece_indices].T
            yield pa.record_batch(
                [
                    doc_order,
                    doc_digest,
                    piece_start + starts - offsets[piece_indices],
                    ends - starts,
                ],
                schema=_RANGES,
            )

    def _clear_repeats(self, padded_text: np.ndarray, is_window: np.ndarray) -> None:
        """Clear ``is_window`` for all but the first occurrence in each run of sorted suffixes sharing a window."""
        earliest = np.empty(0, np.int64)
        for positions, lcp in iter_suffix_array_blocks(
            padded_text, self.length, self.storage
        ):
            groups = np.cumsum(lcp < self.length)
            window_indices = np.flatnonzero(is_window.take(positions))
            last_group = groups[-1]
            # A block's last group can continue into the next block, where it becomes group 0.
            groups = np.append(0 * earliest, groups.take(window_indices))
            positions = np.append(earliest, positions.take(window_indices))
            group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
            earliest = np.minimum.reduceat(positions, group_starts)
            is_window[positions] = False
            is_window[earliest] = True
            earliest = earliest[groups[group_starts] == last_group]

    def without_repeats(
        self, text: pa.Scalar, candidate_ranges: pa.Scalar, original_ranges: pa.Scalar
    ) -> tuple[bytes | None, list]:
        """Drop non-original candidate windows. Return the remaining bytes (None if unchanged) and the removed spans."""
        if not text.is_valid:
            return None, []
        text = text.as_py()
        is_duplicate = np.zeros(len(text), bool)
        for ranges, value in ((candidate_ranges, True), (original_ranges, False)):
            for start, count in (
                ranges.values.flatten().to_numpy().reshape(-1, 2).tolist()
            ):
                is_duplicate[start : start + count] = value
        spans = []
        for start, end in _find_true_runs(is_duplicate).T.tolist():
            start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((start, end + self.length - 1))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        return (
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
            if spans
            else None
        ), spans


def _merge_anchor_windows(anchors: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Merge adjacent windows whose anchors share an owner into pieces, flagging pieces that repeat an anchor."""
    starts, ends, _, hashes = anchors
    is_piece_start = (starts != np.roll(ends, 1)) | (owners != np.roll(owners, 1))
    piece_ids = is_piece_start.cumsum() - 1
    hash_order = hashes.argsort(kind="stable")
    is_repeated_anchor = (np.diff(hashes[hash_order]) == 0) & (
        np.diff(piece_ids[hash_order]) == 0
    )
    may_repeat = np.isin(
        piece_ids[is_piece_start], piece_ids[hash_order[1:][is_repeated_anchor]]
    )
    return np.stack(
        [
            starts[is_piece_start],
            ends[np.roll(is_piece_start, -1)],
            owners[is_piece_start],
            may_repeat,
        ]
    )


def _substrings(chunk: TextChunk, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [chunk.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _blocks(columns: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    return (
        columns[:, offset : offset + block_size]
        for offset in range(0, columns.shape[1], block_size)
    )


def _find_true_runs(flags: np.ndarray) -> np.ndarray:
    """Return the starts and exclusive ends of the runs of true values, as a two-row array."""
    padded = np.concatenate([[False], flags, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).T
