"""Assign documents to shards balanced by byte size using longest-processing-time (LPT) scheduling.

Groups of co-located rows are assigned, largest first, to the least-loaded shard. Groups of equal weight
are interchangeable, so the heap only needs a weight histogram. The distinct weights are positive integers
that sum to at most the corpus size ``n``, so the histogram has fewer than ``sqrt(2n)`` entries.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.documents import or_empty
from footfall.llm.ranking import with_global_rank
from footfall.operators import skew
from footfall.session import collection_literal
from footfall.sources.scratch import materialize

_SCHEDULE_DTYPE = np.dtype(
    [("weight", np.int64), ("from_rank", np.int64), ("shard", np.int32)]
)


def assign_shards(
    docs: DataFrame, num_shards: int, together: Column | str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` within that shard.

    ``size`` is the text's UTF-8 byte length plus one, and the checksum lets readers verify a written shard.
    Rows with the same ``together`` value (the text by default) are co-located. Null text is treated as empty.
    Load ties go to the lowest shard id. Slots are ordered by ``doc_id``, nulls first, and duplicate rows get
    separate slots. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_slots(
        _assign_rows_to_shards(_measure_documents(docs, together), num_shards),
        num_shards,
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, together: Column | str | None = None
) -> None:
    """Write rows to a new folder as Parquet partitioned by ``shard``, using the same assignment as ``assign_shards``.

    An input column named ``shard`` is replaced.
    """
    groups = _assign_groups_to_shards(_measure_documents(docs, together), num_shards)
    sharded = skew.join_dimension(
        docs.select(_group_key(together), F.struct("*").alias("doc")), groups, "group"
    )
    doc_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    ]
    sharded.select(*doc_cols, "shard").write.partitionBy("shard").parquet(folder)


def build_shard_schedule(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(weight, from_rank, shard)`` assignments from ``(weight, group_count)`` pairs in descending weight order."""
    heap, rank = [(0, shard) for shard in range(num_shards)], 0
    for weight, count in histogram:
        assigned_counts = (
            _guaranteed_group_counts(heap, weight, count) if count > num_shards else {}
        )
        if assigned_counts:
            heap = sorted(
                (load + weight * assigned_counts.get(shard, 0), shard)
                for load, shard in heap
            )
        for _ in range(count - sum(assigned_counts.values())):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + weight, shard))
            assigned_counts[shard] = assigned_counts.get(shard, 0) + 1
        for shard, num_groups in assigned_counts.items():
            yield weight, rank, shard
            rank += num_groups


def _guaranteed_group_counts(
    loads: list[tuple[int, int]], weight: int, count: int
) -> dict[int, int]:
    """Use water-filling to compute a lower bound on how many of ``count`` equal-weight groups each shard receives."""
    total_load, target_load = weight * count, None
    for num_filled, (load, _) in enumerate(sorted(loads), start=1):
        if target_load is not None and load >= target_load:
            break
        total_load += load
        target_load = total_load // num_filled
    return {
        shard: (target_load - load) // weight
        for load, shard in loads
        if target_load - load >= weight
    }


def _group_key(together: Column | str | None) -> Column:
    """Hash the co-location key. A collision only places two groups in the same shard."""
    return F.xxhash64(or_empty("text") if together is None else together).alias("group")


def _measure_documents(docs: DataFrame, together: Column | str | None) -> DataFrame:
    text = or_empty("text").cast("binary")
    size = (F.length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(
        docs.select("doc_id", size, checksum, _group_key(together), row_id)
    )


def _assign_groups_to_shards(df: DataFrame, num_shards: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    groups = with_global_rank(
        df.groupBy("group").agg(F.sum("size").alias("weight")),
        F.desc("weight"),
        "group",
    )
    histogram = (
        groups.groupBy("weight").count().toArrow().sort_by([("weight", "descending")])
    )
    weight_counts = zip(*(map(int, column.to_numpy()) for column in histogram.columns))
    schedule = np.fromiter(
        build_shard_schedule(weight_counts, num_shards), _SCHEDULE_DTYPE
    )
    schedule_df = df.sparkSession.createDataFrame(
        pa.table({name: schedule[name] for name in _SCHEDULE_DTYPE.names})
    )
    by_weight = schedule_df.groupBy("weight").agg(
        F.collect_list(F.struct("from_rank", "shard")).alias("turns")
    )
    assignment = F.array_max(
        F.filter("turns", lambda entry: entry["from_rank"] <= F.col("rank"))
    )
    return materialize(
        skew.join_dimension(groups, by_weight, "weight").select(
            "group", assignment["shard"].alias("shard")
        )
    )


def _assign_rows_to_shards(df: DataFrame, num_shards: int) -> DataFrame:
    return materialize(
        skew.join_dimension(df, _assign_groups_to_shards(df, num_shards), "group")
    )


def _assign_slots(df: DataFrame, num_shards: int) -> DataFrame:
    ranked = with_global_rank(df, "shard", "doc_id", "group", "row")
    first_ranks = dict(ranked.groupBy("shard").agg(F.min("rank")).collect())
    first_rank = F.get(
        collection_literal(
            [first_ranks.get(shard) for shard in range(num_shards)], "ARRAY<BIGINT>"
        ),
        "shard",
    )
    return ranked.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("rank") - first_rank).alias("slot"),
    )
