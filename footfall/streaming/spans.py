"""Sessionize events into spans that late events can extend or merge, with state in a table instead of task memory."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, floor_to
from footfall.streaming.sinks import Batch
from footfall.streaming.upserts import UpsertTable

_MAX_RANGES = 32


def build_time_range_filter(
    timestamps: DataFrame,
    margin: int,
    start_col: str,
    end_col: str,
    day_col: str | None = None,
) -> Column:
    """Build a filter for rows whose ``start_col`` to ``end_col`` interval is within ``margin`` of any given timestamp.

    The filter may match extra rows. It uses a few simple range predicates so that Parquet can skip history
    the batch cannot affect. ``day_col`` names a partition column that holds the start of each row's day.
    """
    hours = timestamps.select(
        floor_to(timestamps.columns[0], HOUR).alias("hour")
    ).distinct()
    ranges = hours.groupBy(floor_to("hour", DAY)).agg(
        F.min("hour"), F.max("hour") + HOUR
    )
    # Collects at most one row per calendar day.
    ranges = sorted(
        (range_start, range_end) for _, range_start, range_end in ranges.collect()
    )
    if not ranges:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda index: ranges[index - 1][1] - ranges[index][0]
    )
    predicates = []
    for start_index, end_index in pairwise(
        [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    ):
        low = ranges[start_index][0] - margin
        high = ranges[end_index - 1][1] + margin
        partition_filter = (
            f" AND `{day_col}` BETWEEN {low - low % DAY} AND {high}" if day_col else ""
        )
        predicates.append(
            F.expr(
                f"`{end_col}` >= {low} AND `{start_col}` <= {high}{partition_filter}"
            )
        )
    return reduce(or_, predicates)


def extend_spans(
    batch: Batch,
    spans: UpsertTable,
    events: DataFrame,
    time_col: str,
    gap: int,
    /,
    **aggregates: Column,
) -> None:
    """Merge events into a span table keyed by an entity and ``start_ms``, with ``end_ms`` and additive ``aggregates``.

    A span ends after inactivity longer than ``gap``. Events are pre-aggregated to one partial span per entity and
    time bucket of width ``gap``, so even a hot key contributes only a few dozen rows a day to the merge.
    """
    entity_key = spans.keys[0]
    buckets = events.groupBy(entity_key, floor_to(time_col, gap).alias("period"))
    bounds = [F.min(time_col).alias("start_ms"), F.max(time_col).alias("end_ms")]
    partial_spans = buckets.agg(
        *bounds, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    partial_spans = partial_spans.drop("period").withColumn("stored", F.lit(False))
    if batch.id:
        partial_spans = batch.cache(partial_spans)
        nearby_spans = spans.current(
            build_time_range_filter(
                partial_spans.select("start_ms"), 2 * gap, "start_ms", "end_ms"
            ),
            partial_spans.select(entity_key),
        )
        partial_spans = partial_spans.unionByName(
            nearby_spans.join(partial_spans, entity_key, "left_semi").withColumn(
                "stored", F.lit(True)
            )
        )

    start = F.col("start_ms")
    entity_window = Window.partitionBy(entity_key).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(F.coalesce(start - prev_max_end > gap, F.lit(True)), start)
    labelled = partial_spans.withColumn("opening", new_span_start).withColumn(
        "span", F.max("opening").over(entity_window)
    )
    merged = labelled.groupBy(entity_key, "span").agg(
        F.max("end_ms").alias("end_ms"),
        *[F.sum(name).alias(name) for name in aggregates],
        F.bool_and("stored").alias("untouched"),
        F.collect_list(F.when(F.col("stored") & (start > F.col("span")), start)).alias(
            "absorbed"
        ),
    )
    affected_starts = F.explode(F.array_append("absorbed", F.col("span")))
    changes = merged.where(~F.col("untouched")).withColumn("start_ms", affected_starts)
    spans.apply(
        batch,
        changes.withColumn("deleted", start != F.col("span")).sortWithinPartitions(
            "end_ms"
        ),
    )
