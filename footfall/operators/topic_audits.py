"""Topic health reports: partition statistics, consumer lag, corrupt records and conflicting events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import framing
from footfall.functions.aggregates import sum_if, has_multiple_values
from footfall.operators.records import classify_records
from footfall.operators.skew import join_dimension
from footfall.sources.positions import lookup_by_partition, collect_per_partition
from footfall.sources.registry import Subject


def partition_health(records: DataFrame, num_partitions: int) -> DataFrame:
    """Report each partition's size, tombstones, null and mispartitioned keys, and producer retries."""
    key = F.col("key")
    value = F.col("value")
    count = F.col("count")
    message_counts = records.groupBy("partition", "key", "value").count()
    key_stats = message_counts.groupBy("partition", "key").agg(
        F.sum(count).alias("records"),
        sum_if(value.isNull(), count).alias("tombstones"),
        sum_if(key.isNotNull() & value.isNotNull(), count - 1).alias("resent"),
        sum_if(value.isNotNull(), count * F.length(value)).alias("value_bytes"),
    )
    is_mispartitioned = framing.key_partition(key, num_partitions) != F.col("partition")
    return key_stats.groupBy("partition").agg(
        F.sum("records").alias("records"),
        F.sum("tombstones").alias("tombstones"),
        sum_if(key.isNull(), F.col("records")).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        sum_if(is_mispartitioned, F.col("records")).alias("misplaced"),
        F.sum("resent").alias("resent"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Report the unread record count and the oldest unread record's lag, per consumer group and partition.

    The records are read once, regardless of the number of groups. The committed offsets split each partition
    into offset ranges, which are aggregated first; each group then sums the ranges it has not consumed.
    """
    committed_offsets = offsets.groupBy("topic", "partition").agg(
        F.collect_set("next_offset").alias("marks")
    )
    range_start = F.array_max(
        F.filter("marks", lambda committed: committed <= F.col("offset"))
    )
    range_stats = (
        join_dimension(records, committed_offsets, ["topic", "partition"])
        .groupBy("topic", "partition", range_start.alias("stretch"))
        .agg(
            F.count("*").alias("records"),
            F.min("timestamp").alias("oldest"),
            F.max("timestamp").alias("newest"),
        )
    )
    join_keys = ["consumer_group", "topic", "partition"]
    subscribed_ranges = (
        offsets.select("consumer_group", "topic").distinct().join(range_stats, "topic")
    )
    is_unread = F.col("next_offset").isNull() | (
        F.col("stretch") >= F.col("next_offset")
    )
    lag_ms = F.unix_millis(F.max("newest")) - F.unix_millis(
        F.min(F.when(is_unread, F.col("oldest")))
    )
    return (
        subscribed_ranges.join(offsets, join_keys, "full")
        .groupBy(*join_keys)
        .agg(
            sum_if(is_unread, F.col("records")).alias("unread"),
            F.coalesce(lag_ms, F.lit(0)).alias("lag_ms"),
        )
    )


def readable_extent(records: DataFrame, subject: Subject) -> DataFrame:
    """Report each partition's first corrupt offset, and its readable and blocked counts under strict decoding."""
    corrupt_records = classify_records(records, subject, fields=[]).where(
        F.col("reason").isNotNull()
    )
    stop_offsets = collect_per_partition(
        corrupt_records.groupBy("partition").agg(F.min("offset"))
    )
    # Every value before the stop offset is valid or a tombstone, so counting needs no second decoding pass.
    is_blocked = F.coalesce(F.col("offset") >= F.col("stop_offset"), F.lit(False))
    return (
        records.withColumn("stop_offset", lookup_by_partition(stop_offsets))
        .groupBy("partition", "stop_offset")
        .agg(
            F.count_if(~is_blocked & F.col("value").isNotNull()).alias("readable"),
            F.count_if(is_blocked).alias("blocked"),
        )
    )


def find_conflicting_events(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the event ids with conflicting records, and a comma-separated list of the ``fields`` that differ.

    Retries produce exact duplicates and are harmless. Conflicts come from corrections or reused ids, where
    deduplication (keeping the first record) and an upsert (keeping the last) give different results.
    """
    event_stats = events.groupBy("event_id").agg(
        F.count("*").alias("records"),
        F.concat_ws(
            ",", *[F.when(has_multiple_values(name), name) for name in fields]
        ).alias("fields"),
        F.min("record_ms").alias("first_ms"),
        F.max("record_ms").alias("last_ms"),
    )
    return event_stats.where(F.col("fields") != "")
