"""Click table maintenance: deduplicate, merge, reconcile, backfill, compact and erase.

Stop ingestion before running a job that writes to the table. These jobs fail if ingestion stopped
mid-batch. It can be resumed afterwards.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, floor_to, ms_to_timestamp
from footfall.operators.clicks import (
    CLICK_COLUMNS,
    EVENT_FIELDS,
    align_to_table_schema,
    extract_clicks,
    with_day,
)
from footfall.operators.records import classify_records
from footfall.operators.skew import join_dimension, shuffle_partitions
from footfall.sources.registry import Subject
from footfall.sources.scratch import materialized
from footfall.sources.tables import Table
from footfall.streaming.checkpoints import require_no_pending_batch

ROWS_PER_FILE = 2_000_000


class ErasureIncomplete(RuntimeError):
    """The rows were erased from the table, but may remain in directories left by previous runs."""


def dedupe(clicks: DataFrame) -> DataFrame:
    """Deduplicate by event_id, keeping the earliest row and recording the original row count in ``copies``."""
    sort_key = F.struct(
        F.col("event_time").isNull(), "event_time", "user", "action", "company"
    )
    earliest = clicks.groupBy("event_id").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    return earliest.select("event_id", "first.*", "copies").select(
        *CLICK_COLUMNS, "copies"
    )


def merge(table: Table, records: DataFrame, subject: Subject) -> None:
    """Atomically upsert or delete each event according to its latest click or tombstone in the topic.

    The ``origin`` column records whether each row was inserted, updated or kept.
    """
    require_no_pending_batch(table)
    existing = table.read().drop("origin")
    existing_ids = (
        existing.select("event_id").distinct().withColumn("origin", F.lit("updated"))
    )
    with materialized(_latest_click_changes(records, subject)) as changes:
        unchanged = join_dimension(
            existing, changes.select("event_id"), "event_id", "left_anti"
        ).withColumn("origin", F.lit("kept"))
        upserts = (
            changes.dropna(subset="action")
            .join(existing_ids, "event_id", "left")
            .fillna("inserted", "origin")
        )
        merged = unchanged.unionByName(
            align_to_table_schema(upserts, existing), allowMissingColumns=True
        )
        table.add_missing_columns(merged.schema)
        table.replace(merged)


def reconcile(clicks: DataFrame, records: DataFrame, subject: Subject) -> DataFrame:
    """Count the table's missing and surplus rows relative to the topic, per hour of event time."""
    expected = extract_clicks(records, subject).withColumn("in_topic", F.lit(True))
    combined = expected.unionByName(
        clicks.select(*CLICK_COLUMNS, F.lit(False).alias("in_topic"))
    )
    row_counts = combined.groupBy(*CLICK_COLUMNS).agg(
        F.count_if("in_topic").alias("topic_rows"),
        F.count_if(~F.col("in_topic")).alias("table_rows"),
    )
    count_diff = F.col("topic_rows") - F.col("table_rows")
    return row_counts.groupBy(
        floor_to(F.unix_millis("event_time"), HOUR).alias("hour_ms")
    ).agg(
        F.sum("topic_rows").alias("topic_rows"),
        F.sum("table_rows").alias("table_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
    )


def backfill(
    table: Table, records: DataFrame, subject: Subject, days: Collection[date]
) -> None:
    """Overwrite ``days`` with the topic's clicks. If the table is partitioned by day, other partitions are untouched."""
    require_no_pending_batch(table)
    is_target_day = _day_in(days)
    backfilled = with_day(extract_clicks(records, subject)).where(is_target_day)
    if table.partition_column() == "day":
        table.overwrite(backfilled.hint("rebalance", "day"), days)
    else:
        unchanged = with_day(table.read()).where(~is_target_day)
        table.replace(
            unchanged.unionByName(backfilled, allowMissingColumns=True).to(
                table.read().schema
            )
        )


def write_partitioned_by_day(
    table: Table, clicks: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write clicks to the table as a small number of large files, partitioned by UTC day.

    A day with at most ``rows_per_file`` rows is written as one file. Larger days are rebalanced so
    that Spark can split them across tasks and files according to their size.
    """
    df = with_day(clicks)
    # Safe to collect: at most one row per calendar day.
    large_days = [
        day
        for day, _ in df.groupBy("day")
        .count()
        .where(F.col("count") > rows_per_file)
        .collect()
    ]
    num_partitions = shuffle_partitions(table.spark)
    if large_days:
        is_large = _day_in(large_days)
        df = (
            df.where(~is_large)
            .repartition(num_partitions, "day")
            .union(df.where(is_large).hint("rebalance", "day"))
        )
    else:
        df = df.repartition(num_partitions, "day")
    table.create_from(df, partition_by="day")


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact the small files produced by frequent commits. The swap is atomic for readers."""
    require_no_pending_batch(table)
    write_partitioned_by_day(table, table.read(), rows_per_file)


def daily_partition_stats(table: Table) -> DataFrame:
    """Return the row count, distinct event count, time range and file count for each day of a click table."""
    event_ms = F.unix_millis("event_time")
    return (
        with_day(table.read().select("*", "_metadata.file_path"))
        .groupBy("day")
        .agg(
            F.count("*").alias("clicks"),
            F.count_distinct("event_id").alias("event_ids"),
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
            F.count_distinct("file_path").alias("files"),
        )
    )


def erase(table: Table, users: DataFrame) -> None:
    """Delete all rows for ``users`` and the files that contained them. ``users`` must have no duplicates.

    Older table versions created by this process are also deleted. Versions from previous runs are never deleted
    here: the job raises ``ErasureIncomplete`` listing them, and succeeds once their owner has removed them.
    """
    require_no_pending_batch(table)
    existing = table.read()
    with materialized(users.select("user")) as users_to_erase:
        if table.partition_column() != "day":
            table.overwrite(
                join_dimension(existing, users_to_erase, "user", "left_anti")
            )
        elif affected_days := [
            day
            for (day,) in join_dimension(existing, users_to_erase, "user", "left_semi")
            .select("day")
            .distinct()
            .collect()
        ]:
            remaining = join_dimension(
                existing.where(_day_in(affected_days)),
                users_to_erase,
                "user",
                "left_anti",
            )
            table.overwrite(remaining.hint("rebalance", "day"), affected_days)
    table.retire_own_versions()
    if stale_dirs := table.superseded_folders():
        raise ErasureIncomplete(
            f"to complete the erasure from {table.name}, remove {', '.join(stale_dirs)}"
        )


def _latest_click_changes(records: DataFrame, subject: Subject) -> DataFrame:
    """Return each event's latest click as a table row, with only the ID set if the latest change is a tombstone."""
    event = F.col("record")
    is_tombstone = F.col("value").isNull() & F.col("key").isNotNull()
    changes = classify_records(records, subject, fields=EVENT_FIELDS).where(
        (event["action"] == "click") | is_tombstone
    )
    event_id = F.when(is_tombstone, F.col("key").cast("string")).otherwise(
        event["event_id"]
    )
    row = F.struct(
        "record.user",
        "record.action",
        ms_to_timestamp(event["timestamp"]).alias("event_time"),
        "record.company",
    )
    latest_row = F.max_by(row, F.struct("timestamp", "partition", "offset"))
    return (
        changes.groupBy(event_id.alias("event_id"))
        .agg(latest_row.alias("row"))
        .select("event_id", "row.*")
    )


def _day_in(days: Collection[date | None]) -> Column:
    """Return whether ``day`` is in ``days``, which may include None. The result is never null."""
    date_literals = ", ".join(
        [f"DATE '{day.isoformat()}'" for day in days if day] or ["NULL"]
    )
    return F.expr(f"coalesce(day IN ({date_literals}), day IS NULL AND {None in days})")
