"""Jobs that derive one topic from another: compaction, retention, migration, rekeying and replay.

The ``target`` must be a new topic. The source is left unchanged, for its owner to retire once consumers have migrated.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.functions import framing
from footfall.functions.avro_write import to_avro
from footfall.functions.times import HOUR
from footfall.operators.ordered import OrderedGroups, row_number
from footfall.operators.records import (
    QUARANTINE_SCHEMA,
    classify_records,
    get_corrupt_records,
)
from footfall.sources.positions import is_unread, collect_per_partition
from footfall.sources.registry import Subject
from footfall.sources.scratch import materialize_counted
from footfall.sources.tables import Table
from footfall.sources.topics import RECORD_COLUMNS, StoredTopic

RETENTION_MS = 168 * HOUR


def latest_per_key(records: DataFrame) -> DataFrame:
    """Apply log compaction: keep the highest-offset record per partition and key, unless it is a tombstone."""
    other_columns = F.struct(
        *[name for name in RECORD_COLUMNS if name not in ("partition", "key")]
    )
    grouped = records.where(F.col("key").isNotNull()).groupBy("partition", "key")
    latest = grouped.agg(F.max_by(other_columns, "offset").alias("last"))
    return (
        latest.select("partition", "key", "last.*")
        .where(F.col("value").isNotNull())
        .select(*RECORD_COLUMNS)
    )


def compact(records: DataFrame, target: StoredTopic) -> None:
    """Write each key's latest record to ``target``, preserving its offset. Deleted keys are omitted."""
    target.fill(latest_per_key(records))


def expire(
    records: DataFrame, target: StoredTopic, retention_ms: int = RETENTION_MS
) -> DataFrame:
    """Write the records within ``retention_ms`` of the latest record timestamp to ``target``.

    Returns the removed and retained record counts and the retained offset range for each partition.
    """
    latest_us = records.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0
    target.fill(
        records.where(
            F.col("timestamp")
            >= F.timestamp_micros(F.lit(latest_us - 1_000 * retention_ms))
        )
    )
    source_counts = records.groupBy("partition").agg(F.count("*").alias("records"))
    target_stats = (
        target.read()
        .groupBy("partition")
        .agg(
            F.count("*").alias("kept"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )
    joined = source_counts.join(target_stats, "partition", "left").fillna(0, "kept")
    removed = F.col("records") - F.col("kept")
    return joined.select(
        "partition", removed.alias("removed"), "kept", "first_offset", "last_offset"
    )


def replay_from(records: DataFrame, start_ms: int) -> DataFrame:
    """Return each partition's records starting from the first offset with a timestamp at or after ``start_ms``."""
    since_start = records.where(
        F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms))
    )
    start_offsets = collect_per_partition(
        since_start.groupBy("partition").agg(F.min("offset"))
    )
    return records.where(
        F.col("partition").isin(list(start_offsets)) & is_unread(start_offsets)
    )


def migrate(
    records: DataFrame,
    subject: Subject,
    target: StoredTopic,
    quarantine: Table,
    version: int | None = None,
) -> None:
    """Copy a topic, re-encoding every valid value with one schema version (the latest by default).

    Keys, offsets, timestamps and tombstones are preserved. Corrupt values go to ``quarantine``. If there
    are any, a second, validation-only pass finds them, which avoids caching the topic.
    """
    schema = subject.version(version)
    observation = Observation()
    classified = classify_records(records, subject, version=version).observe(
        observation, F.count("reason").alias("damaged")
    )
    encoded_value = F.when(
        F.col("sound"), framing.frame(schema.id, to_avro("record", schema.record))
    )
    target.fill(
        classified.where(F.col("reason").isNull()).withColumn("value", encoded_value)
    )
    quarantine.declare(QUARANTINE_SCHEMA)
    if observation.get["damaged"]:
        quarantine.append(
            get_corrupt_records(classify_records(records, subject, fields=[])).hint(
                "rebalance"
            )
        )


def rekey(
    records: DataFrame, subject: Subject, field: str, target: StoredTopic
) -> DataFrame:
    """Write the valid values, unchanged, to a new topic keyed by ``field``.

    Each new partition gets contiguous offsets from 0, ordered by record timestamp. Offsets are
    assigned in slices, so parallelism is not limited to one task per partition.
    Returns the new records, each with its ``source_partition`` and ``source_offset``.
    """
    key = F.col("record")[field].cast("string").cast("binary")
    keyed = (
        classify_records(records, subject, fields=[field])
        .where("sound")
        .select(
            key.alias("key"),
            "value",
            framing.key_partition(key, target.partitions).alias("partition"),
            F.unix_micros("timestamp").alias("record_us"),
            "timestamptype",
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
        )
    )
    keyed, row_count = materialize_counted(keyed)
    groups = OrderedGroups.of(
        keyed,
        ["partition"],
        ["record_us", "source_partition", "source_offset"],
        size=row_count,
    )
    numbered = groups.scan(number=row_number()).rows
    rekeyed = numbered.withColumns(
        {"offset": F.col("number") - 1, "timestamp": F.timestamp_micros("record_us")}
    )
    target.fill(rekeyed)
    return rekeyed.drop("number", "record_us")
