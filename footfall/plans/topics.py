"""Topic operations: compaction, retention, migration, rekeying, replay, health checks and event-time handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import epoch_ms
from footfall.operators import clocks, topic_audits, topic_rewrites
from footfall.operators.clicks import EVENT_FIELDS, with_epoch_ms
from footfall.operators.records import decode
from footfall.plans.sql_parts import (
    TIMESTAMP_IS_PLAUSIBLE,
    WITH_EVENTS,
    crc32,
    avro_long_hex,
    avro_string_hex,
)
from footfall.sources.dataset import EVENT_TOPIC, PROFILE_TOPIC, Dataset
from footfall.sources.topics import Topic
from footfall.sources.workspace import Workspace

_BOTH_TOPICS = """(SELECT 'event_topic' AS source, * FROM event_topic
    UNION ALL SELECT 'profile_topic', * FROM profile_topic)"""


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the profile topic into a new topic, and return its records.

    Keeps the highest offset per partition and key, and removes the key if that record is a tombstone. Records
    with a null key are dropped. Values are not decoded, so the retained value may be corrupt.
    """
    compacted_topic = Workspace(spark).topic(PROFILE_TOPIC)
    topic_rewrites.compact(
        Dataset(spark, folder).profile_topic().read(), compacted_topic
    )
    return compacted_topic.read().select(
        "partition", _hex_column("key"), "offset", _hex_column("value")
    )


COMPACTED_TOPIC_SQL = """
SELECT "partition", hex(key) AS key_hex, "offset", hex(value) AS value_hex FROM profile_topic WHERE key IS NOT NULL
QUALIFY "offset" = max("offset") OVER (PARTITION BY "partition", key) AND value IS NOT NULL"""


def expire_old_records(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the event topic without its expired records, and return a retention report per partition.

    The retention period is one week of record time, measured from the latest record rather than the wall
    clock, so the job is idempotent.
    """
    return topic_rewrites.expire(
        Dataset(spark, folder).event_topic().read(), Workspace(spark).topic(EVENT_TOPIC)
    )


RETENTION_REPORT_SQL = """
SELECT "partition", count(*) FILTER (NOT stays) AS removed, count(*) FILTER (stays) AS kept,
       min("offset") FILTER (stays) AS first_offset, max("offset") FILTER (stays) AS last_offset
FROM (SELECT *, epoch_ms("timestamp") >= max(epoch_ms("timestamp")) OVER () - 168 * 3600000 AS stays FROM event_topic)
GROUP BY ALL"""


def migrate_topic_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode the event topic into a new topic with the latest schema version, and return its records.

    After migration, even a lenient consumer decodes every record correctly. Keys, offsets and tombstones are
    preserved, so committed offsets stay valid. Corrupt values are quarantined.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    migrated_topic = workspace.topic(EVENT_TOPIC)
    topic_rewrites.migrate(
        dataset.event_topic().read(),
        dataset.event_subject(),
        migrated_topic,
        workspace.table("quarantine"),
    )
    return migrated_topic.read().select(
        "partition", "offset", _hex_column("key"), _hex_column("value")
    )


MIGRATED_TOPIC_SQL = f"""{WITH_EVENTS}
SELECT "partition", "offset", hex(key) AS key_hex,
       (SELECT printf('%010X', arg_max(schema_id, version)) FROM schema_registry WHERE subject = 'web-events-value')
           || {avro_string_hex("event_id")} || {avro_string_hex('"user"')} || {avro_string_hex("action")} || {avro_long_hex('"timestamp"')}
           || {avro_string_hex("company")} || if(page IS NULL, '00', '02' || {avro_string_hex("page")}) AS value_hex
FROM records WHERE is_sound OR value IS NULL"""


def rekey_topic_by_user(
    spark: SparkSession, folder: str, partitions: int = 12
) -> DataFrame:
    """Republish the event topic keyed by user, and return each record's old and new partition and offset.

    All of a user's events go to one partition, ordered by record time, and each partition's offsets start
    at 0. Only valid values are republished, with their bytes unchanged.
    """
    dataset = Dataset(spark, folder)
    rekeyed_topic = Workspace(spark).topic(f"{EVENT_TOPIC}-by-user", partitions)
    lineage_df = topic_rewrites.rekey(
        dataset.event_topic().read(), dataset.event_subject(), "user", rekeyed_topic
    )
    user = F.col("key").cast("string").alias("user")
    return lineage_df.select(
        "source_partition", "source_offset", user, "partition", "offset"
    )


REKEYED_TOPIC_SQL = f"""{WITH_EVENTS}
SELECT "partition" AS source_partition, "offset" AS source_offset, "user", home AS "partition",
       row_number() OVER (PARTITION BY home ORDER BY record_ms, placed."partition", placed."offset") - 1 AS "offset"
FROM (SELECT *, ({crc32('hex("user")')} % 12)::INT AS home FROM sound) placed"""


def replay_from_time(
    spark: SparkSession, folder: str, point: str = "2025-03-27T19:00:00"
) -> DataFrame:
    """Replay both topics from a point in time.

    Each partition starts at its first offset with a record time at or after ``point``. Older records at higher
    offsets are included, just as they would be for a consumer whose offsets are reset after an incident.
    """
    start_ms = epoch_ms(point)
    replayed_df = _report_on_both_topics(
        Dataset(spark, folder),
        lambda topic: topic_rewrites.replay_from(topic.read(), start_ms),
    )
    record_ms = F.unix_millis("timestamp").alias("record_ms")
    return replayed_df.select(
        "source", "partition", "offset", record_ms, _hex_column("value")
    )


REPLAYED_RECORDS_SQL = f"""
SELECT source, "partition", "offset", epoch_ms("timestamp") AS record_ms, hex(value) AS value_hex FROM {_BOTH_TOPICS}
QUALIFY "offset" >= min("offset") FILTER (record_ms >= epoch_ms(TIMESTAMP '2025-03-27 19:00:00'))
    OVER (PARTITION BY source, "partition")"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each consumer group's lag per partition, in records and in milliseconds.

    Offsets have gaps, so unread records are counted rather than derived by subtraction. ``lag_ms`` spans the
    oldest unread record to the partition's latest record. Without a committed offset, all records are unread.
    """
    dataset = Dataset(spark, folder)
    records_df = (
        dataset.event_topic().read().unionByName(dataset.profile_topic().read())
    )
    return topic_audits.consumer_lag(records_df, dataset.read("consumer_offsets"))


CONSUMER_LAG_SQL = f"""
WITH records AS {_BOTH_TOPICS},
slots AS (
    SELECT consumer_group, topic, records."partition" FROM consumer_offsets JOIN records USING (topic)
    UNION SELECT consumer_group, topic, "partition" FROM consumer_offsets)
SELECT consumer_group, topic, "partition", count(*) FILTER (waits) AS unread,
       coalesce(max(ms) - min(ms) FILTER (waits), 0) AS lag_ms
FROM (
    SELECT *, epoch_ms("timestamp") AS ms, "offset" >= coalesce(next_offset, "offset") AS waits
    FROM slots LEFT JOIN consumer_offsets USING (consumer_group, topic, "partition")
    LEFT JOIN records USING (topic, "partition"))
GROUP BY ALL"""


def partition_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, tombstones, misplaced keys and producer retries for each partition of both topics.

    A key is misplaced if its CRC-32 maps to another partition, which breaks per-key ordering. A record
    counts as resent if an earlier one in the partition has the same key and value.
    """
    dataset = Dataset(spark, folder)
    return _report_on_both_topics(
        dataset,
        lambda topic: topic_audits.partition_health(topic.read(), topic.partitions),
    )


PARTITION_HEALTH_SQL = f"""
SELECT source, "partition", count(*) AS records, count(*) - count(value) AS tombstones,
       count(*) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER ({crc32("hex(key)")} % 3 <> "partition") AS misplaced,
       count(hex(key) || ' ' || hex(value)) - count(DISTINCT hex(key) || ' ' || hex(value)) AS resent,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM {_BOTH_TOPICS} GROUP BY ALL"""


def conflicting_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find event IDs with conflicting payloads, to distinguish corrections from retries.

    Returns one row per ID with its valid record count, the differing fields, and the first and last
    record time. Values are compared after resolving them to the latest schema version.
    """
    dataset = Dataset(spark, folder)
    subject = dataset.event_subject()
    fields = [name for name in subject.version().record.names if name != "event_id"]
    return topic_audits.find_conflicting_events(
        decode(dataset.event_topic().read(), subject, on_damage="skip"), fields
    )


_DIFFERING_FIELDS = ", ".join(
    f"""if(count(DISTINCT ["{name}"]) > 1, '{name}', NULL)"""
    for name in ("user", "action", "timestamp", "company", "page")
)
CONFLICTING_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT event_id, count(*) AS records, concat_ws(',', {_DIFFERING_FIELDS}) AS fields,
       min(record_ms) AS first_ms, max(record_ms) AS last_ms
FROM sound GROUP BY event_id HAVING fields <> ''"""


def watermark_delay_tradeoff(
    spark: SparkSession, folder: str, delays: Sequence[int] = clocks.CANDIDATE_DELAYS
) -> DataFrame:
    """Count late events for each candidate watermark delay, to weigh latency against data loss.

    Returns one row per delay, in milliseconds. The topic is replayed in offset order with a watermark per
    partition. Events dated before 1970 or more than a minute after their record time are excluded.
    """
    dataset = Dataset(spark, folder)
    events_df = decode(
        dataset.event_topic().read(),
        dataset.event_subject(),
        fields=["timestamp"],
        on_damage="skip",
    )
    return clocks.count_late_events_by_delay(events_df, delays)


LATE_BY_DELAY_SQL = f"""{WITH_EVENTS},
arrivals AS (
    SELECT max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") - "timestamp" AS behind
    FROM sound WHERE {TIMESTAMP_IS_PLAUSIBLE})
SELECT delay_ms, count(behind) AS events, count(*) FILTER (behind > delay_ms) AS late,
       late / nullif(events, 0) AS late_share
FROM unnest({list(clocks.CANDIDATE_DELAYS)}::BIGINT[]) delays(delay_ms) LEFT JOIN arrivals ON true GROUP BY delay_ms"""


def repair_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Write the topic's events with repaired timestamps, so reports do not drop events from faulty clocks.

    Returns one row per valid value. Timestamps in seconds or microseconds are converted; those over a week
    before or a minute after the record time fall back to the record time. ``clock`` shows which case applied.
    """
    dataset = Dataset(spark, folder)
    events_df = decode(
        dataset.event_topic().read(),
        dataset.event_subject(),
        fields=EVENT_FIELDS,
        on_damage="skip",
    )
    repaired_table = (
        Workspace(spark)
        .table("repaired_events")
        .create_from(clocks.repair_times(events_df))
    )
    return with_epoch_ms(repaired_table.read()).drop("record_ms")


REPAIRED_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT "partition", "offset", event_id, "user", action, "timestamp", company,
       CASE WHEN reading BETWEEN low AND high THEN 'sound' WHEN reading * 1000 BETWEEN low AND high THEN 'seconds'
            WHEN reading // 1000 BETWEEN low AND high THEN 'microseconds'
            WHEN reading > high THEN 'ahead' ELSE 'behind' END AS clock,
       (CASE clock WHEN 'sound' THEN reading WHEN 'seconds' THEN reading * 1000
                   WHEN 'microseconds' THEN reading // 1000 ELSE record_ms END)::BIGINT AS event_ms
FROM (SELECT *, "timestamp"::HUGEINT AS reading, record_ms - 604800000 AS low, record_ms + 60000 AS high FROM sound)"""


def _hex_column(name: str) -> Column:
    return F.hex(name).alias(f"{name}_hex")


def _report_on_both_topics(
    dataset: Dataset, report: Callable[[Topic], DataFrame]
) -> DataFrame:
    event_report_df = report(dataset.event_topic()).select(
        F.lit("event_topic").alias("source"), "*"
    )
    return event_report_df.union(
        report(dataset.profile_topic()).select(F.lit("profile_topic"), "*")
    )
