"""Publishing events to topics, and ingesting topics into tables."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.traffic import count_views
from footfall.operators import publishing
from footfall.operators.batch_consumer import consume
from footfall.operators.clicks import EVENT_FIELDS, with_epoch_ms
from footfall.operators.publishing import publish
from footfall.operators.records import CORRUPT_RECORD_ERROR, parse_wire_format
from footfall.operators.topic_audits import readable_extent
from footfall.plans.sql_parts import (
    AND_LENIENT,
    HEADER_SCHEMA_ID,
    WITH_EVENTS,
    crc32,
    avro_long_hex,
    avro_string_hex,
    unread_by_group,
)
from footfall.sources.dataset import EVENT_TOPIC, Dataset
from footfall.sources.positions import lookup_by_partition
from footfall.sources.registry import Subject
from footfall.sources.workspace import Workspace
from footfall.streaming.ingest import start_click_ingest
from footfall.streaming.landing import start_preview, start_raw_landing
from footfall.streaming.monitoring import catch_up
from footfall.streaming.quarantine import start_typed_ingest, start_validation
from footfall.streaming.sql import start_sql_insert

log = logging.getLogger(__name__)

# The event schema version that producers write: event id, user, action, timestamp and company.
SENDER_VERSION = 2

# The order schema version whose discount is a union of a code, a gift card and a number, in that order.
ORDER_VERSION = 4

PURCHASE_FEED_QUERY = """
SELECT event_id, e.user, company, page, unix_millis(client_time) AS event_ms, record_ms - event_ms AS delay_ms
FROM event_stream e WHERE action = 'purchase'"""


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the site's events to a new topic, write rejected events to a table, and read the topic back.

    Each event is keyed by its id and partitioned by the key's CRC-32, matching the producers. An event with a null
    user, action or company violates the schema and is rejected. Events are not deduplicated.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    topic = workspace.topic(EVENT_TOPIC)
    publish(
        dataset.site_events(),
        dataset.event_subject().version(SENDER_VERSION),
        topic,
        refused=workspace.table("refused"),
    )
    key = F.col("key").cast("string")
    return topic.read().select(
        key.alias("record_key"), "partition", F.hex("value").alias("value_hex")
    )


PUBLISHED_RECORDS_SQL = f"""
SELECT event_id AS record_key, ({crc32("hex(event_id)")} % 3)::INT AS "partition",
       printf('%010X', schema_id) || {avro_string_hex("event_id")} || {avro_string_hex('"user"')} || {avro_string_hex("action")}
           || {avro_long_hex('"timestamp"')} || {avro_string_hex("company")} AS value_hex
FROM site_events JOIN schema_registry ON subject = 'web-events-value' AND version = {SENDER_VERSION}
WHERE "user" IS NOT NULL AND action IS NOT NULL AND company IS NOT NULL"""


def register_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a new deployment: register the producer schema with an empty registry, and republish the stored clicks.

    Event times are sent as epoch milliseconds, and a click without one is rejected. Returns the new topic's
    records, with the schema id and version that the registry assigned.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    registry = workspace.table("registry")
    topic = workspace.topic("click-replay")
    clicks = dataset.read("stored_clicks").withColumnRenamed("event_time", "timestamp")
    schema_text = dataset.event_subject().version(SENDER_VERSION).text
    publishing.register_and_publish(
        clicks, schema_text, registry, topic, refused=workspace.table("refused")
    )
    version = (
        Subject.load(registry, f"{topic.name}-value")
        .version_of(F.col("schema_id"))
        .alias("version")
    )
    key = F.col("key").cast("string").alias("record_key")
    body = F.hex("body").alias("body_hex")
    return parse_wire_format(topic.read()).select(
        key, "partition", "schema_id", version, body
    )


REPUBLISHED_CLICKS_SQL = f"""
SELECT event_id AS record_key, ({crc32("hex(event_id)")} % 3)::INT AS "partition", 1::BIGINT AS schema_id, 1 AS version,
       {avro_string_hex("event_id")} || {avro_string_hex('"user"')} || {avro_string_hex("action")}
           || {avro_long_hex("epoch_ms(event_time)")} || {avro_string_hex("company")} AS body_hex
FROM stored_clicks WHERE event_time IS NOT NULL"""


def ingest_typed_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order topic into a typed table, and return it with epoch timestamps and amounts in cents.

    Corrupt records and records with an incompatible schema version are quarantined. Out-of-range timestamps
    and amounts that overflow their decimal precision are null.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.order_topic()
    subject = dataset.order_subject()
    orders = workspace.table("orders")
    quarantine = workspace.table("quarantine")
    catch_up(
        start_typed_ingest,
        topic,
        subject,
        orders,
        workspace.checkpoint,
        quarantine=quarantine,
        version=ORDER_VERSION,
    )

    def to_cents(amount: Column) -> Column:
        return (amount * 100).cast("bigint")

    return orders.read().select(
        "partition",
        "offset",
        "order_id",
        "user",
        "status",
        F.unix_millis("placed_at").alias("placed_ms"),
        F.unix_micros("paid_at").alias("paid_us"),
        "deliver_on",
        to_cents(F.col("total")).alias("total_cents"),
        F.transform("lines.price", to_cents).alias("price_cents"),
        F.col("discount.member2").alias("discount_number"),
        F.col("discount.member0").alias("discount_code"),
        to_cents(F.col("discount.member1.balance")).alias("gift_cents"),
    )


def ingest_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic's clicks into a new table, quarantining corrupt records, and return the table.

    This is the main job. Every valid record whose action is exactly "click" is written once, however late it is,
    so an event that was sent twice has two rows. ``event_ms`` is null for an out-of-range timestamp.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    clicks = workspace.table("clicks")
    quarantine = workspace.table("quarantine")
    topic = dataset.event_topic()
    subject = dataset.event_subject()
    catch_up(
        start_click_ingest,
        topic,
        subject,
        clicks,
        workspace.checkpoint,
        on_damage=quarantine,
        version=SENDER_VERSION,
    )
    return with_epoch_ms(clicks.read())


TOPIC_CLICKS_SQL = f"""{WITH_EVENTS}
SELECT event_id, "user", action, event_ms, company FROM sound WHERE action = 'click'"""


def clicks_by_company_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline: publish the site's events, ingest the clicks from that topic, and count them by company.

    The counts match those computed directly from the publishable events, which makes this a smoke test for a
    new deployment: encoding, topic, checkpoint, table and query must all work for it to pass.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    subject = dataset.event_subject()
    topic = workspace.topic(EVENT_TOPIC)
    clicks = workspace.table("clicks")
    publish(dataset.site_events(), subject.version(SENDER_VERSION), topic)
    catch_up(start_click_ingest, topic, subject, clicks, workspace.checkpoint)
    return count_views(clicks.read(), ["company"])


CLICKS_BY_COMPANY_SQL = """
SELECT company, count(*) AS views FROM site_events
WHERE action = 'click' AND "user" IS NOT NULL AND company IS NOT NULL GROUP BY company"""


def stream_sql_insert(
    spark: SparkSession, folder: str, query: str = PURCHASE_FEED_QUERY
) -> DataFrame:
    """Stream the results of a SQL query over the typed events into a new table. The default selects purchases.

    The query reads the view ``event_stream``, which has the latest version's fields, the record's partition,
    offset and ``record_ms``, the ``client_time`` as sent, and an ``event_time`` for windowing that clock skew
    cannot advance. Tombstones and corrupt records are skipped. Skipped and late rows are logged.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.event_topic()
    subject = dataset.event_subject()
    table = workspace.table("selected")
    catch_up(
        start_sql_insert,
        topic,
        subject,
        table,
        workspace.checkpoint,
        query=query,
        on_damage="skip",
    )
    return table.read()


PURCHASE_FEED_SQL = f"""{WITH_EVENTS}
SELECT event_id, "user", company, page, event_ms, record_ms - event_ms AS delay_ms
FROM sound WHERE action = 'purchase'"""


def land_raw_events(
    spark: SparkSession, folder: str, group: str = "raw-lander"
) -> DataFrame:
    """Land every record from the starting offsets of ``group`` onward as strings, and return the table.

    This consumer never fails on bad data. It decodes every value with the latest schema, ignoring the header,
    so older versions may be decoded incorrectly. Tombstones and undecodable values are written as nulls.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    landing_table = workspace.table("landed_events")
    starting_offsets = dataset.event_positions(group)
    catch_up(
        start_raw_landing,
        dataset.event_topic(),
        dataset.event_subject(),
        landing_table,
        workspace.checkpoint,
        start=starting_offsets,
    )
    return landing_table.read()


_LENIENT_ROWS = f"""{WITH_EVENTS} {AND_LENIENT}
SELECT event_id, "user", action, "timestamp", company, if(is_read, coalesce(page, 'None'), NULL) AS page FROM lenient"""

LANDED_RAW_EVENTS_SQL = (
    f"{_LENIENT_ROWS} WHERE {unread_by_group('raw-lander', 'lenient')}"
)


def preview_events(
    spark: SparkSession, folder: str, group: str = "console"
) -> DataFrame:
    """Print every record from the starting offsets of ``group`` onward, and return the printed rows.

    Values are decoded as in the raw landing job and are never truncated, so a developer sees exactly what
    would be written. No offsets are committed.
    """
    dataset = Dataset(spark, folder)
    preview_table = Workspace(spark).table("shown")
    starting_offsets = dataset.event_positions(group)
    catch_up(
        start_preview,
        dataset.event_topic(),
        dataset.event_subject(),
        start=starting_offsets,
        transcript=preview_table,
    )
    return preview_table.read()


PREVIEWED_EVENTS_SQL = f"{_LENIENT_ROWS} WHERE {unread_by_group('console', 'lenient')}"


def quarantine_damaged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into an event table and a quarantine table, and return the quarantined records.

    Each corrupt value is stored unchanged with the first check that it failed: too_short, bad_magic,
    unknown_schema or bad_body. Tombstones are not considered corrupt and are written to neither table.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    events = workspace.table("events")
    quarantine = workspace.table("quarantine")
    catch_up(
        start_validation,
        dataset.event_topic(),
        dataset.event_subject(),
        events,
        workspace.checkpoint,
        quarantine=quarantine,
    )
    return quarantine.read().select(
        "partition", "offset", "reason", "schema_id", F.hex("value").alias("value_hex")
    )


DAMAGED_RECORDS_SQL = f"""{WITH_EVENTS}
SELECT "partition", "offset",
       CASE WHEN octet_length(value) < 5 THEN 'too_short'
            WHEN NOT starts_with(hex(value), '00') THEN 'bad_magic'
            WHEN {HEADER_SCHEMA_ID} IN (SELECT schema_id FROM schema_registry WHERE subject = 'web-events-value')
            THEN 'bad_body' ELSE 'unknown_schema' END AS reason,
       if(octet_length(value) >= 5 AND starts_with(hex(value), '00'), {HEADER_SCHEMA_ID}, NULL) AS schema_id,
       hex(value) AS value_hex
FROM records WHERE value IS NOT NULL AND NOT is_sound"""


def halt_on_damaged_record(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict ingest, which fails on a corrupt record, and report how far each partition can be read.

    ``stop_offset`` is the offset of the partition's first corrupt record, or null. ``readable`` counts the valid
    records before it, and ``blocked`` counts all records from it onward, which await manual intervention.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.event_topic()
    subject = dataset.event_subject()
    try:
        catch_up(
            start_click_ingest,
            topic,
            subject,
            workspace.table("clicks"),
            workspace.checkpoint,
            on_damage="fail",
        )
    except StreamingQueryException as error:
        corrupt_record_match = CORRUPT_RECORD_ERROR.search(str(error))
        if corrupt_record_match is None:
            raise
        log.warning(
            "the strict ingest committed nothing of the batch with a %s",
            corrupt_record_match.group(),
        )
    return readable_extent(topic.read(), subject)


READABLE_EXTENT_SQL = f"""{WITH_EVENTS}
SELECT "partition", stop_offset, count(*) FILTER (is_sound AND coalesce("offset" < stop_offset, true)) AS readable,
       count(*) FILTER ("offset" >= stop_offset) AS blocked
FROM (
    SELECT *, min("offset") FILTER (value IS NOT NULL AND NOT is_sound) OVER (PARTITION BY "partition") AS stop_offset
    FROM records)
GROUP BY ALL"""


def consume_batch_from_offsets(
    spark: SparkSession, folder: str, group: str = "batch-export", runs: int = 2
) -> DataFrame:
    """Run a batch consumer ``runs`` times, and return the appended rows with the committed offsets.

    Each run appends the valid records from the group's offsets onward and commits the topic's end offsets, so
    later runs find no new records. Offsets are committed to a copy of the dataset's offsets table.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.event_topic()
    subject = dataset.event_subject()
    events = workspace.table("events")
    offsets_table = workspace.table("consumer_offsets").create_from(
        dataset.read("consumer_offsets")
    )
    for _ in range(runs):
        committed_offsets = consume(
            topic, subject, events, offsets_table, group, EVENT_FIELDS
        )
    return events.read().select(
        "partition",
        "offset",
        *EVENT_FIELDS,
        lookup_by_partition(committed_offsets).alias("saved_offset"),
    )


BATCH_EXPORT_SQL = f"""{WITH_EVENTS}
SELECT "partition", "offset", event_id, "user", action, "timestamp", company, saved_offset
FROM sound JOIN (SELECT "partition", max("offset") + 1 AS saved_offset FROM records GROUP BY ALL) USING ("partition")
WHERE {unread_by_group("batch-export", "sound")}"""
