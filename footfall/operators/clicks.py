"""Transform decoded events into click table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import ms_to_timestamp, utc_day
from footfall.operators.records import CorruptRecordMode, decode, require_columns
from footfall.sources.registry import Subject

# Event fields as published by producers. Later schema versions add a page and a referrer.
EVENT_FIELDS = ("event_id", "user", "action", "timestamp", "company")

CLICK_SCHEMA = "event_id STRING, `user` STRING, action STRING, event_time TIMESTAMP, company STRING"
CLICK_COLUMNS = ("event_id", "user", "action", "event_time", "company")

WATERMARK_DELAY = "5 seconds"


def with_event_time(
    events: DataFrame, column: str = "timestamp", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Add ``event_time`` from epoch milliseconds, or null if outside the supported date range.

    Streaming input also gets a watermark. The watermark alone drops nothing: late events are still written.
    """
    timestamped = events.withColumn("event_time", ms_to_timestamp(column))
    return (
        timestamped.withWatermark("event_time", delay)
        if events.isStreaming
        else timestamped
    )


def filter_action(events: DataFrame, action: str = "click") -> DataFrame:
    """Keep events that match ``action`` exactly and select the click table columns."""
    require_columns(events, *CLICK_COLUMNS)
    return events.where(F.col("action") == action).select(*CLICK_COLUMNS)


def extract_clicks(
    records: DataFrame,
    subject: Subject,
    action: str = "click",
    on_damage: CorruptRecordMode = "skip",
    version: int | None = None,
) -> DataFrame:
    """Decode records into click table rows, including duplicates and late events."""
    events = decode(
        records, subject, version=version, fields=EVENT_FIELDS, on_damage=on_damage
    )
    return filter_action(with_event_time(events), action)


def with_day(clicks: DataFrame) -> DataFrame:
    """Add the ``day`` partition column, the UTC date of ``event_time``."""
    return clicks.withColumn("day", utc_day(F.unix_millis("event_time")))


def align_to_table_schema(clicks: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``day`` to new clicks if the target table has that column."""
    return with_day(clicks) if "day" in target.columns else clicks


def with_epoch_ms(df: DataFrame) -> DataFrame:
    """Replace ``event_time`` with ``event_ms``, in epoch milliseconds and so independent of time zone."""
    return df.withColumn("event_time", F.unix_millis("event_time")).withColumnRenamed(
        "event_time", "event_ms"
    )
