"""Alert when a company's site stops sending events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import HOUR
from footfall.operators.records import decode
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch
from footfall.streaming.spans import extend_spans
from footfall.streaming.upserts import UpsertTable


def start_silence_alerts(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    patience: int = HOUR,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain one alert for each period in which a company was inactive for longer than ``patience``.

    The current time is the latest record time across all companies. An alert has a null ``to_ms``
    while the company is inactive, is closed when records resume, and is retracted if late records fill the gap.
    Each transition adds a row to ``<name>_changes``, which serves as the notification feed.
    """
    activity = UpsertTable(
        table.companion("activity"),
        "company STRING, start_ms BIGINT, end_ms BIGINT",
        ["company", "start_ms"],
    )
    alerts = UpsertTable(
        table, "company STRING, from_ms BIGINT, to_ms BIGINT", ["company", "from_ms"]
    )

    def update_alerts(batch: Batch) -> None:
        extend_spans(batch, activity, batch.rows, "record_ms", patience)
        alerts.synchronise(batch, _find_inactivity_gaps(activity.current(), patience))

    events = decode(topic.stream(), subject, fields=["company"], on_damage="skip")
    return for_each_batch(
        events,
        update_alerts,
        claim_checkpoint(checkpoint, activity.changes, alerts.changes),
        trigger,
    )


def _find_inactivity_gaps(activity: DataFrame, patience: int) -> DataFrame:
    """Return the gaps after activity spans. A company has at most one span per ``patience`` interval of history."""
    latest_ms = activity.agg(F.max("end_ms")).scalar()
    next_start_ms = F.lead("start_ms").over(
        Window.partitionBy("company").orderBy("start_ms")
    )
    gaps = activity.select(
        "company", F.col("end_ms").alias("from_ms"), next_start_ms.alias("to_ms")
    )
    return gaps.where(F.coalesce("to_ms", latest_ms) - F.col("from_ms") > patience)
