"""Deduplicate events so that each is stored once despite producer retries."""

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.clicks import EVENT_FIELDS
from footfall.operators.records import decode
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch

_SUPERSEDING_SCHEMA = "event_id STRING, `partition` INT, `offset` BIGINT"
_NOT_SUPERSEDED_SQL = """
SELECT * FROM {arrivals} a LEFT ANTI JOIN {overtakings} o
ON a.event_id = o.event_id AND (o.`offset`, o.`partition`) < (a.`offset`, a.`partition`)"""


def start_deduplication(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Deduplicate on event_id, keeping the first record by offset and then partition.

    State holds only each ID's first position and its batch times. First records are appended to ``<name>_arrivals``.
    If a lagging partition delivers an earlier record, it is also appended, is recorded in ``<name>_overtakings``, and
    supersedes the old one in the ``<name>`` view. Results are thus independent of delivery order, with no buffering.
    """
    position_cols = ["partition", "offset"]
    columns = [
        "event_id",
        *position_cols,
        *[name for name in EVENT_FIELDS if name != "event_id"],
    ]
    events = decode(
        topic.stream(), subject, fields=EVENT_FIELDS, on_damage="skip"
    ).select(columns)
    # Each batch has a distinct timestamp, so an ID is new if its min and max batch times are equal.
    first_positions = (
        events.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(F.struct("offset", "partition")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    schemas = {
        "arrivals": events.schema.toNullable().toDDL(),
        "overtakings": _SUPERSEDING_SCHEMA,
    }
    arrivals_table, superseding_table = table.declare_view(
        _NOT_SUPERSEDED_SQL, **schemas
    )

    def write_batch(batch: Batch) -> None:
        batch_df = batch.cache(batch.rows)
        is_event = F.col("is_new").isNull()
        first_records = batch.cache(
            batch_df.where(is_event)
            .select(columns)
            .join(batch_df.where(~is_event)[*position_cols, "is_new"], position_cols)
        )
        if first_records.where("NOT is_new").count():
            batch.sink(
                superseding_table,
                first_records.where("NOT is_new")
                .select("event_id", *position_cols)
                .hint("rebalance"),
            )
        batch.sink(arrivals_table, first_records.select(columns))

    # Union the events with the aggregate to keep their fields out of the state store.
    combined = events.unionByName(
        first_positions.select("first.*", "is_new"), allowMissingColumns=True
    )
    return for_each_batch(
        combined,
        write_batch,
        claim_checkpoint(checkpoint, arrivals_table, superseding_table),
        trigger,
        "update",
    )
