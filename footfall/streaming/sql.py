"""Streaming SQL: run a query over the typed event stream and insert the results into a table."""

from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import ms_to_timestamp
from footfall.operators.clicks import WATERMARK_DELAY
from footfall.operators.clocks import repair_times
from footfall.operators.records import CorruptRecordMode, decode
from footfall.operators.sql import run_ansi_sql
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import EVERY_10_SECONDS, Trigger, append_stream


def start_sql_insert(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    query: str,
    view: str = "event_stream",
    on_damage: CorruptRecordMode = "fail",
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Replay the topic as a streaming view and append the results of a SQL query over it, exactly once.

    ``view`` has the latest schema version's fields and a watermarked ``event_time``, so the query can
    also group by time windows. If the table does not exist, it is created with the query's schema.

    ``event_time`` is the client timestamp when plausible and is otherwise repaired from the record
    timestamp; ``clock`` indicates which. A client whose clock is a year ahead therefore cannot advance the
    watermark. ``client_time`` is the original client timestamp. Dropped late rows are logged per batch;
    Spark counts them after partial aggregation. Identifiers may be double-quoted.
    """
    events = decode(topic.stream(), subject, on_damage=on_damage).withColumn(
        "client_time", ms_to_timestamp("timestamp")
    )
    repair_times(events).withWatermark(
        "event_time", WATERMARK_DELAY
    ).createOrReplaceTempView(view)
    result_df = run_ansi_sql(topic.spark, query)
    table.declare(result_df.schema)
    return append_stream(
        result_df.to(table.read().schema),
        table,
        claim_checkpoint(checkpoint, table),
        trigger,
    )
