"""Publish a stream of events to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.publishing import encode_valid_events, get_rejected_events
from footfall.operators.records import DATA_QUALITY_OBSERVATION, validate
from footfall.sources.paths import SharedPath
from footfall.sources.registry import Schema
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch


def start_publishing(
    events: DataFrame,
    schema: Schema,
    topic: Topic,
    checkpoint: str,
    *,
    key: str = "event_id",
    refused: Table | None = None,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Publish the events that conform to ``schema``.

    Rejected events are counted in each batch's progress metrics and appended to ``refused``, if given.
    """
    validated = validate(events, schema).observe(
        DATA_QUALITY_OBSERVATION, F.count("refusal").alias("refused_events")
    )
    if refused:
        refused.declare(validated.schema)

    def publish_batch(batch: Batch) -> None:
        if refused:
            batch.append(refused, get_rejected_events(batch.cache(batch.rows)))
        topic.send(
            encode_valid_events(batch.rows, schema, topic, key),
            batch.receipt(f"topic-{topic.name}"),
        )

    return for_each_batch(
        validated, publish_batch, SharedPath(topic.spark, checkpoint), trigger
    )
