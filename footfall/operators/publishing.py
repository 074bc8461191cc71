"""Publish a batch of events to a topic as keyed Avro records with a schema id header."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from footfall.operators.records import encode, validate
from footfall.sources.registry import Registry, Schema, Subject, register
from footfall.sources.tables import Table
from footfall.sources.topics import Topic

log = logging.getLogger(__name__)


class PublishCounts(NamedTuple):
    published: int
    refused: int


def publish(
    events: DataFrame,
    schema: Schema,
    topic: Topic,
    *,
    key: str = "event_id",
    refused: Table | None = None,
) -> PublishCounts:
    """Publish the events that conform to ``schema``, partitioned by ``key``.

    Returns the published and rejected counts. If a ``refused`` table is given, rejected events are
    appended to it with their rejection reason.
    """
    validated = validate(events, schema)
    observation = Observation()
    metrics = [
        F.count_if(F.col("refusal").isNull()).alias("published"),
        F.count("refusal").alias("refused"),
    ]
    topic.send(
        encode_valid_events(
            validated.observe(observation, *metrics), schema, topic, key
        )
    )
    counts = PublishCounts(**observation.get)
    if counts.refused:
        log.warning("%s: published %d events and refused %d", topic.name, *counts)
    if refused:
        refused.declare(validated.schema)
        if counts.refused:
            refused.append(get_rejected_events(validated))
    return counts


def register_and_publish(
    events: DataFrame,
    text: str,
    registry: Registry,
    topic: Topic,
    *,
    key: str = "event_id",
    refused: Table | None = None,
) -> PublishCounts:
    """Register a producer's Avro schema under the topic's subject, then publish with the assigned schema id.

    Nothing is published if the registry rejects the schema.
    """
    subject_name = f"{topic.name}-value"
    schema_id = register(registry, subject_name, text)
    return publish(
        events,
        Subject.load(registry, subject_name).with_id(schema_id),
        topic,
        key=key,
        refused=refused,
    )


def encode_valid_events(
    validated: DataFrame, schema: Schema, topic: Topic, key: str
) -> DataFrame:
    return encode(
        validated.where(F.col("refusal").isNull()), schema, key, topic.partitions
    )


def get_rejected_events(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("refusal").isNotNull())
