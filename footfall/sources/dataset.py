"""Access to a directory that stores a site's events, topics and schemas as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.paths import SharedPath
from footfall.sources.positions import (
    OFFSETS_SCHEMA,
    PartitionOffsets,
    get_group_offsets,
)
from footfall.sources.registry import REGISTRY_SCHEMA, Subject
from footfall.sources.tables import Table
from footfall.sources.topics import StoredTopic
from footfall.sources.workspace import Workspace

EVENT_TOPIC = "web-events"
PROFILE_TOPIC = "user-profiles"
ORDER_TOPIC = "shop-orders"

SCHEMAS = {
    "site_events": "event_id STRING, `user` STRING, action STRING, `timestamp` BIGINT, company STRING, page STRING",
    "landed_events": "event_id STRING, `user` STRING, action STRING, `timestamp` STRING, company STRING, page STRING",
    "stored_clicks": "event_id STRING, `user` STRING, action STRING, event_time TIMESTAMP, company STRING",
    "schema_registry": REGISTRY_SCHEMA,
    "order_schemas": REGISTRY_SCHEMA,
    "consumer_offsets": OFFSETS_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a directory, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))

    def table(self, name: str) -> Table:
        """Register a dataset table in the catalog so it can be queried by name, and return it."""
        if not SharedPath(self.spark, self.location(name)).exists():
            raise FileNotFoundError(f"the dataset has no {self.location(name)}")
        return (
            Workspace(self.spark)
            .table(name, self.location(name))
            .declare(SCHEMAS[name])
        )

    def site_events(self) -> DataFrame:
        """Return typed events as the producer receives them. Rows with the same event_id are duplicates."""
        return self.read("site_events")

    def event_topic(self) -> StoredTopic:
        return StoredTopic(self.spark, EVENT_TOPIC, self.location("event_topic"))

    def profile_topic(self) -> StoredTopic:
        return StoredTopic(self.spark, PROFILE_TOPIC, self.location("profile_topic"))

    def order_topic(self) -> StoredTopic:
        return StoredTopic(self.spark, ORDER_TOPIC, self.location("order_topic"))

    def event_subject(self) -> Subject:
        return Subject.fetch(self.read("schema_registry"), f"{EVENT_TOPIC}-value")

    def profile_subject(self) -> Subject:
        return Subject.fetch(self.read("schema_registry"), f"{PROFILE_TOPIC}-value")

    def order_subject(self) -> Subject:
        return Subject.fetch(self.read("order_schemas"), f"{ORDER_TOPIC}-value")

    def event_positions(self, group: str) -> PartitionOffsets:
        """Return a consumer group's committed offsets for the event topic."""
        return get_group_offsets(self.read("consumer_offsets"), group, EVENT_TOPIC)
