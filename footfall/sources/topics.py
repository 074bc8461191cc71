"""Topics of keyed records, backed by Kafka or by Parquet files with the Kafka source schema."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from footfall.sources.commits import VISIBLE_FILES_GLOB, append_files
from footfall.sources.paths import SharedPath
from footfall.sources.positions import (
    PartitionOffsets,
    end_positions,
    is_unread,
    lookup_by_partition,
)

RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestamptype INT"
)
RECORD_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestamptype",
)

# Per-core limits on how much of a backlog one micro-batch reads.
_BYTES_PER_CORE = 256 * 2**20
RECORDS_PER_CORE = 2_000_000

StartingOffsets = Literal["earliest", "latest"] | PartitionOffsets


class TopicNotEmpty(ValueError):
    """Raised when a job that populates a whole topic targets one that already has records."""


class Topic(Protocol):
    """The interface that jobs use to read from and write to a topic."""

    spark: SparkSession
    name: str
    partitions: int

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def read_range(self, start: PartitionOffsets, end: PartitionOffsets) -> DataFrame:
        """Read offsets from ``start`` (inclusive) to ``end`` (exclusive) for the partitions in ``end``."""

    def stream(
        self,
        start: StartingOffsets = "earliest",
        checkpoint_dir: SharedPath | None = None,
    ) -> DataFrame:
        """Stream records from ``start``, which only applies on the job's first run with ``checkpoint_dir``.

        A backlog is read in micro-batches sized to the cluster.
        """

    def send(
        self, messages: DataFrame, commit_marker: SharedPath | None = None
    ) -> None:
        """Append (key, value, partition) rows. The topic assigns their offsets and timestamps."""


@dataclass(frozen=True)
class StoredTopic:
    """A topic backed by a Parquet file or an append-only directory of Parquet files.

    ``options`` are passed to Spark's file stream source.
    """

    spark: SparkSession = field(repr=False, compare=False)
    name: str
    location: str
    partitions: int = 3
    options: Mapping[str, str] = field(default_factory=dict, compare=False)
    _end_by_size: dict[int, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def path(self) -> SharedPath:
        return SharedPath(self.spark, self.location)

    def create(self) -> "StoredTopic":
        """Create the topic directory so consumers can start before the first record arrives."""
        self.path.make_folder()
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.location)

    def read_range(self, start: PartitionOffsets, end: PartitionOffsets) -> DataFrame:
        offset = F.col("offset")
        return self.read().where(
            is_unread(start)
            & (offset < max(end.values()))
            & (offset < lookup_by_partition(end))
        )

    def stream(
        self,
        start: StartingOffsets = "earliest",
        checkpoint_dir: SharedPath | None = None,
    ) -> DataFrame:
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        source = (
            f"{self.path.parent.as_pattern}/{{{self.path.name}}}"
            if self.path.is_file()
            else self.location
        )
        reader = self.spark.readStream.schema(RECORD_SCHEMA)
        if "maxFilesPerTrigger" not in self.options:
            reader = reader.option(
                "maxBytesPerTrigger",
                _BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism,
            )
        records = reader.options(**self.options).parquet(source)
        start_offsets = self._first_positions(
            start, checkpoint_dir and checkpoint_dir / "start.json"
        )
        return records.where(is_unread(start_offsets)) if start_offsets else records

    def send(
        self, messages: DataFrame, commit_marker: SharedPath | None = None
    ) -> None:
        # Each task assigns offsets from its own range, which leaves gaps but avoids a shuffle.
        end_offset = self._end()
        observation = Observation()
        offset = F.monotonically_increasing_id() + end_offset
        now = F.date_trunc("millisecond", F.current_timestamp())
        records = messages.withColumns(
            {"offset": offset, "timestamp": now, "timestamptype": F.lit(0)}
        )
        records = records.observe(observation, (F.max("offset") + 1).alias("end"))
        already_committed = commit_marker and commit_marker.exists()
        append_files(self._writer(records), self.path, commit_marker)
        if not already_committed:
            self._end_by_size[self.path.size()] = observation.get["end"] or end_offset

    def store(self, records: DataFrame) -> None:
        """Append records, preserving their partitions, offsets and timestamps."""
        append_files(self._writer(records), self.path)

    def fill(self, records: DataFrame) -> None:
        """Populate a new topic. A non-empty topic is rejected, since a rerun would duplicate every offset."""
        if self.path.is_file() or self.path.first(VISIBLE_FILES_GLOB):
            raise TopicNotEmpty(
                f"{self.location} already holds records; name a new folder"
            )
        self.store(records)

    def records_since(self, modified_ms: int, excluded_files: Collection[str]) -> int:
        """Count records in files modified at or after ``modified_ms``, skipping ``excluded_files``.

        Older files are not opened.
        """
        is_recent = F.unix_millis("_metadata.file_modification_time") >= modified_ms
        return (
            self.read()
            .where(is_recent & ~F.col("_metadata.file_name").isin(list(excluded_files)))
            .count()
        )

    def _end(self) -> int:
        """Return the topic's highest end offset, recomputing it only if the topic changed since the last ``send``."""
        if not self.path.exists():
            return 0
        cached_offset = self._end_by_size and self._end_by_size.pop(self.path.size(), 0)
        return cached_offset or max(end_positions(self.read()).values(), default=0)

    def _writer(self, records: DataFrame) -> DataFrameWriter:
        return (
            records.withColumn("topic", F.lit(self.name))
            .select(*RECORD_COLUMNS)
            .write.format("parquet")
        )

    def _first_positions(
        self, start: StartingOffsets, offsets_file: SharedPath | None
    ) -> PartitionOffsets:
        """Resolve the starting offsets once and save them with the checkpoint, as a file source has no "latest"."""
        if offsets_json := offsets_file and offsets_file.read_text():
            return dict(json.loads(offsets_json))
        match start:
            case "earliest":
                offsets = {}
            case "latest":
                offsets = end_positions(self.read())
            case _:
                offsets = dict(start)
        if offsets_file:
            offsets_file.write_text(json.dumps(list(offsets.items())))
        return offsets


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's connector, which provides at-least-once writes."""

    spark: SparkSession = field(repr=False, compare=False)
    name: str
    servers: str
    partitions: int = 3
    options: Mapping[str, str] = field(default_factory=dict, compare=False)

    def source_options(self, start: StartingOffsets = "earliest") -> dict[str, str]:
        """Build the Kafka source options. ``minPartitions`` splits topic partitions as needed to use every core."""
        if not isinstance(start, str):
            earliest = -2
            start = json.dumps(
                {self.name: {p: start.get(p, earliest) for p in range(self.partitions)}}
            )
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(RECORDS_PER_CORE * cores),
            **self.options,
        }

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.source_options())
            .load()
            .select(*RECORD_COLUMNS)
        )

    def range_options(
        self, start: PartitionOffsets, end: PartitionOffsets
    ) -> dict[str, str]:
        """Build the Kafka source options for an offset range.

        ``failOnDataLoss`` is disabled because the range can extend past the end of a low-volume partition,
        which the connector would report as data loss.
        """
        ending_offsets = json.dumps(
            {self.name: {p: end.get(p, 0) for p in range(self.partitions)}}
        )
        return {
            **self.source_options(start),
            "endingOffsets": ending_offsets,
            "failOnDataLoss": "false",
        }

    def read_range(self, start: PartitionOffsets, end: PartitionOffsets) -> DataFrame:
        return (
            self.spark.read.format("kafka")
            .options(**self.range_options(start, end))
            .load()
            .select(*RECORD_COLUMNS)
        )

    def stream(
        self,
        start: StartingOffsets = "earliest",
        checkpoint_dir: SharedPath | None = None,
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start)
        )
        return reader.load().select(*RECORD_COLUMNS)

    def send(
        self, messages: DataFrame, commit_marker: SharedPath | None = None
    ) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("key", "value", "partition").write.format("kafka").options(
            **options
        ).save()

    def backlog(self, source: SourceProgress) -> int:
        """Return the total consumer lag: the latest offsets when the batch started, minus the batch's end offsets."""
        latest, consumed = (
            json.loads(text)[self.name]
            for text in (source.latestOffset, source.endOffset)
        )
        return sum(latest.values()) - sum(consumed.values())
