"""Exactly-once sinks: Spark's built-in sinks for plain appends, and idempotent micro-batches for everything else."""

import json
import math
import time
from collections import deque
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import configured
from footfall.sources.commits import SINK_LOG_DIR
from footfall.sources.paths import SharedPath
from footfall.sources.tables import Table
from footfall.streaming.checkpoints import (
    SIDE_CHECKPOINT_DIR,
    CheckpointMismatch,
    get_last_batch_id,
    require_clean_stop,
)

Trigger = Mapping[str, Any]

EVERY_10_SECONDS: Trigger = MappingProxyType({"processingTime": "10 seconds"})
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# State that is never evicted by a watermark outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class Batch:
    """A micro-batch. Spark replays it after a failure, so every operation here is idempotent."""

    rows: DataFrame
    id: int
    notes: SharedPath
    cached: list[DataFrame] = field(default_factory=list)

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, *_) -> None:
        for df in reversed(self.cached):
            df.unpersist()

    def receipt(self, destination: str) -> SharedPath:
        return self.notes / f"to-{destination}"

    def append(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows unless a previous attempt at this batch already did. Call at most once per table."""
        table.append(df, self.receipt(table.name), partition_by)

    def sink(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Like ``append``, but use Spark's file sink, which commits atomically without moving files.

        Falls back to ``append`` if the table has data but no sink log, since a new log would hide the existing rows.
        """
        table_dir = table.folder()
        log_id_file = self.notes / f"entry-in-{table.name}"
        if not (table_dir / SINK_LOG_DIR).exists():
            if log_id_file.exists():
                raise CheckpointMismatch(
                    f"{table.name} was rewritten while batch {self.id} was unfinished; rebuild it"
                )
            if (
                not table.plain_files
                or table.has_data()
                or self.receipt(table.name).exists()
            ):
                self.append(table, df, partition_by)
                return
        sink = _file_sink(table_dir, table.provider, partition_by)
        # Sink log IDs must be consecutive, but a batch may skip a table or write to it once per offset range.
        if not log_id_file.exists():
            log_id_file.write_text(str(get_last_batch_id(table_dir / SINK_LOG_DIR) + 1))
        sink.addBatch(int(log_id_file.read_text()), df._jdf)
        table.spark.catalog.refreshTable(table.name)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch ends to avoid recomputing it."""
        self.cached.append(df.persist())
        return df

    def carry(self, state: Any) -> None:
        """Save a small JSON-serializable state value for the next batch."""
        state_file = self.notes / "carried.json"
        if not state_file.exists():
            state_file.write_text(json.dumps(state))

    def carried(self, initial: Any) -> Any:
        """Return the state saved by the previous batch, or ``initial`` for the first batch."""
        return (
            json.loads((self.notes.parent / (self.id - 1) / "carried.json").read_text())
            if self.id
            else initial
        )


class CompositeStreamingQuery(StreamingQuery):
    """Two streaming queries that run, fail and stop as one job. Progress is reported for the main query."""

    def __init__(self, main: StreamingQuery, side: StreamingQuery):
        super().__init__(main._jsq)
        self._queries = (main, side)

    @property
    def isActive(self) -> bool:
        return (
            any(query.isActive for query in self._queries) and self.exception() is None
        )

    def exception(self) -> StreamingQueryException | None:
        return next(filter(None, (query.exception() for query in self._queries)), None)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        deadline = math.inf if timeout is None else time.monotonic() + timeout
        for query in self._queries:
            while query.isActive and self.isActive and time.monotonic() < deadline:
                with suppress(StreamingQueryException):
                    query.awaitTermination(min(1, timeout or 1))
        if failure := self.exception():
            self.stop()
            raise failure
        return not self.isActive

    def processAllAvailable(self) -> None:
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()


def append_stream(
    stream: DataFrame, table: Table, checkpoint_dir: SharedPath, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a declared table. Readers see committed rows only.

    Spark's file sink cannot resume after a batch job has compacted or rewritten the table, because the
    sink log is gone. In that case, fall back to ``foreachBatch`` appends from the same checkpoint.
    """
    if (
        table.plain_files
        and (checkpoint_dir / "offsets").exists()
        and not (table.folder() / SINK_LOG_DIR).exists()
    ):
        if not (checkpoint_dir / "batches").exists():
            require_clean_stop(checkpoint_dir, table)
            (checkpoint_dir / "batches").make_folder()
        return for_each_batch(
            stream,
            lambda batch: batch.append(table, batch.rows),
            checkpoint_dir,
            trigger,
        )
    return (
        _writer(stream, checkpoint_dir, trigger)
        .format(table.provider)
        .outputMode("append")
        .toTable(table.name)
    )


def append_streams(
    streams: Mapping[Table, DataFrame], checkpoint_dir: SharedPath, trigger: Trigger
) -> StreamingQuery:
    """Append a main and a side stream to their tables, using each table provider's sink.

    The streams are checkpointed separately, so writes are exactly-once per table, but one may be a batch ahead.
    """
    (main_table, main_stream), (side_table, side_stream) = streams.items()
    main_query = append_stream(main_stream, main_table, checkpoint_dir, trigger)
    try:
        return CompositeStreamingQuery(
            main_query,
            append_stream(
                side_stream, side_table, checkpoint_dir / SIDE_CHECKPOINT_DIR, trigger
            ),
        )
    except Exception:
        main_query.stop()
        raise


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint_dir: SharedPath,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch. Use ``mode="update"`` for streaming aggregations."""
    metadata_dirs = deque()

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with Batch(df, batch_id, checkpoint_dir / "batches" / batch_id) as batch:
            is_replay = batch.notes.exists()
            if is_replay and mode == "update":
                # A replayed batch may skip its writes, but the state store only commits once the rows have been read.
                batch.cache(df).count()
            handler(batch)
        if not is_replay:
            metadata_dirs.append(batch.notes)
        if len(metadata_dirs) > 2:
            metadata_dirs.popleft().discard()

    spark = stream.sparkSession
    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with configured(spark, missing_settings):
        return (
            _writer(stream, checkpoint_dir, trigger)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )


def _file_sink(table_dir: SharedPath, provider: str, partition_by: str | None):
    """Create a JVM ``FileStreamSink``, which PySpark only exposes for a whole stream via ``writeStream``.

    The sink skips batch IDs that are already in its log.
    """
    jvm = table_dir.spark._jvm
    package = "org.apache.spark.sql.execution"
    file_format = getattr(
        jvm, f"{package}.datasources.{provider}.{provider.title()}FileFormat"
    )()
    partition_cols = jvm.PythonUtils.toSeq([partition_by] if partition_by else [])
    options = jvm.PythonUtils.toScalaMap({})
    sink_class = getattr(jvm, f"{package}.streaming.sinks.FileStreamSink")
    return sink_class(
        table_dir.spark._jsparkSession,
        str(table_dir),
        file_format,
        partition_cols,
        options,
    )


def _writer(
    stream: DataFrame, checkpoint_dir: SharedPath, trigger: Trigger
) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", str(checkpoint_dir)).trigger(
        **trigger
    )
