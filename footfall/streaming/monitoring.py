"""Monitor streaming queries and record their progress metrics."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from footfall.functions.times import epoch_ms
from footfall.operators.records import DATA_QUALITY_OBSERVATION
from footfall.session import create_literal_df
from footfall.sources.paths import SharedPath
from footfall.sources.tables import Table
from footfall.sources.topics import StartingOffsets, StoredTopic, Topic
from footfall.streaming.sinks import AVAILABLE_NOW

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "batch_id BIGINT, started_ms BIGINT, records BIGINT, records_per_second DOUBLE, duration_ms BIGINT, "
    "write_ms BIGINT, checkpoint_ms BIGINT, backlog_records BIGINT, commit_delay_ms BIGINT"
)

ProgressRecorder = Callable[[Sequence[StreamingQueryProgress]], None]

_POLL_SECONDS = 10


def monitor_query(
    query: StreamingQuery,
    record: ProgressRecorder | None = None,
    until: Callable[[], bool] = lambda: False,
) -> None:
    """Block until the query ends or ``until`` returns true, logging completed batches and passing them to ``record``.

    A query failure is raised after the preceding batches have been reported. The query is always
    stopped on exit.
    """
    last_batch_id, done = -1, False
    try:
        while not done:
            with suppress(StreamingQueryException):
                query.awaitTermination(_POLL_SECONDS)
            done = not query.isActive or until()
            batches = [
                progress
                for progress in query.recentProgress
                if progress.batchId > last_batch_id
                and "addBatch" in progress.durationMs
            ]
            for progress in batches:
                _log_batch(progress)
                last_batch_id = progress.batchId
            if record and batches:
                record(batches)
        if not query.isActive:
            # Returns immediately, or raises if the query failed.
            query.awaitTermination()
    finally:
        query.stop()


def catch_up(start_job: Callable[..., StreamingQuery], *args, **options) -> None:
    """Run a job on all currently available data and block until it stops."""
    monitor_query(start_job(*args, **options, trigger=AVAILABLE_NOW))


class MonitoredTopic:
    """A topic wrapper that records its consumer's throughput, backlog and latency in a table.

    Pass it to any job in place of the topic, then call ``monitor_query(query, topic.record)``.
    """

    def __init__(self, topic: Topic, report: Table):
        self._topic = topic
        self._report = report.declare(PROGRESS_SCHEMA)
        self._newest_files: set[tuple[int, str]] = set()

    def __getattr__(self, name: str):
        return getattr(self._topic, name)

    def stream(
        self, start: StartingOffsets = "earliest", progress: SharedPath | None = None
    ) -> DataFrame:
        metrics = [F.unix_millis(F.min("timestamp")).alias("oldest_ms")]
        if isinstance(self._topic, StoredTopic):
            modified_ms = F.unix_millis("_metadata.file_modification_time").alias(
                "modified_ms"
            )
            metrics.append(
                F.collect_set(F.struct(modified_ms, "_metadata.file_name")).alias(
                    "files"
                )
            )
        return self._topic.stream(start, progress).observe("arrivals", *metrics)

    def record(self, batches: Sequence[StreamingQueryProgress]) -> None:
        """Append one metrics row per batch. Commit delay is the batch's end time minus its oldest record time."""
        rows = []
        for progress in batches:
            started_ms = epoch_ms(progress.timestamp)
            durations = progress.durationMs
            arrivals = progress.observedMetrics.get("arrivals")
            oldest_ms = arrivals and arrivals["oldest_ms"]
            rows.append(
                {
                    "batch_id": progress.batchId,
                    "started_ms": started_ms,
                    "records": progress.numInputRows,
                    "records_per_second": float(progress.processedRowsPerSecond),
                    "duration_ms": durations["triggerExecution"],
                    "write_ms": durations["addBatch"],
                    "checkpoint_ms": durations.get("walCommit", 0)
                    + durations.get("commitOffsets", 0),
                    "backlog_records": self._backlog(progress, arrivals),
                    "commit_delay_ms": (
                        None
                        if oldest_ms is None
                        else started_ms + durations["triggerExecution"] - oldest_ms
                    ),
                }
            )
        self._report.append(
            create_literal_df(self._report.spark, rows, PROGRESS_SCHEMA)
        )

    def _backlog(
        self, progress: StreamingQueryProgress, arrivals: Row | None
    ) -> int | None:
        """Count the records left after this batch, without relying on earlier metrics rows, which a crash can lose.

        Files are consumed oldest first, so the newest files seen mark the read position in a stored topic.
        """
        if not isinstance(self._topic, StoredTopic):
            return self._topic.backlog(progress.sources[0])
        files = arrivals["files"] if arrivals else []
        seen_files = self._newest_files | {
            (file["modified_ms"], file["file_name"]) for file in files
        }
        if not seen_files:
            return None
        max_modified_ms, _ = max(seen_files)
        self._newest_files = {
            (ms, name) for ms, name in seen_files if ms == max_modified_ms
        }
        return self._topic.records_since(
            max_modified_ms, [name for _, name in self._newest_files]
        )


def _log_batch(progress: StreamingQueryProgress) -> None:
    log.info(
        "batch %d: %d records in %d ms",
        progress.batchId,
        progress.numInputRows,
        progress.batchDuration,
    )
    quality_metrics = progress.observedMetrics.get(DATA_QUALITY_OBSERVATION)
    if quality_metrics and any(quality_metrics):
        log.warning("batch %d: %s", progress.batchId, quality_metrics.asDict())
    if late_count := sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    ):
        log.warning(
            "batch %d: %d rows were dropped as late", progress.batchId, late_count
        )
