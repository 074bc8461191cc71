"""Keep a job running through schema changes."""

import dataclasses
import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import framing
from footfall.operators.records import UNCHECKED_ID_ERROR, classify_records
from footfall.sources.registry import Registry, Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.monitoring import ProgressRecorder, monitor_query
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch
from footfall.streaming.upserts import UpsertTable

log = logging.getLogger(__name__)

# Backoff delays for an unreachable registry. Once they are exhausted, the batch fails and can be retried.
_RETRY_SECONDS = (1, 5, 30)


def follow_registry(
    start: Callable[[Subject], StreamingQuery],
    fetch_subject: Callable[[], Subject],
    record: ProgressRecorder | None = None,
) -> None:
    """Run a job until it terminates, restarting it from its checkpoint whenever its subject has a new version.

    A record with a new schema version may arrive before the change is detected. Its batch then fails, regardless
    of the job's corrupt record mode, and is retried after a registry refresh. A schema ID that is still unknown
    is treated as corrupt and is not looked up again until the subject changes. Other failures propagate, including
    a registry that stays unreachable while a record needs a lookup.
    """
    active, checked_ms, latest, absent_ids = (
        None,
        _now_ms(),
        fetch_subject(),
        frozenset(),
    )

    def has_subject_changed() -> bool:
        nonlocal checked_ms, latest
        try:
            checked_ms, latest = _now_ms(), fetch_subject()
        except OSError as error:
            log.warning(
                "the registry cannot be reached, so %s is taken as unchanged: %s",
                latest.name,
                error,
            )
        return latest != active

    while latest != active:
        active = dataclasses.replace(
            latest, checked_ms=checked_ms, absent_ids=absent_ids
        )
        absent_ids = frozenset()
        log.info(
            "starting with version %d of %s", active.version().version, active.name
        )
        try:
            monitor_query(start(active), record, until=has_subject_changed)
        except StreamingQueryException as error:
            if unchecked_id_match := UNCHECKED_ID_ERROR.search(str(error)):
                checked_ms, latest = _now_ms(), _fetch_with_retry(fetch_subject)
                active, absent_ids = None, active.absent_ids | {
                    int(unchecked_id_match[1])
                }
            elif not has_subject_changed():
                raise


def start_outcome_counts(
    topic: Topic,
    registry: Registry,
    table: Table,
    checkpoint: str,
    *,
    field: str = "action",
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain record counts by outcome, writer schema version and ``field`` during a schema rollout.

    The outcome is decoded, tombstone, unknown_schema or damaged, so every record in the topic is counted. A new
    version needs no restart: a batch with an unknown schema ID reloads the subject before decoding. If the
    registry is unreachable, that batch retries and then fails, so no records are skipped.
    """
    subject = Subject.load(registry, f"{topic.name}-value")
    keys = ["outcome", "version", field]
    totals = UpsertTable(
        table, f"outcome STRING, version INT, `{field}` STRING, records BIGINT", keys
    )

    def update_counts(batch: Batch) -> None:
        nonlocal subject
        value, is_valid = F.col("value"), F.col("sound")
        has_unknown_schema = (
            framing.is_framed(value)
            & subject.version_of(framing.schema_id(value)).isNull()
        )
        if batch.cache(batch.rows).where(has_unknown_schema).count():
            subject = _fetch_with_retry(lambda: Subject.load(registry, subject.name))
        outcome = (
            F.when(is_valid, "decoded")
            .when(value.isNull(), "tombstone")
            .when(F.col("reason") == "unknown_schema", "unknown_schema")
            .otherwise("damaged")
        )
        grouped = classify_records(batch.rows, subject, fields=[field]).groupBy(
            outcome.alias("outcome"),
            F.when(is_valid, subject.version_of(F.col("schema_id"))).alias("version"),
            F.col("record")[field].cast("string").alias(field),
        )
        batch_counts = batch.cache(
            grouped.agg(F.count("*").alias("records"), F.lit(True).alias("is_new"))
        )
        combined = batch_counts.unionByName(
            totals.current(among=batch_counts.select(keys)), allowMissingColumns=True
        )
        new_totals = combined.groupBy(keys).agg(
            F.sum("records").alias("records"), F.bool_or("is_new").alias("has_changed")
        )
        totals.apply(batch, new_totals.where("has_changed"))

    return for_each_batch(
        topic.stream().select("value"),
        update_counts,
        claim_checkpoint(checkpoint, totals.changes),
        trigger,
    )


def _fetch_with_retry(fetch_subject: Callable[[], Subject]) -> Subject:
    for delay in _RETRY_SECONDS:
        try:
            return fetch_subject()
        except OSError as error:
            log.warning(
                "the registry cannot be reached; asking again in %s s: %s", delay, error
            )
            time.sleep(delay)
    return fetch_subject()


def _now_ms() -> int:
    return time.time_ns() // 1_000_000
