"""Route undecodable records to a quarantine table instead of dropping them or failing the stream."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.records import (
    QUARANTINE_SCHEMA,
    classify_records,
    get_corrupt_records,
    get_valid_rows,
)
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import (
    EVERY_10_SECONDS,
    Batch,
    Trigger,
    append_streams,
    for_each_batch,
)

log = logging.getLogger(__name__)


def start_typed_ingest(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    quarantine: Table,
    version: int | None = None,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Ingest any subject exactly once into the typed columns of schema ``version``, for any table provider.

    Dates, timestamps and decimals keep their logical types, including in nested values. Corrupt records are
    written unchanged to ``quarantine``, as are valid records that this version cannot read, which get the
    reason "incompatible". Tombstones are skipped.
    """
    classified = classify_records(
        topic.stream(), subject, version=version, allow_incompatible=True
    )
    valid_df = get_valid_rows(classified)
    streams = {
        table.declare(valid_df.schema): valid_df,
        quarantine.declare(QUARANTINE_SCHEMA): get_corrupt_records(classified),
    }
    return append_streams(streams, claim_checkpoint(checkpoint, *streams), trigger)


def start_validation(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    quarantine: Table,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Append valid rows to ``table`` and raw corrupt records, with their failure reason, to ``quarantine``.

    Both are plain file tables with no file sink log, so a redrive can move records from one to the other.
    """
    classified = classify_records(topic.stream(), subject)
    table.declare(get_valid_rows(classified).schema)
    quarantine.declare(QUARANTINE_SCHEMA)

    def write_batch(batch: Batch) -> None:
        batch.append(
            table, get_valid_rows(quarantine_corrupt_records(batch, quarantine))
        )

    return for_each_batch(
        classified,
        write_batch,
        claim_checkpoint(checkpoint, table, quarantine),
        trigger,
    )


def quarantine_corrupt_records(batch: Batch, quarantine: Table) -> DataFrame:
    """Quarantine a classified batch's corrupt records and return all its rows, cached so they are decoded only once.

    The raw ``value`` of valid records is emptied, since caching it alongside the decoded fields would double memory use.
    """
    pruned_value = F.when(F.col("sound"), F.lit(b"")).otherwise(F.col("value"))
    classified = batch.cache(batch.rows.withColumn("value", pruned_value))
    corrupt_df = get_corrupt_records(classified)
    if count := corrupt_df.count():
        log.warning(
            "batch %d: setting %d damaged records aside in %s",
            batch.id,
            count,
            quarantine.name,
        )
        batch.append(quarantine, corrupt_df.hint("rebalance"))
    return classified
