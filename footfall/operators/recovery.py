"""Retry quarantined records, for example once their schema has been registered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.records import (
    classify_records,
    get_corrupt_records,
    record_fields,
    require_columns,
    get_valid_rows,
)
from footfall.sources.registry import Subject
from footfall.sources.scratch import materialize
from footfall.sources.tables import Table
from footfall.sources.topics import RECORD_COLUMNS
from footfall.streaming.checkpoints import require_no_pending_batch


def redrive(quarantine: Table, events: Table, subject: Subject) -> DataFrame:
    """Move the quarantined records that now decode into the event table, without reading the topic.

    Returns every retried record with its fields and a ``recovered`` flag. Safe to rerun after a partial
    failure: records already in the event table are not appended again. This requires partition and offset
    columns in that table. The click table has neither, and is repaired by a backfill instead.
    """
    require_columns(events.read(), "partition", "offset")
    require_no_pending_batch(quarantine, events)
    retried = materialize(
        classify_records(quarantine.read().select(*RECORD_COLUMNS), subject)
    )
    recovered = get_valid_rows(retried)
    min_offset, max_offset = recovered.agg(F.min("offset"), F.max("offset")).first()
    if min_offset is not None:
        events.add_missing_columns(recovered.schema)
        existing = events.read().where(F.col("offset").between(min_offset, max_offset))
        events.append(recovered.join(existing, ["partition", "offset"], "left_anti"))
        quarantine.replace(get_corrupt_records(retried))
    return retried.select(
        "partition",
        "offset",
        F.col("sound").alias("recovered"),
        *record_fields(retried)
    )
