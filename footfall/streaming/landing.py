"""Consumers that store or print every record of a topic, with columns derived from the registered schema."""

import json
import sys
from collections.abc import Iterator
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.records import (
    DATA_QUALITY_OBSERVATION,
    CorruptRecordMode,
    decode,
    decode_as_text,
    decoded_schema,
)
from footfall.sources.registry import Schema, Subject
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import Table
from footfall.sources.topics import StartingOffsets, Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import EVERY_10_SECONDS, Trigger, append_stream


def start_raw_landing(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    start: StartingOffsets = "latest",
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Tail a topic and append every record as string columns, decoded leniently with the latest schema version.

    Unreadable records never fail the job: they are written as nulls and counted in the batch's progress
    metrics. After a new version is registered, a restart adds its new fields to the table.
    """
    schema = subject.version()
    table.declare(_string_columns_ddl(schema))
    checkpoint_dir = claim_checkpoint(checkpoint, table)
    return append_stream(
        _decode_leniently(topic.stream(start, checkpoint_dir), schema),
        table,
        checkpoint_dir,
        trigger,
    )


def start_typed_landing(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    version: int | None = None,
    on_damage: CorruptRecordMode = "null",
    start: StartingOffsets = "latest",
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Tail a topic and append each record as the typed columns of ``version``, regardless of its writer schema.

    Restarting with a wider schema version adds the missing columns and resumes from the same checkpoint.
    The new columns are null for existing rows.
    """
    table.declare(decoded_schema(subject.version(version)))
    checkpoint_dir = claim_checkpoint(checkpoint, table)
    events = decode(
        topic.stream(start, checkpoint_dir),
        subject,
        version=version,
        on_damage=on_damage,
    )
    return append_stream(events, table, checkpoint_dir, trigger)


def start_preview(
    topic: Topic,
    subject: Subject,
    *,
    start: StartingOffsets = "latest",
    console: str | None = None,
    transcript: Table | None = None,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Decode each incoming record leniently and print it in full as a JSON line. Offsets are not kept between runs.

    Spark's console sink would collect a whole batch to show twenty rows. Instead, each task prints its own
    rows to its executor's stdout, or to the file or terminal at ``console`` on that machine. In local mode,
    stdout is the terminal. Printed rows are also appended to ``transcript``, if given.
    """

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with (
            open(console, "a", encoding="utf-8") if console else nullcontext(sys.stdout)
        ) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(f"{json.dumps(row, ensure_ascii=False)}\n")
                    out.flush()
                yield batch

    decoded = _decode_leniently(topic.stream(start), subject.version())
    checkpoint_dir = new_scratch_path(topic.spark)
    printed = decoded.mapInArrow(print_batches, decoded.schema)
    if transcript:
        return append_stream(
            printed, transcript.declare(decoded.schema), checkpoint_dir, trigger
        )
    return (
        printed.writeStream.format("noop")
        .option("checkpointLocation", str(checkpoint_dir))
        .trigger(**trigger)
        .start()
    )


def _string_columns_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` STRING" for name in schema.record.names)


def _decode_leniently(records: DataFrame, schema: Schema) -> DataFrame:
    decoded = decode_as_text(
        records, schema, keep=[F.col("value").isNotNull().alias("_has_value")]
    )
    is_unreadable = F.col("_has_value") & F.col(schema.record.names[0]).isNull()
    return decoded.observe(
        DATA_QUALITY_OBSERVATION, F.count_if(is_unreadable).alias("unreadable_values")
    ).drop("_has_value")
