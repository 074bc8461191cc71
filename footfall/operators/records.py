"""Convert between topic records and typed rows.

Every DataFrame transformation here is shuffle-free and supports both batch and streaming input.

A value is a *tombstone* if it is null. It is *valid* (the ``sound`` column) if it has a header with a
registered schema id, followed by a complete record of that schema. Any other value is *corrupt*.
"""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions import framing
from footfall.functions.avro_read import default_value, resolve
from footfall.functions.avro_split import Slot, split_fields
from footfall.functions.avro_text import as_text, needs_python_formatting
from footfall.functions.avro_types import SchemaError, spark_type
from footfall.functions.avro_write import is_encodable, to_avro
from footfall.functions.casts import safe_cast, is_lossless
from footfall.sources.registry import Schema, Subject
from footfall.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA

CorruptRecordMode = Literal["fail", "skip", "null"]

RECORD_METADATA_SCHEMA = "`partition` INT, `offset` BIGINT, record_ms BIGINT"
QUARANTINE_SCHEMA = f"{RECORD_SCHEMA}, reason STRING, schema_id BIGINT"

# Matches the error that strict decoding raises for a corrupt record.
CORRUPT_RECORD_ERROR = re.compile(
    r"damaged record at partition -?\d+, offset -?\d+: \w+"
)
# Matches the error that a job tracking the registry raises to request a refresh before rejecting a record.
UNCHECKED_ID_ERROR = re.compile(r"schema id (\d+) may have been registered since")

# Observation name under which streaming queries report their bad record counts.
DATA_QUALITY_OBSERVATION = "problems"


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise if a column is missing. Spark would otherwise resolve a missing ``user`` to the current user."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"the columns {missing} are missing from {df.columns}")


def parse_wire_format(records: DataFrame) -> DataFrame:
    """Add ``magic``, ``schema_id`` and ``body`` without validation. All are null if there is no header."""
    value = F.col("value")
    parts = {
        "magic": framing.magic_byte(value),
        "schema_id": framing.schema_id(value),
        "body": framing.body(value),
    }
    return records.withColumns(parts)


def classify_records(
    records: DataFrame,
    subject: Subject,
    *,
    version: int | None = None,
    fields: Sequence[str] | None = None,
    allow_incompatible: bool = False,
) -> DataFrame:
    """Decode each value with the writer schema identified by its header, keeping every record.

    Adds ``schema_id``, ``sound``, ``reason`` (why the value is corrupt, else null) and ``record``:
    a struct of ``fields`` resolved to the reader ``version``, all null unless the value is valid.
    Defaults to every field of the latest version. Unselected fields are still validated.

    A reader schema that could fail on a valid value is rejected up front. With ``allow_incompatible``,
    only the values it actually fails on are flagged, with ``sound`` false and the reason "incompatible".
    """
    reader_fields = {
        field.name: field for field in subject.version(version).record.fields
    }
    if unknown := set(fields or ()) - set(reader_fields):
        raise SchemaError(
            f"the reader version of {subject.name!r} lacks the fields {sorted(unknown)}"
        )
    selected_fields = [
        reader_fields[name] for name in (reader_fields if fields is None else fields)
    ]
    writers = {schema.id: schema.record for schema in subject.schemas}
    value = F.col("value")
    schema_id = F.col("schema_id")
    is_complete = F.col("whole")
    slots, columns, is_incompatible = resolve(
        writers, selected_fields, schema_id, allow_incompatible
    )
    is_valid = is_complete & ~is_incompatible
    reason = (
        F.when(is_valid | value.isNull(), None)
        .when(is_complete, "incompatible")
        .when(~framing.has_header(value), "too_short")
        .when(schema_id.isNull(), "bad_magic")
        .when(schema_id.isin(*writers), "bad_body")
        .otherwise("unknown_schema")
    )
    record = F.struct(
        *[F.when(is_valid, column).alias(name) for name, column in columns.items()]
    )
    return _expand_slots(_with_schema_id(records, subject), schema_id, slots).select(
        *records.columns,
        "schema_id",
        is_valid.alias("sound"),
        reason.alias("reason"),
        record.alias("record"),
    )


def decode(
    records: DataFrame,
    subject: Subject,
    *,
    version: int | None = None,
    fields: Sequence[str] | None = None,
    on_damage: CorruptRecordMode = "fail",
) -> DataFrame:
    """Decode records into ``partition``, ``offset`` and ``record_ms``, followed by a typed column per field.

    Depending on ``on_damage``, a corrupt value fails the job, is skipped, or yields null fields.
    Tombstones are never an error: they are skipped with "skip" and yield null fields otherwise.
    Streaming queries report the corrupt value count in each micro-batch's progress.
    """
    classified = classify_records(records, subject, version=version, fields=fields)
    if records.isStreaming and on_damage != "fail":
        classified = classified.observe(
            DATA_QUALITY_OBSERVATION, F.count("reason").alias("damaged_values")
        )
    match on_damage:
        case "skip":
            return get_valid_rows(classified)
        case "null":
            return classified.select(*_metadata_columns(), *record_fields(classified))
        case "fail":
            error = F.format_string(
                "damaged record at partition %d, offset %d: %s",
                "partition",
                "offset",
                "reason",
            )
            record = F.when(F.col("reason").isNull(), F.col("record")).otherwise(
                F.raise_error(error)
            )
            # Emit the fields through a generator so that downstream filters cannot drop a record before this check.
            return classified.select(
                *_metadata_columns(),
                F.inline(F.array(record)).alias(*_column_names(classified)),
            )
    raise ValueError(f"on_damage must be 'fail', 'skip' or 'null', not {on_damage!r}")


def get_valid_rows(classified: DataFrame) -> DataFrame:
    """Return the valid classified records, flattened to the same columns as ``decode``."""
    return classified.where("sound").select(
        *_metadata_columns(), *record_fields(classified)
    )


def record_fields(classified: DataFrame) -> list[Column]:
    """Return a column per field, prefixing names that collide with metadata: ``offset`` becomes ``value_offset``."""
    fields = classified.schema["record"].dataType.names
    return [
        F.col("record")[field].alias(name)
        for field, name in zip(fields, _column_names(classified))
    ]


def decoded_schema(schema: Schema) -> StructType:
    """Return the output schema of ``decode`` for this reader schema."""
    output_schema = StructType.fromDDL(RECORD_METADATA_SCHEMA)
    for name, field in zip(
        _disambiguate_names(output_schema.names, schema.record.names),
        schema.record.fields,
    ):
        output_schema.add(name, spark_type(field.type))
    return output_schema


def get_corrupt_records(classified: DataFrame) -> DataFrame:
    """Return the raw corrupt records with their failure reason, in the quarantine table's schema."""
    return classified.where(F.col("reason").isNotNull()).select(
        *RECORD_COLUMNS, "reason", "schema_id"
    )


def get_populated_fields(records: DataFrame, subject: Subject) -> DataFrame:
    """Return each valid value's ``schema_id`` and the names of its non-null fields as ``filled``.

    No reader schema is involved, so this also works for mutually incompatible versions.
    """
    schema_id = F.col("schema_id")
    slots = []
    populated_by_schema = []
    for schema in subject.schemas:
        names = []
        for field in schema.record.fields:
            slot = f"_slot{len(slots)}" if field.type.nullable else None
            slots.append(Slot(slot, field.type, [schema.id]))
            names.append(
                F.when(F.isnotnull(slot), field.name) if slot else F.lit(field.name)
            )
        populated_by_schema.append(
            F.when(schema_id == schema.id, F.array_compact(F.array(*names)))
        )
    valid_records = _expand_slots(
        _with_schema_id(records, subject), schema_id, slots
    ).where("whole")
    return valid_records.select(
        schema_id, F.coalesce(*populated_by_schema).alias("filled")
    )


def decode_as_text(
    records: DataFrame, schema: Schema, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode leniently, returning the ``keep`` columns followed by a string column per field of ``schema``.

    The header is skipped without validation and the body is read as ``schema``, regardless of writer version.
    A null field is rendered as "None". An undecodable value yields a row of nulls, never an error.
    A field whose name collides with a ``keep`` column is prefixed with ``value_``.
    """
    fields = schema.record.fields
    slots = [
        Slot(f"_slot{index}", f.type, [schema.id], needs_python_formatting(f.type))
        for index, f in enumerate(fields)
    ]
    names = _disambiguate_names(records.select(*keep).columns, schema.record.names)
    text_columns = [
        F.when(F.col("whole"), as_text(F.col(s.name), s.type)).alias(name)
        for s, name in zip(slots, names)
    ]
    return _expand_slots(records, F.lit(schema.id), slots).select(*keep, *text_columns)


def validate(events: DataFrame, schema: Schema) -> DataFrame:
    """Add a ``refusal`` column with the reason a row cannot be encoded with ``schema``, or null if it is valid.

    Timestamps are encoded as epoch milliseconds. A value that needs a lossy cast, such as 1.5 for a long,
    is rejected.
    """
    cast_columns = {
        f"_typed{index}": value
        for index, value in enumerate(_cast_field_columns(events, schema))
    }
    reasons = []
    for name, field in zip(cast_columns, schema.record.fields):
        if field.name in events.columns:
            null_reason = None if field.type.nullable else f"{field.name} is null"
            is_exact = is_lossless(
                F.col(field.name),
                events.schema[field.name].dataType,
                spark_type(field.type),
            )
            is_invalid = ~is_exact | ~is_encodable(name, field.type)
            reasons.append(
                F.when(F.isnull(field.name), null_reason).when(
                    is_invalid, f"{field.name} does not fit"
                )
            )
    rejection_reason = F.coalesce(*reasons, F.lit(None).cast("string"))
    return events.withColumns(cast_columns).select(
        *events.columns, rejection_reason.alias("refusal")
    )


def encode(
    events: DataFrame, schema: Schema, key: str, num_partitions: int
) -> DataFrame:
    """Encode valid rows as messages with ``key``, ``value`` and ``partition`` columns."""
    require_columns(events, key)
    record = F.struct(
        *[
            value.alias(name)
            for name, value in zip(
                schema.record.names, _cast_field_columns(events, schema)
            )
        ]
    )
    keyed = events.select(
        F.col(key).cast("string").cast("binary").alias("key"), record.alias("record")
    )
    messages = keyed.select(
        "key", framing.frame(schema.id, to_avro("record", schema.record)).alias("value")
    )
    return messages.withColumn(
        "partition", framing.key_partition(F.coalesce("key", "value"), num_partitions)
    )


def _cast_field_columns(events: DataFrame, schema: Schema) -> list[Column]:
    """Cast each field's column to the field's type, using the field's default if the column is missing."""
    fields = schema.record.fields
    input_types = {column.name: column.dataType for column in events.schema}
    require_columns(events, *[field.name for field in fields if field.default is None])
    return [
        (
            safe_cast(F.col(f.name), input_types[f.name], spark_type(f.type))
            if f.name in input_types
            else default_value(f)
        )
        for f in fields
    ]


def _column_names(classified: DataFrame) -> list[str]:
    return _disambiguate_names(
        ["partition", "offset", "record_ms"], classified.schema["record"].dataType.names
    )


def _disambiguate_names(reserved: Sequence[str], fields: Sequence[str]) -> list[str]:
    """Prefix field names as needed to avoid case-insensitive collisions with ``reserved`` and each other."""
    used = {name.lower() for name in reserved}
    original_names = {name.lower() for name in fields}
    names = []
    for field in fields:
        name = field
        while name.lower() in used or name != field and name.lower() in original_names:
            name = f"value_{name}"
        used.add(name.lower())
        names.append(name)
    return names


def _metadata_columns() -> list[Column | str]:
    return ["partition", "offset", F.unix_millis("timestamp").alias("record_ms")]


def _with_schema_id(records: DataFrame, subject: Subject) -> DataFrame:
    value = F.col("value")
    schema_id = F.when(framing.is_framed(value), framing.schema_id(value))
    if subject.checked_ms is not None:
        # A retried micro-batch keeps its timestamp, so it passes once the registry is refreshed after that time.
        is_subject_stale = F.unix_millis(F.current_timestamp()) > subject.checked_ms
        is_unknown_id = ~schema_id.isin(
            *(schema.id for schema in subject.schemas), *subject.absent_ids
        )
        error = F.format_string(
            "schema id %d may have been registered since the job looked", schema_id
        )
        schema_id = F.when(
            is_subject_stale & is_unknown_id, F.raise_error(error)
        ).otherwise(schema_id)
    return records.withColumn("schema_id", schema_id)


def _expand_slots(
    records: DataFrame, schema_id: Column, slots: Sequence[Slot]
) -> DataFrame:
    """Add the slots as columns. The generator keeps Spark from duplicating the UDF in each downstream filter."""
    return records.select(
        "*",
        F.inline(F.array(split_fields(schema_id, framing.body(F.col("value")), slots))),
    )
