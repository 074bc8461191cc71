"""Format decoded fields using Python's string representation: None, True, 1e+16, ['a', 'b']."""

import sys
from datetime import UTC, datetime, timedelta
from decimal import MAX_PREC, Context, Decimal
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.avro_types import AvroType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNITS = {
    "date": timedelta(days=1),
    "millis": timedelta(milliseconds=1),
    "micros": timedelta(microseconds=1),
}


def needs_python_formatting(avro_type: AvroType) -> bool:
    """Check whether values of this type must be formatted in Python.

    Spark formats strings, integers and booleans. Floats, bytes, logical types and nested values need Python.
    """
    return (avro_type.present.logical or avro_type.present.kind) not in (
        "null",
        "string",
        "enum",
        "int",
        "long",
        "boolean",
    )


def format_with_python(values: pa.Array, avro_type: AvroType) -> pa.Array:
    return pa.array(list(map(str, _to_python_objects(values, avro_type))), pa.string())


def as_text(value: Column, avro_type: AvroType) -> Column:
    """Format a slot as a string. If ``needs_python_formatting`` is true, ``split_fields`` has already formatted it."""
    if avro_type.present.kind == "boolean":
        return F.when(value, "True").when(~value, "False").otherwise("None")
    return F.coalesce(value.cast("string"), F.lit("None"))


def _to_python_objects(values: pa.Array, avro_type: AvroType) -> list:
    """Convert an Arrow array to Python objects. Records and maps become dicts, and unions are unwrapped."""
    if values.null_count:
        non_null_values = iter(_to_python_objects(values.drop_null(), avro_type))
        return [
            next(non_null_values) if valid else None
            for valid in values.is_valid().to_numpy(zero_copy_only=False)
        ]
    avro_type = avro_type.present
    if avro_type.fields:
        rows = zip(
            *[
                _to_python_objects(values.field(field.name), field.type)
                for field in avro_type.fields
            ]
        )
        if avro_type.kind == "union":
            return [
                next(member for member in row if member is not None) for row in rows
            ]
        names = avro_type.names
        return [dict(zip(names, row)) for row in rows]
    if avro_type.items:
        items = _to_python_objects(values.flatten(), avro_type.items)
        offsets = values.offsets.to_numpy()
        lists = [
            items[start:stop]
            for start, stop in pairwise((offsets - offsets[:1]).tolist())
        ]
        return (
            lists
            if avro_type.kind == "array"
            else [
                {entry["key"]: entry["value"] for entry in entries} for entries in lists
            ]
        )
    raw_values = values.to_numpy(zero_copy_only=False).tolist()
    return (
        [_convert_logical_value(value, avro_type) for value in raw_values]
        if avro_type.logical
        else raw_values
    )


def _convert_logical_value(value: int | bytes, avro_type: AvroType) -> object:
    """Convert a raw value to a decimal, date, time or datetime. Out-of-range temporal values are returned unchanged."""
    if avro_type.logical == "decimal":
        return Decimal(int.from_bytes(value, "big", signed=True)).scaleb(
            -avro_type.scale, Context(MAX_PREC)
        )
    name, _, unit = avro_type.logical.rpartition("-")
    try:
        dt = datetime(1970, 1, 1) + value * _UNITS[unit]
    except OverflowError:
        return value
    if name == "timestamp":
        return dt.replace(tzinfo=UTC)
    return dt.date() if unit == "date" else dt.time() if name == "time" else dt
