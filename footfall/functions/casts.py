"""Safe casts between column types, and checks for whether a cast is lossless."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from footfall.functions.times import as_utc

_TIMES = (TimestampType, TimestampNTZType, DateType)


def safe_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast the value to the target type, returning null on failure. Struct fields are matched by name.

    Casts between temporal and numeric types use epoch milliseconds, rounded down, whereas a plain cast uses
    seconds. Values without a time zone are treated as UTC.
    """
    match source, target:
        case _ if source.simpleString() == target.simpleString():
            return value
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: safe_cast(item, source.elementType, target.elementType),
            )
        case MapType(), MapType():
            value = F.transform_values(
                value,
                lambda _, item: safe_cast(item, source.valueType, target.valueType),
            )
        case StructType(), StructType():
            fields = [
                (
                    safe_cast(value[f.name], source[f.name].dataType, f.dataType)
                    if f.name in source.names
                    else F.lit(None)
                )
                for f in target
            ]
            value = F.when(value.isNotNull(), F.struct(*fields))
        case (TimestampNTZType() | DateType(), TimestampType() | NumericType()):
            return safe_cast(as_utc(value), TimestampType(), target)
        case TimestampType(), NumericType():
            value = F.unix_millis(value)
        case NumericType(), TimestampType():
            value = F.timestamp_micros(
                F.try_multiply(value.try_cast("bigint"), F.lit(1_000))
            )
    return value.try_cast(target)


def is_lossless(value: Column, source: DataType, target: DataType) -> Column:
    """Check whether ``safe_cast`` preserves the value, including nested values. True for null input; never null."""
    result = safe_cast(value, source, target)
    match source, target:
        case _ if source.simpleString() == target.simpleString():
            return F.lit(True)
        case ArrayType(), ArrayType():
            lossless = F.forall(
                value,
                lambda item: is_lossless(item, source.elementType, target.elementType),
            )
        case MapType(), MapType():
            lossless = F.forall(
                F.map_values(value),
                lambda item: is_lossless(item, source.valueType, target.valueType),
            )
        case StructType(), StructType():
            common_fields = [f for f in target if f.name in source.names]
            field_checks = [
                is_lossless(value[f.name], source[f.name].dataType, f.dataType)
                for f in common_fields
            ]
            lossless = reduce(and_, field_checks, F.lit(True))
        case DoubleType(), FloatType():
            # Float 0.1 does not equal double 0.1 but is what the producer intended, so also accept a string round trip.
            lossless = (result == value) | (
                result.cast("string").cast("double") == value
            )
        case NumericType(), NumericType() | BooleanType() | TimestampType():
            lossless = safe_cast(result, target, source) == value
        case _, DateType() | FloatType() if isinstance(source, _TIMES):
            lossless = F.lit(False)
        case _:
            lossless = result.isNotNull()
    return value.isNull() | F.coalesce(lossless, F.lit(False))
