"""Avro schema resolution as Spark expressions: match fields by name, apply defaults and promote types."""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.avro_split import Slot
from footfall.functions.avro_types import AvroType, Field, SchemaError, spark_type
from footfall.functions.times import DAY, FIRST_MS, LAST_MS

# Type promotions from the Avro specification, mapping each writer type to the reader types that accept it.
_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "string": ("bytes",),
    "bytes": ("string",),
}


class Resolution(NamedTuple):
    """The slots to decode, plus expressions over them for each reader field and for flagging incompatible records."""

    slots: list[Slot]
    columns: dict[str, Column]
    is_incompatible: Column


def resolve(
    writers: Mapping[int, AvroType],
    reader_fields: Sequence[Field],
    schema_id: Column,
    lenient: bool = False,
) -> Resolution:
    """Resolve the writer schemas against the reader fields.

    Unless ``lenient`` is set, raise SchemaError if any record could fail to resolve.

    Schema versions with the same type at the same position share a slot, so a topic with many similar
    versions is decoded in as few reads as a topic with one.
    """
    writer_ids_by_slot = defaultdict(list)
    for writer_id, writer in writers.items():
        for position, writer_field in enumerate(writer.fields):
            writer_ids_by_slot[position, writer_field.type].append(writer_id)

    slot_names = {}
    columns = {}
    incompatibilities = []
    for reader_field in reader_fields:
        sources, ids_without_field = defaultdict(list), []
        for writer_id, writer in writers.items():
            position = _find_field_index(writer, reader_field)
            (
                ids_without_field
                if position is None
                else sources[position, writer.fields[position].type]
            ).append(writer_id)
        if ids_without_field and lenient and reader_field.default is None:
            column = _literal(None, reader_field.type)
            incompatibilities.append(schema_id.isin(ids_without_field))
        else:
            column = default_value(reader_field) if ids_without_field else None
        for (position, writer_type), writer_ids in sources.items():
            slot = F.col(
                slot_names.setdefault(
                    (position, writer_type), f"_slot{len(slot_names)}"
                )
            )
            value = _convert(slot, writer_type, reader_field.type, lenient)
            column = (
                value
                if column is None
                else F.when(schema_id.isin(writer_ids), value).otherwise(column)
            )
            if lenient:
                incompatibilities.append(
                    schema_id.isin(writer_ids)
                    & _is_incompatible(slot, writer_type, reader_field.type)
                )
        columns[reader_field.name] = column

    slots = [
        Slot(slot_names.get(key), key[1], writer_ids_by_slot[key])
        for key in sorted(writer_ids_by_slot, key=lambda key: key[0])
    ]
    return Resolution(slots, columns, reduce(or_, incompatibilities, F.lit(False)))


def can_read(reader: AvroType, writers: Mapping[int, AvroType]) -> bool:
    """Check whether the reader schema can read every record of the writer schemas, which are keyed by schema ID."""
    try:
        resolve(writers, reader.fields, F.lit(0))
    except SchemaError:
        return False
    return True


def default_value(reader_field: Field) -> Column:
    """Return the field's default as a literal column, for records that lack the field."""
    if reader_field.default is None:
        raise SchemaError(
            f"a writer lacks the field {reader_field.name!r}, which has no default"
        )
    return _literal(json.loads(reader_field.default), reader_field.type)


def _find_field_index(writer: AvroType, field: Field) -> int | None:
    return next(
        (
            writer.names.index(name)
            for name in (field.name, *field.aliases)
            if name in writer.names
        ),
        None,
    )


def _convert(
    value: Column, writer: AvroType, reader: AvroType, lenient: bool
) -> Column:
    """Convert a value from the writer type to the reader type.

    Raise SchemaError if any value could be incompatible. In lenient mode, incompatible values become null instead.
    """
    try:
        return _convert_unchecked(value, writer, reader, lenient)
    except SchemaError:
        if not lenient:
            raise
        return _literal(None, reader)


def _convert_unchecked(
    value: Column, writer: AvroType, reader: AvroType, lenient: bool
) -> Column:
    if writer.nullable and not reader.nullable and not lenient:
        raise SchemaError(
            f"a nullable {writer.present.kind} cannot be read as a required {reader.kind}"
        )
    writer, reader = writer.present, reader.present
    if writer.kind == "null":
        return _literal(None, reader)
    if writer.kind == "union":
        return F.coalesce(
            *[
                _convert(value[branch.name], branch.type, reader, lenient)
                for branch in writer.fields
            ]
        )
    if reader.kind == "union":
        branch = _select_union_branch(writer, reader)
        return F.when(
            value.isNotNull(),
            _wrap_in_union(
                _convert(value, writer, branch.type, lenient), branch, reader
            ),
        )
    if reader.is_temporal and writer.kind in ("int", reader.kind):
        if writer.is_temporal and spark_type(writer) != spark_type(reader):
            raise SchemaError(f"{writer.logical} cannot be read as {reader.logical}")
        return _decode_temporal(
            value, writer.logical if writer.is_temporal else reader.logical
        )
    if reader.kind in _PROMOTIONS.get(writer.kind, ()) and not reader.is_decimal:
        return value.cast(spark_type(reader))
    if writer.kind != reader.kind or writer.size != reader.size:
        raise SchemaError(f"{writer.kind} cannot be read as {reader.kind}")
    if reader.is_decimal:
        if writer.is_decimal and writer.scale != reader.scale:
            raise SchemaError(
                f"a decimal of scale {writer.scale} cannot be read with scale {reader.scale}"
            )
        return _decode_decimal(value, reader)
    match reader.kind:
        case "int":
            return value.try_cast("int")
        case "enum":
            unknown = _unknown_symbols(writer, reader)
            if unknown and reader.default_symbol is None and not lenient:
                raise SchemaError(
                    f"the reader has no default for the enum symbols {unknown}"
                )
            return (
                F.when(value.isin(unknown), reader.default_symbol).otherwise(value)
                if unknown
                else value
            )
        case "array" | "map":
            items = value if reader.kind == "array" else _deduplicate_map_entries(value)
            items = F.transform(
                items, lambda item: _convert(item, writer.items, reader.items, lenient)
            )
            return items if reader.kind == "array" else F.map_from_entries(items)
        case "record":
            return F.when(
                value.isNotNull(),
                F.struct(
                    *[
                        _resolve_record_field(value, writer, f, lenient)
                        for f in reader.fields
                    ]
                ),
            )
    return value


def _is_incompatible(value: Column, writer: AvroType, reader: AvroType) -> Column:
    """Check per row whether the value is incompatible with the reader type, such as an unknown enum symbol."""
    with suppress(SchemaError):
        _convert_unchecked(value, writer, reader, lenient=False)
        return F.lit(False)
    try:
        non_null_condition = reduce(
            or_,
            _incompatibility_conditions(value, writer.present, reader.present),
            F.lit(False),
        )
    except SchemaError:
        non_null_condition = F.lit(True)
    return F.when(value.isNull(), writer.nullable and not reader.nullable).otherwise(
        non_null_condition
    )


def _incompatibility_conditions(
    value: Column, writer: AvroType, reader: AvroType
) -> Iterator[Column]:
    """Yield the conditions under which a non-null value fails to resolve. Raise SchemaError if it always fails."""
    if writer.kind == "union":
        yield from (
            _is_incompatible(value[branch.name], branch.type, reader)
            for branch in writer.fields
        )
    elif reader.kind == "union":
        yield _is_incompatible(value, writer, _select_union_branch(writer, reader).type)
    elif writer.kind == reader.kind == "enum" and reader.default_symbol is None:
        yield value.isin(_unknown_symbols(writer, reader))
    elif writer.kind == reader.kind and reader.items:
        yield F.exists(
            value, lambda item: _is_incompatible(item, writer.items, reader.items)
        )
    elif writer.kind == reader.kind == "record":
        for reader_field in reader.fields:
            if (position := _find_field_index(writer, reader_field)) is None:
                yield F.lit(reader_field.default is None)
            else:
                yield _is_incompatible(
                    value[writer.names[position]],
                    writer.fields[position].type,
                    reader_field.type,
                )
    else:
        _convert_unchecked(value, writer, reader, lenient=False)


def _decode_decimal(raw: Column, avro_type: AvroType) -> Column:
    """Decode big-endian two's complement bytes as a decimal. Return 0 for empty bytes, null on precision overflow."""

    def hex_to_decimal(digits: Column) -> Column:
        sign = F.when(digits >= "8", "F").otherwise("0")
        hex128 = F.right(F.concat(F.repeat(sign, 32), digits), F.lit(32))
        # Give both 64-bit halves the value's sign, so that neither exceeds their sum in magnitude.
        borrow = (hex128 >= "8").cast("int")
        base = F.expr(f"{2**64}BD")
        high = F.conv(F.left(hex128, F.lit(16)), 16, -10).cast("DECIMAL(19)") + borrow
        low = (
            F.conv(F.right(hex128, F.lit(16)), 16, 10).cast("DECIMAL(20)")
            - borrow * base
        )
        unscaled = F.try_add(F.try_multiply(high, base), low)
        fits_128_bits = (F.ltrim(digits, sign) == F.ltrim(hex128, sign)) & (
            (hex128 >= "8") == (digits >= "8")
        )
        text = F.concat(unscaled.cast("string"), F.lit(f"E-{avro_type.scale}"))
        return F.when(fits_128_bits, text.try_cast(spark_type(avro_type)))

    return F.transform(F.array(F.hex(raw)), hex_to_decimal)[0]


def _decode_temporal(value: Column, logical_type: str) -> Column:
    """Convert epoch days, milliseconds or microseconds to a date or timestamp, or null if out of range."""
    if logical_type == "date":
        return F.date_from_unix_date(
            F.when(value.between(FIRST_MS // DAY, LAST_MS // DAY), value).cast("int")
        )
    units_per_ms = 1_000 if logical_type.endswith("micros") else 1
    micros = F.when(
        value.between(FIRST_MS * units_per_ms, (LAST_MS + 1) * units_per_ms - 1), value
    ) * (1_000 // units_per_ms)
    if logical_type.startswith("local"):
        return F.timestamp_add(
            "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'")
        )
    return F.timestamp_micros(micros)


def _resolve_record_field(
    record: Column, writer: AvroType, reader_field: Field, lenient: bool
) -> Column:
    position = _find_field_index(writer, reader_field)
    if position is None:
        return default_value(reader_field).alias(reader_field.name)
    writer_field = writer.fields[position]
    return _convert(
        record[writer_field.name], writer_field.type, reader_field.type, lenient
    ).alias(reader_field.name)


def _unknown_symbols(writer: AvroType, reader: AvroType) -> list[str]:
    return [name for name in writer.symbols if name not in reader.symbols]


def _select_union_branch(writer: AvroType, union: AvroType) -> Field:
    for kind in (writer.kind, *_PROMOTIONS.get(writer.kind, ())):
        branches = [branch for branch in union.fields if branch.type.kind == kind]
        if len(branches) > 1:
            branches = [branch for branch in branches if branch.type == writer]
        if len(branches) == 1:
            return branches[0]
    raise SchemaError(f"no single branch of the reader's union takes a {writer.kind}")


def _wrap_in_union(value: Column, branch: Field, union: AvroType) -> Column:
    return F.struct(
        *[
            (value if f == branch else _literal(None, f.type)).alias(f.name)
            for f in union.fields
        ]
    )


def _deduplicate_map_entries(entries: Column) -> Column:
    """Keep the last entry for each map key, as Avro does. Spark maps reject duplicate keys."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def _literal(value: Any, avro_type: AvroType) -> Column:
    """Convert a default value in Avro's JSON notation to a literal column of the given type."""
    avro_type = avro_type.present
    if value is None:
        column = F.lit(None)
    elif avro_type.is_temporal:
        column = _decode_temporal(F.lit(value).cast("bigint"), avro_type.logical)
    elif avro_type.is_decimal:
        column = _decode_decimal(F.lit(value.encode("latin-1")), avro_type)
    elif avro_type.kind == "union":
        column = _wrap_in_union(
            _literal(value, avro_type.fields[0].type), avro_type.fields[0], avro_type
        )
    elif avro_type.kind == "record":
        fields = [
            _literal(value[f.name], f.type) if f.name in value else default_value(f)
            for f in avro_type.fields
        ]
        column = F.struct(*fields)
    elif avro_type.kind == "array":
        column = F.array(*[_literal(item, avro_type.items) for item in value])
    elif avro_type.kind == "map":
        values = [
            _literal(item, avro_type.items.fields[1].type) for item in value.values()
        ]
        column = F.map_from_arrays(F.lit(list(value)), F.array(*values))
    else:
        column = F.lit(
            value.encode("latin-1") if avro_type.kind in ("bytes", "fixed") else value
        )
    return column.cast(spark_type(avro_type))
