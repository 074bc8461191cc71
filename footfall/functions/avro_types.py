"""Parse Avro record schemas and map them to Spark data types."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Spark type for each scalar Avro type. NullType columns cannot be written to files, so null maps to string.
_SCALARS = {
    "null": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
    "enum": StringType(),
    "fixed": BinaryType(),
}

# Supported logical types, keyed by (logical type, underlying type).
# Those mapped to None use their underlying type in typed columns, except for decimals that Spark can represent.
_LOGICAL = {
    ("date", "int"): DateType(),
    ("timestamp-millis", "long"): TimestampType(),
    ("timestamp-micros", "long"): TimestampType(),
    ("local-timestamp-millis", "long"): TimestampNTZType(),
    ("local-timestamp-micros", "long"): TimestampNTZType(),
    ("time-millis", "int"): None,
    ("time-micros", "long"): None,
    ("decimal", "bytes"): None,
    ("decimal", "fixed"): None,
}
_MAX_PRECISION = 38


class SchemaError(ValueError):
    """Raised when a schema is missing, cannot be mapped to columns, or is incompatible with another schema."""


@dataclass(frozen=True)
class Field:
    """An Avro record field. ``default`` is a JSON string, or None if the field has no default."""

    name: str
    type: AvroType
    default: str | None = field(default=None, compare=False)
    aliases: tuple[str, ...] = field(default=(), compare=False)


@dataclass(frozen=True)
class AvroType:
    """An Avro type with named types inlined, so that structurally identical types compare equal.

    A map's ``items`` is a key/value record, matching the binary encoding. A union's ``fields``
    are its non-null branches, and ``null_index`` is the index of its null branch.
    """

    kind: str
    fields: tuple[Field, ...] = ()
    items: AvroType | None = None
    null_index: int | None = None
    symbols: tuple[str, ...] = ()
    default_symbol: str | None = None
    size: int = 0
    logical: str | None = None
    precision: int = 0
    scale: int = 0

    @property
    def names(self) -> list[str]:
        return [member.name for member in self.fields]

    @property
    def nullable(self) -> bool:
        return self.null_index is not None or self.kind == "null"

    @property
    def is_decimal(self) -> bool:
        """Whether this type maps to a Spark decimal."""
        return (
            self.logical == "decimal"
            and max(1, self.scale) <= self.precision <= _MAX_PRECISION
            and self.scale >= 0
        )

    @property
    def is_temporal(self) -> bool:
        """Whether this type maps to a Spark date or timestamp."""
        return _LOGICAL.get((self.logical, self.kind)) is not None

    @property
    def present(self) -> AvroType:
        """The type of non-null values: a union's non-null branch if it has only one, otherwise this type."""
        return (
            self.fields[0].type
            if self.kind == "union" and len(self.fields) == 1
            else self
        )

    @property
    def branches(self) -> dict[int, Field]:
        """A union's non-null branches, keyed by their encoded branch index."""
        indexes = (
            index for index in range(len(self.fields) + 1) if index != self.null_index
        )
        return dict(zip(indexes, self.fields))


def parse_record(text: str) -> AvroType:
    """Parse a record schema from JSON. Raise ``SchemaError`` if it is malformed or cannot be mapped to columns."""
    try:
        record = _parse(json.loads(text), "", {})
    except (KeyError, TypeError, json.JSONDecodeError) as error:
        raise SchemaError(f"malformed Avro schema: {error!r}") from error
    if record.kind != "record":
        raise SchemaError(f"the top-level type must be a record, not {record.kind}")
    return record


def spark_type(avro_type: AvroType, *, wire: bool = False) -> DataType:
    """Return the Spark type for an Avro type. A multi-type union becomes a struct of ``member0``, ``member1``, ...

    With ``wire``, return the wire-format type: every integer is a long and a map is an array of entries.
    """
    avro_type = avro_type.present
    if avro_type.is_temporal and not wire:
        return _LOGICAL[avro_type.logical, avro_type.kind]
    if avro_type.is_decimal and not wire:
        return DecimalType(avro_type.precision, avro_type.scale)
    if avro_type.kind in _SCALARS:
        return (
            LongType() if wire and avro_type.kind == "int" else _SCALARS[avro_type.kind]
        )
    if avro_type.fields:
        return StructType(
            [
                StructField(f.name, spark_type(f.type, wire=wire))
                for f in avro_type.fields
            ]
        )
    if avro_type.kind == "map" and not wire:
        return MapType(StringType(), spark_type(avro_type.items.fields[1].type))
    return ArrayType(spark_type(avro_type.items, wire=wire))


def _parse(node: Any, namespace: str, named_types: dict[str, AvroType]) -> AvroType:
    if isinstance(node, list):
        null_flags = [branch in ("null", {"type": "null"}) for branch in node]
        branches = [
            _parse(branch, namespace, named_types)
            for branch, is_null in zip(node, null_flags)
            if not is_null
        ]
        if not branches or sum(null_flags) > 1:
            raise SchemaError(f"unsupported union {node}")
        members = tuple(
            Field(f"member{index}", branch) for index, branch in enumerate(branches)
        )
        return AvroType(
            "union",
            members,
            null_index=null_flags.index(True) if any(null_flags) else None,
        )
    if isinstance(node, str):
        node = {"type": node}
    kind = node["type"]
    if not isinstance(kind, str):
        return _parse(kind, namespace, named_types)
    if kind in ("record", "enum", "fixed"):
        return _parse_named_type(node, namespace, named_types)
    if kind == "array":
        item_type = _parse(node["items"], namespace, named_types)
        if _is_zero_width(item_type):
            raise SchemaError(
                "unsupported array: its items take no bytes, so nothing bounds its length"
            )
        return AvroType(kind, items=item_type)
    if kind == "map":
        entry = (
            Field("key", AvroType("string")),
            Field("value", _parse(node["values"], namespace, named_types)),
        )
        return AvroType(kind, items=AvroType("record", entry))
    if kind in _SCALARS:
        return AvroType(kind, **_parse_logical_type(node))
    for name in (kind, f"{namespace}.{kind}", f".{kind}"):
        if name in named_types:
            return named_types[name]
    raise SchemaError(f"unsupported type {kind!r}: it is unknown or recursive")


def _is_zero_width(schema: AvroType) -> bool:
    return (
        schema.kind == "null"
        or schema.kind == "record"
        and all(_is_zero_width(f.type) for f in schema.fields)
    )


def _parse_named_type(
    node: dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    """Parse a named type. It is registered only after parsing, so recursive references are rejected."""
    name = (
        node["name"]
        if "." in node["name"]
        else f"{node.get('namespace', namespace)}.{node['name']}"
    )
    fields = tuple(
        Field(
            field_node["name"],
            _parse(field_node["type"], name.rpartition(".")[0], named_types),
            json.dumps(field_node["default"]) if "default" in field_node else None,
            tuple(field_node.get("aliases", ())),
        )
        for field_node in node.get("fields", ())
    )
    symbols = tuple(node.get("symbols", ()))
    size = node.get("size", 0)
    if not (fields or symbols or size > 0):
        raise SchemaError(f"unsupported type {node['name']!r}: it is empty")
    default_symbol = node.get("default") if symbols else None
    named_types[name] = AvroType(
        node["type"],
        fields,
        symbols=symbols,
        default_symbol=default_symbol,
        size=size,
        **_parse_logical_type(node),
    )
    return named_types[name]


def _parse_logical_type(node: dict) -> dict:
    """Return the node's logical type attributes. Unknown logical types are ignored, per the Avro specification."""
    if (node.get("logicalType"), node["type"]) not in _LOGICAL:
        return {}
    return {
        "logical": node["logicalType"],
        "precision": node.get("precision", 0),
        "scale": node.get("scale", 0),
    }
