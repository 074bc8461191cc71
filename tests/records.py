"""Synthetic schemas and topic records for tests, encoded independently of the library under test."""

import io
import json
import struct
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.registry import Subject
from footfall.sources.topics import RECORD_SCHEMA, StoredTopic

NOON_MS = 1_742_558_400_000


def field(name: str, avro_type, **more) -> dict:
    return {"name": name, "type": avro_type, **more}


def record_schema(*fields: dict, name: str = "Row") -> dict:
    return {"type": "record", "name": name, "fields": list(fields)}


def make_subject(*schemas: dict) -> Subject:
    """Build a subject with sequential versions and schema IDs, both starting at 1."""
    return Subject.of(
        "test-value",
        [
            (version, version, json.dumps(schema))
            for version, schema in enumerate(schemas, 1)
        ],
    )


_ID, _USER, _ACTION = (field(name, "string") for name in ("event_id", "user", "action"))
_TIME = field("timestamp", "long")
_COMPANY = field("company", "string", default="")
_PAGE, _REFERRER, _TOWN = (
    field(name, ["null", "string"], default=None)
    for name in ("page", "referrer", "town")
)
_OPTED_IN = field("opted_in", "boolean")
_DEVICES = field("devices", {"type": "array", "items": "string"})

# Maps each version to (schema ID, schema).
EVENT_VERSIONS = {
    1: (1, record_schema(_ID, _USER, _ACTION, _TIME)),
    2: (2, record_schema(_ID, _USER, _ACTION, _TIME, _COMPANY)),
    3: (3, record_schema(_ID, _USER, _ACTION, _TIME, _COMPANY, _PAGE)),
    4: (4, record_schema(_ID, _ACTION, _USER, _TIME, _COMPANY)),
    5: (70_000, record_schema(_ID, _ACTION, _USER, _TIME, _COMPANY, _PAGE, _REFERRER)),
    6: (4_000_000_000, record_schema(_ID, _USER, _ACTION, _TIME, _COMPANY, _PAGE)),
}
PROFILE_VERSIONS = {
    1: (
        9,
        record_schema(
            _USER,
            field(
                "tier",
                {"type": "enum", "name": "Tier", "symbols": ["FREE", "PLUS", "PRO"]},
            ),
            _OPTED_IN,
            field("logins", "int"),
            field("score", "float"),
            _DEVICES,
        ),
    ),
    2: (
        8,
        record_schema(
            _USER,
            field(
                "tier",
                {
                    "type": "enum",
                    "name": "Tier",
                    "symbols": ["FREE", "PLUS", "PRO", "TEAM"],
                },
            ),
            _OPTED_IN,
            field("logins", "long"),
            field("score", "double"),
            _DEVICES,
            field("settings", {"type": "map", "values": "string"}, default={}),
            field(
                "home",
                ["null", record_schema(field("zone", "string"), _TOWN, name="Place")],
                default=None,
            ),
            field(
                "badge",
                ["null", {"type": "fixed", "name": "Badge", "size": 4}],
                default=None,
            ),
        ),
    ),
}


def to_schema_entries(versions: dict) -> list[tuple[int, int, str]]:
    return [
        (schema_id, version, json.dumps(schema))
        for version, (schema_id, schema) in versions.items()
    ]


EVENTS_SUBJECT = Subject.of("web-events-value", to_schema_entries(EVENT_VERSIONS))
PROFILES_SUBJECT = Subject.of(
    "user-profiles-value", to_schema_entries(PROFILE_VERSIONS)
)


def encode_varint(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    groups = [
        (zigzag >> shift) & 0x7F for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])


def avro(value, schema) -> bytes:
    """Encode a value as Avro binary. Only unions of null and one other type are supported."""
    if isinstance(schema, list):
        index = schema.index("null") if value is None else 1 - schema.index("null")
        return encode_varint(index) + avro(value, schema[index])
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return b""
        case "boolean" | "float" | "double" as avro_type:
            return struct.pack(
                {"boolean": "?", "float": "<f", "double": "<d"}[avro_type], value
            )
        case "int" | "long":
            return encode_varint(value)
        case "string" | "bytes":
            raw = value.encode() if isinstance(value, str) else value
            return encode_varint(len(raw)) + raw
        case "fixed":
            return value
        case "enum":
            return encode_varint(schema["symbols"].index(value))
        case "record":
            return b"".join(
                avro(value[field_def["name"]], field_def["type"])
                for field_def in schema["fields"]
            )
        case "array":
            items = [avro(item, schema["items"]) for item in value]
        case "map":
            items = [
                avro(key, "string") + avro(item, schema["values"])
                for key, item in value.items()
            ]
    return (encode_varint(len(items)) + b"".join(items) if items else b"") + b"\x00"


def decode_avro(source: io.BytesIO, schema):
    """Decode one Avro binary value (the inverse of ``avro``). Raise ValueError on truncated or malformed input."""

    def read_bytes(count: int) -> bytes:
        if not 0 <= count <= len(source.getvalue()) - source.tell():
            raise ValueError("cut short")
        return source.read(count)

    def read_varint() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            [byte] = read_bytes(1)
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (zigzag >> 1) ^ -(zigzag & 1)
        raise ValueError("endless number")

    def read_choice(choices: list):
        if not 0 <= (index := read_varint()) < len(choices):
            raise ValueError("no such choice")
        return choices[index]

    def iter_block_items():
        while count := read_varint():
            if count < 0:
                read_varint()
            yield from range(abs(count))

    if isinstance(schema, list):
        return decode_avro(source, read_choice(schema))
    readers = {
        "null": lambda: None,
        "boolean": lambda: read_bytes(1) != b"\x00",
        "int": read_varint,
        "long": read_varint,
        "bytes": lambda: read_bytes(read_varint()),
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "string": lambda: read_bytes(read_varint()).decode(),
        "fixed": lambda: read_bytes(schema["size"]),
        "enum": lambda: read_choice(schema["symbols"]),
        "record": lambda: {
            field_def["name"]: decode_avro(source, field_def["type"])
            for field_def in schema["fields"]
        },
        "array": lambda: [
            decode_avro(source, schema["items"]) for _ in iter_block_items()
        ],
        "map": lambda: {
            decode_avro(source, "string"): decode_avro(source, schema["values"])
            for _ in iter_block_items()
        },
    }
    return readers[schema if isinstance(schema, str) else schema["type"]]()


def to_wire_format(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def encode_event(event_id: str = "e1", version: int = 6, **fields) -> bytes:
    defaults = {
        "user": "ann",
        "action": "click",
        "timestamp": NOON_MS,
        "company": "acme",
        "page": "/",
        "referrer": None,
    }
    schema_id, schema = EVENT_VERSIONS[version]
    return to_wire_format(
        schema_id, avro({"event_id": event_id, **defaults, **fields}, schema)
    )


def encode_profile(user: str = "ann", version: int = 2, **fields) -> bytes:
    defaults = {
        "tier": "FREE",
        "opted_in": True,
        "logins": 1,
        "score": 0.5,
        "devices": [],
        "settings": {},
    }
    schema_id, schema = PROFILE_VERSIONS[version]
    return to_wire_format(
        schema_id,
        avro({"user": user, "home": None, "badge": None, **defaults, **fields}, schema),
    )


def at(ms: int | None) -> datetime | None:
    return (
        None
        if ms is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms)
    )


def record(
    offset: int,
    value: bytes | None,
    key: bytes | None = None,
    partition=0,
    ms=NOON_MS,
    topic="web-events",
):
    return key, value, topic, partition, offset, at(ms), 0


def create_records_df(
    spark: SparkSession, values: list[bytes | None], first_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of topic records with consecutive offsets in a single partition."""
    return _create_single_partition_df(
        spark,
        [record(offset, value) for offset, value in enumerate(values, first_offset)],
    )


def append_to_topic(topic: StoredTopic, *records: tuple) -> None:
    """Append records to a topic as a single file."""
    topic.store(_create_single_partition_df(topic.spark, list(records)))


def _create_single_partition_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(records, 1), RECORD_SCHEMA
    )
