"""Test encoding and decoding against known bytes and the Java Avro library bundled with Spark."""

import io
import json
import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from footfall.functions import avro_split
from footfall.functions.avro_types import SchemaError, parse_record, spark_type
from footfall.operators.records import (
    classify_records,
    decode,
    decode_as_text,
    decoded_schema,
    encode,
    parse_wire_format,
    validate,
)
from footfall.plans import decoding
from footfall.sources.dataset import Dataset
from tests.compare import assert_same_rows, collect_rows
from tests.records import (
    EVENT_VERSIONS,
    EVENTS_SUBJECT,
    PROFILE_VERSIONS,
    PROFILES_SUBJECT,
    avro,
    encode_event,
    field,
    to_wire_format,
    encode_profile,
    decode_avro,
    record_schema,
    create_records_df,
    make_subject,
    encode_varint,
)

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)

text_strategy = (
    st.text(max_size=8)
    | st.text(min_size=60, max_size=70)
    | st.sampled_from(["it's", "\"'\\", "é" * 9_000])
)
long_strategy = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [0, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63)]
)
profile_strategy = st.fixed_dictionaries(
    {
        "user": text_strategy,
        "tier": st.sampled_from(["FREE", "TEAM"]),
        "opted_in": st.booleans(),
        "logins": long_strategy,
        "score": st.floats(allow_nan=False),
        "devices": st.lists(text_strategy, max_size=3) | st.just(["d"] * 70),
        "settings": st.dictionaries(text_strategy, text_strategy, max_size=3),
        "home": st.none()
        | st.builds(
            lambda zone, town: {"zone": zone, "town": town},
            text_strategy,
            st.none() | text_strategy,
        ),
        "badge": st.none() | st.binary(min_size=4, max_size=4),
    }
)


def encode_with_java(spark, schema: dict, datum: dict) -> bytes:
    """Serialize a datum, given in Avro's JSON encoding, to Avro binary using the Java library."""
    java_avro = spark._jvm.org.apache.avro
    java_schema = java_avro.Schema.Parser().parse(json.dumps(schema))
    decoder = java_avro.io.DecoderFactory.get().jsonDecoder(
        java_schema, json.dumps(datum)
    )
    out = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = java_avro.io.EncoderFactory.get().directBinaryEncoder(out, None)
    java_avro.generic.GenericDatumWriter(java_schema).write(
        java_avro.generic.GenericDatumReader(java_schema).read(None, decoder), encoder
    )
    return bytes(out.toByteArray())


def decode_to_dicts(spark, subject, values, **options) -> list[dict]:
    decoded_df = decode(create_records_df(spark, values), subject, **options).drop(
        "partition", "offset", "record_ms"
    )
    return [row.asDict(recursive=True) for row in decoded_df.collect()]


def get_rejection_reasons(spark, subject, values) -> list[str | None]:
    return [
        row.reason
        for row in classify_records(
            create_records_df(spark, values), subject, fields=[]
        )
        .select("reason")
        .collect()
    ]


@pytest.mark.parametrize(
    ("version", "page", "value_hex"),
    [
        (1, None, "0000000001 046531 06616E6E 0A636C69636B F6D18FA59863"),
        (2, None, "0000000002 046531 06616E6E 0A636C69636B F6D18FA59863 04C3A9"),
        (3, None, "0000000003 046531 06616E6E 0A636C69636B F6D18FA59863 04C3A9 00"),
        (
            3,
            "/p",
            "0000000003 046531 06616E6E 0A636C69636B F6D18FA59863 04C3A9 02042F70",
        ),
        (4, None, "0000000004 046531 0A636C69636B 06616E6E F6D18FA59863 04C3A9"),
    ],
)
def test_encode_and_decode_match_known_bytes(spark, version, page, value_hex):
    event = dict(
        event_id="e1",
        user="ann",
        action="click",
        timestamp=1704067200123,
        company="é",
        page=page,
    )
    events_df = spark.createDataFrame(
        [event], spark_type(EVENTS_SUBJECT.version().record)
    )
    assert collect_rows(
        encode(events_df, EVENTS_SUBJECT.version(version), "event_id", 3)
    ) == [(b"e1", bytes.fromhex(value_hex), 2)]
    assert decode_to_dicts(spark, EVENTS_SUBJECT, [bytes.fromhex(value_hex)]) == [
        event | ({"company": ""} if version == 1 else {})
    ]


def test_varints_and_length_prefixes_of_every_width_match_java(spark):
    numbers = [
        sign * 2**power + delta
        for power in range(63)
        for sign in (1, -1)
        for delta in (-1, 0)
    ]
    datum = {
        "numbers": [*numbers, 2**63 - 1, -(2**63)],
        "texts": ["x" * n for n in (0, 63, 64, 8191, 8192, 2**20)],
    }
    schema = record_schema(
        field("numbers", {"type": "array", "items": "long"}),
        field("texts", {"type": "array", "items": "string"}),
    )
    subject = make_subject(schema)
    value = to_wire_format(1, encode_with_java(spark, schema, datum))
    assert decode_to_dicts(spark, subject, [value]) == [datum]
    assert (
        encode(
            decode(create_records_df(spark, [value]), subject),
            subject.version(),
            "offset",
            1,
        )
        .first()
        .value
        == value
    )


def test_nested_types_and_multi_branch_unions_match_java(spark):
    point_schema = record_schema(
        field("x", "float"),
        field("tags", {"type": "array", "items": ["int", "null"]}),
        name="Point",
    )
    schema = record_schema(
        field("either", ["long", "null", "string"]),
        field(
            "points",
            {"type": "map", "values": {"type": "array", "items": point_schema}},
        ),
        field("again", "Point"),
        field("raw", "bytes"),
    )
    point = {"x": -1.5, "tags": [{"int": 7}, None]}
    data = [
        {
            "either": union_value,
            "points": {"k": [point, point]},
            "again": {"x": 0.0, "tags": []},
            "raw": "\x00\xff",
        }
        for union_value in ({"long": 5}, None, {"string": "five"})
    ]
    subject = make_subject(schema)
    values = [
        to_wire_format(1, encode_with_java(spark, schema, datum)) for datum in data
    ]
    rows = decode_to_dicts(spark, subject, values)
    expected_unions = [
        {"member0": 5, "member1": None},
        None,
        {"member0": None, "member1": "five"},
    ]
    assert [row["either"] for row in rows] == expected_unions
    assert (
        rows[0]["points"] == {"k": [{"x": -1.5, "tags": [7, None]}] * 2}
        and rows[0]["raw"] == b"\x00\xff"
    )
    reencoded_df = encode(
        decode(create_records_df(spark, values), subject),
        subject.version(),
        "offset",
        1,
    )
    assert [row.value for row in reencoded_df.collect()] == values
    assert [
        row.either for row in decode_as_text(reencoded_df, subject.version()).collect()
    ] == ["5", "None", "five"]


@few_examples
@given(st.lists(profile_strategy, min_size=1, max_size=20))
def test_profiles_round_trip_and_decode_as_text(spark, data):
    values = [encode_profile(**datum) for datum in data]
    assert decode_to_dicts(spark, PROFILES_SUBJECT, values) == data
    records_df = create_records_df(spark, values)
    latest_version = PROFILES_SUBJECT.version()
    assert [
        row.value
        for row in encode(
            decode(records_df, PROFILES_SUBJECT), latest_version, "user", 3
        ).collect()
    ] == values
    expected_text = [
        tuple(str(datum[name]) for name in latest_version.record.names)
        for datum in data
    ]
    assert collect_rows(decode_as_text(records_df, latest_version)) == expected_text


def test_logical_types_map_to_spark_types_round_trip_and_decode_as_text(spark):
    cases = [
        ("int", "date", -1, "date", "1969-12-31"),
        (
            "long",
            "timestamp-millis",
            1704067200123,
            "timestamp",
            "2024-01-01 00:00:00.123000+00:00",
        ),
        (
            "long",
            "timestamp-micros",
            -1,
            "timestamp",
            "1969-12-31 23:59:59.999999+00:00",
        ),
        (
            "long",
            "local-timestamp-millis",
            -1,
            "timestamp_ntz",
            "1969-12-31 23:59:59.999000",
        ),
        (
            "long",
            "local-timestamp-micros",
            1704067200000000,
            "timestamp_ntz",
            "2024-01-01 00:00:00",
        ),
        ("int", "time-millis", 3_600_500, "int", "01:00:00.500000"),
        ("bytes", "decimal", b"\xfb\x1e", "binary", "-12.50"),
        ("long", "furlongs", 8, "bigint", "8"),
    ]
    base_types, logical_types, values, spark_types, expected_text = zip(*cases)
    names = [logical.replace("-", "_") for logical in logical_types]
    avro_types = [
        {"type": base, "logicalType": logical, "scale": 2}
        for base, logical in zip(base_types, logical_types)
    ]
    schema = record_schema(*map(field, names, avro_types))
    subject = make_subject(schema)
    value = to_wire_format(1, avro(dict(zip(names, values)), schema))
    decoded_df = decode(create_records_df(spark, [value]), subject)
    assert decoded_df.select(*names).dtypes == list(zip(names, spark_types))
    assert collect_rows(
        decoded_df.selectExpr("string(date)", "string(local_timestamp_micros)")
    ) == [(expected_text[0], expected_text[4])]
    assert encode(decoded_df, subject.version(), "offset", 1).first().value == value
    assert collect_rows(
        decode_as_text(create_records_df(spark, [value]), subject.version())
    ) == [expected_text]


def test_timestamp_unit_change_preserves_instant(spark):
    millis, micros = (
        {"type": "long", "logicalType": f"timestamp-{unit}"}
        for unit in ("millis", "micros")
    )
    reader_schema = record_schema(
        field("seen", micros), field("since", millis, default=1_000_000_000)
    )
    records_df = create_records_df(
        spark,
        [
            to_wire_format(1, encode_varint(5)),
            to_wire_format(1, encode_varint(2**63 - 1)),
        ],
    )
    decoded_df = decode(
        records_df, make_subject(record_schema(field("seen", millis)), reader_schema)
    )
    assert collect_rows(
        decoded_df.selectExpr("unix_micros(seen)", "unix_millis(since)")
    ) == [(5_000, 10**9), (None, 10**9)]


def test_value_truncated_at_any_byte_is_rejected(spark):
    valid_value = encode_profile(
        devices=["a", "b"],
        settings={"k": "v"},
        home={"zone": "z", "town": "t"},
        badge=b"abcd",
    )
    prefixes = [valid_value[:length] for length in range(len(valid_value) + 1)]
    assert get_rejection_reasons(spark, PROFILES_SUBJECT, prefixes) == [
        "too_short"
    ] * 5 + ["bad_body"] * (len(valid_value) - 5) + [None]


def test_corrupt_values_get_expected_rejection_reasons(spark):
    # The values are corrupted on purpose.
    valid_value = encode_event(version=3, page=None)
    prefix = to_wire_format(1, b"\x00\x00\x00")
    cases = [
        (None, None),
        (valid_value + b"\xff\xff", None),
        (prefix + b"\xff" * 9 + b"\x01", None),
        (prefix + b"\x80" * 9 + b"\x00", None),
        (prefix + b"\x80" * 10 + b"\x00", "bad_body"),
        (b"\x01" + valid_value[1:], "bad_magic"),
        (to_wire_format(PROFILE_VERSIONS[1][0], valid_value[5:]), "unknown_schema"),
        (valid_value[:-1] + encode_varint(2), "bad_body"),
        (valid_value[:-1] + encode_varint(-1), "bad_body"),
        (valid_value[:5] + encode_varint(-2) + valid_value[6:], "bad_body"),
        (valid_value[:5] + encode_varint(2**63 - 1) + valid_value[6:], "bad_body"),
    ]
    assert get_rejection_reasons(
        spark, EVENTS_SUBJECT, [value for value, _ in cases]
    ) == [reason for _, reason in cases]


def test_utf8_validation_matches_python(spark):
    boundary_bytes = [0x00, 0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0]
    lead_bytes = [0xC1, 0xC2, 0xDF, 0xE0, 0xE1, 0xED, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5]
    samples = [
        bytes([lead, second]) + b"\x80" * n
        for lead in lead_bytes
        for second in boundary_bytes
        for n in range(3)
    ]
    subject = make_subject(record_schema(field("text", "string")))
    expected = [
        None if raw.decode(errors="ignore").encode() == raw else "bad_body"
        for raw in samples
    ]
    assert (
        get_rejection_reasons(
            spark, subject, [to_wire_format(1, avro(raw, "bytes")) for raw in samples]
        )
        == expected
    )


def test_multi_block_and_size_prefixed_maps_keep_last_value_for_duplicate_key(spark):
    subject = make_subject(
        record_schema(field("pairs", {"type": "map", "values": "long"}))
    )
    first, second, third = (
        avro(key, "string") + encode_varint(number) for number, key in enumerate("bab")
    )
    body = (
        encode_varint(1)
        + first
        + encode_varint(-2)
        + encode_varint(len(second + third))
        + second
        + third
        + encode_varint(0)
    )
    assert decode_to_dicts(spark, subject, [to_wire_format(1, body)]) == [
        {"pairs": {"b": 2, "a": 1}}
    ]
    assert collect_rows(
        decode_as_text(
            create_records_df(spark, [to_wire_format(1, body)]), subject.version()
        )
    ) == [("{'b': 2, 'a': 1}",)]
    oversized_blocks = [
        to_wire_format(1, encode_varint(count) + first * 3)
        for count in (2**62, -(2**63))
    ]
    assert get_rejection_reasons(spark, subject, oversized_blocks) == ["bad_body"] * 2


def test_reader_schema_applies_aliases_type_promotion_and_defaults(spark):
    def make_colour_field(*symbols: str, **attributes) -> dict:
        return field(
            "colour",
            {"type": "enum", "name": "Colour", "symbols": symbols, **attributes},
        )

    writer_schema = record_schema(
        field("n", "int"),
        make_colour_field("RED", "TEAL"),
        field("inner", record_schema(field("a", "string"), name="Inner")),
    )
    inner_schema = record_schema(
        field("b", "bytes", default="ÿ"), field("a", "bytes"), name="Inner"
    )
    reader_schema = record_schema(
        field("inner", ["null", inner_schema]),
        field("number", "double", aliases=["n"]),
        make_colour_field("OTHER", "RED", default="OTHER"),
        field(
            "sizes",
            {"type": "map", "values": {"type": "array", "items": "long"}},
            default={"s": [1], "m": []},
        ),
        field("spare", "Inner", default={"a": "x"}),
    )
    value = to_wire_format(
        1, avro({"n": 3, "colour": "TEAL", "inner": {"a": "é"}}, writer_schema)
    )
    assert decode_to_dicts(
        spark, make_subject(writer_schema, reader_schema), [value]
    ) == [
        {
            "inner": {"b": b"\xff", "a": "é".encode()},
            "number": 3.0,
            "colour": "OTHER",
            "sizes": {"s": [1], "m": []},
            "spare": {"b": b"\xff", "a": b"x"},
        }
    ]


@pytest.mark.parametrize(
    "reader_field",
    [
        field("other", "long"),
        field("n", "long"),
        field("n", ["null", "int"]),
        field("n", ["null", "string"]),
    ],
)
def test_incompatible_reader_schema_is_rejected_before_reading_records(
    spark, reader_field
):
    subject = make_subject(
        record_schema(field("n", ["null", "long"])), record_schema(reader_field)
    )
    with pytest.raises(SchemaError):
        decode(create_records_df(spark, []), subject)


@pytest.mark.parametrize(
    "schema",
    [
        "string",
        {"type": "record"},
        record_schema(),
        record_schema(field("next", ["null", "Row"])),
        record_schema(field("n", "money")),
        record_schema(field("nothing", {"type": "array", "items": "null"})),
    ],
)
def test_schema_not_representable_as_table_is_rejected(schema):
    with pytest.raises(SchemaError):
        parse_record(json.dumps(schema))


def test_strict_decoding_reports_corrupt_record_even_if_filtered_out(spark):
    records_df = create_records_df(
        spark, [encode_event(), None, b"junk"], first_offset=40
    )
    assert decode(records_df.where("offset < 42"), EVENTS_SUBJECT).select(
        "user"
    ).collect() == [Row("ann"), Row(None)]
    with pytest.raises(PySparkException, match="partition 0, offset 42: too_short"):
        decode(records_df, EVENTS_SUBJECT).where("action = 'click'").count()


def test_lenient_decoding_ignores_the_header(spark):
    valid_value = encode_event(version=2)
    values = [
        b"\x07" * 5 + valid_value[5:],
        *[encode_event(version=version) for version in (3, 4, 1)],
        b"",
        None,
    ]
    text_df = decode_as_text(
        create_records_df(spark, values), EVENTS_SUBJECT.version(2)
    ).select("user", "action")
    assert (
        collect_rows(text_df)
        == [("ann", "click"), ("ann", "click"), ("click", "ann")] + [(None, None)] * 3
    )


def printed_one_by_one(value: bytes | None) -> tuple:
    schema = PROFILE_VERSIONS[2][1]
    try:
        return tuple(
            map(str, decode_avro(io.BytesIO((value or b"")[5:]), schema).values())
        )
    except ValueError:
        return (None,) * len(schema["fields"])


@pytest.mark.parametrize("dataset", ["site", "awkward", "empty"])
def test_profile_topic_decoded_as_text_matches_reference_decoder(
    spark, request, dataset
):
    folder = request.getfixturevalue(dataset)
    records_df = (
        Dataset(spark, folder)
        .profile_topic()
        .read()
        .select("partition", "offset", "value")
    )
    expected = [
        (partition, offset, *printed_one_by_one(value))
        for partition, offset, value in collect_rows(records_df)
    ]
    assert_same_rows(decoding.decode_any_schema_as_text(spark, folder), expected)


def test_randomly_corrupted_values_match_reference_decoder(spark):
    # Fuzz a valid record with synthetic corruption.
    rng = random.Random(3)
    valid_value = encode_profile(
        devices=["a", "é"],
        settings={"k": "v"},
        home={"zone": "z", "town": "t"},
        badge=b"abcd",
    )
    values = []
    for _ in range(20_000):
        position = rng.randrange(5, len(valid_value))
        noise = bytes(
            rng.choices(
                [0, 1, 2, 3, 4, 0x80, 0xFF, rng.randrange(256)], k=rng.randrange(4)
            )
        )
        values.append(
            valid_value[:position] + noise + valid_value[position + rng.randrange(3) :]
        )
    text_df = decode_as_text(
        create_records_df(spark, values), PROFILES_SUBJECT.version()
    )
    assert collect_rows(text_df) == list(map(printed_one_by_one, values))


def test_tombstone_only_batch_decodes(spark):
    assert (
        decode_to_dicts(spark, PROFILES_SUBJECT, [None, None], fields=["user"])
        == [{"user": None}] * 2
    )


def test_schema_id_is_unsigned(spark):
    headers_df = parse_wire_format(
        create_records_df(spark, [b"\xff" * 5, encode_event(), b"1234"])
    ).select("magic", "schema_id")
    assert collect_rows(headers_df) == [
        (255, 2**32 - 1),
        (0, EVENT_VERSIONS[6][0]),
        (None, None),
    ]


def test_validation_reports_first_invalid_field(spark):
    defaults = dict(
        user="ann",
        tier="PRO",
        opted_in=True,
        logins="1",
        score=0.5,
        devices=["d"],
        badge=None,
    )
    overrides = [
        {},
        {"user": None},
        {"tier": "GOLD"},
        {"logins": "many"},
        {"devices": [None]},
        {"badge": b"123"},
    ]
    schema_ddl = (
        "user STRING, tier STRING, opted_in BOOLEAN, logins STRING, score DOUBLE, "
    )
    schema_ddl += "devices ARRAY<STRING>, badge BINARY"
    validated_df = validate(
        spark.createDataFrame(
            [defaults | override for override in overrides], schema_ddl
        ),
        PROFILES_SUBJECT.version(),
    )
    mismatch_errors = [
        f"{name} does not fit" for name in ("tier", "logins", "devices", "badge")
    ]
    assert [row.refusal for row in validated_df.collect()] == [
        None,
        "user is null",
        *mismatch_errors,
    ]
    encoded_df = encode(
        validated_df.where(F.col("refusal").isNull()),
        PROFILES_SUBJECT.version(),
        "user",
        3,
    )
    assert encoded_df.first().value == encode_profile(tier="PRO", devices=["d"])


def test_missing_user_column_does_not_resolve_to_current_user(spark):
    events_df = spark.sql("SELECT 'e1' AS event_id, 'click' AS action, 1L AS timestamp")
    with pytest.raises(ValueError, match="user"):
        validate(events_df, EVENTS_SUBJECT.version(1))


def test_read_call_count_does_not_grow_with_array_length(monkeypatch):
    sizes_field = field("sizes", {"type": "array", "items": "double"})
    item_schema = record_schema(
        field("name", ["null", "string"]), sizes_field, name="Item"
    )
    schema = record_schema(
        field("items", {"type": "array", "items": item_schema}), field("after", "long")
    )
    original_read = avro_split._Cursor.read
    read_calls = []
    monkeypatch.setattr(
        avro_split._Cursor,
        "read",
        lambda *args: read_calls.append(1) or original_read(*args),
    )
    pair = [{"name": "é", "sizes": [1.5]}, {"name": None, "sizes": []}]
    data = [{"items": pair * count, "after": count} for count in (25_000, 0, 1)]
    cursor = avro_split._Cursor(pa.array([avro(datum, schema) for datum in data]))
    assert (
        cursor.read(parse_record(json.dumps(schema)), np.arange(3)).to_pylist() == data
    )
    assert cursor.whole.all() and len(read_calls) < 20


@pytest.mark.parametrize("on_damage", ["fail", "skip", "null"])
def test_decodes_null_field_and_fields_colliding_with_metadata_columns(
    spark, on_damage
):
    datum = {"offset": 7, "value_offset": 8, "Partition": 9, "nothing": None}
    schema = record_schema(
        *[
            field(name, "null" if value is None else "long")
            for name, value in datum.items()
        ]
    )
    subject = make_subject(schema)
    records_df = create_records_df(spark, [to_wire_format(1, avro(datum, schema))])
    decoded_df = decode(records_df, subject, on_damage=on_damage)
    assert decoded_df.columns == decoded_schema(subject.version()).names
    names = [
        "offset",
        "value_value_offset",
        "value_offset",
        "value_Partition",
        "nothing",
    ]
    assert collect_rows(decoded_df.select(names)) == [(0, 7, 8, 9, None)]
    assert collect_rows(
        decode_as_text(records_df, subject.version(), ["offset"])["offset", "nothing"]
    ) == [(0, "None")]


def test_lenient_decoding_ignores_unsupported_older_schema_version(spark):
    subject = make_subject(
        record_schema(field("next", ["null", "Row"])), record_schema(field("n", "long"))
    )
    assert collect_rows(
        decode_as_text(
            create_records_df(spark, [to_wire_format(2, encode_varint(5))]),
            subject.version(),
        )
    ) == [("5",)]


@pytest.mark.parametrize(("precision", "scale"), [(18, 2), (38, 0), (38, 38), (12, 10)])
def test_decimals_round_trip_exactly_within_precision(spark, precision, scale):
    annotation = {"logicalType": "decimal", "precision": precision, "scale": scale}
    fixed_type = {"type": "fixed", "name": "Amount", "size": 20, **annotation}
    schema = record_schema(
        field("short", {"type": "bytes", **annotation}), field("wide", fixed_type)
    )
    max_unscaled = 10**precision - 1
    numbers = [
        0,
        1,
        -1,
        127,
        128,
        -128,
        -129,
        max_unscaled,
        -max_unscaled,
        max_unscaled + 1,
        2**64,
        -(2**64),
        2**127,
        2**128,
        -(2**130),
    ]

    def encode_unscaled(number: int) -> bytes:
        sizes = {"short": (number + (number < 0)).bit_length() // 8 + 1, "wide": 20}
        return to_wire_format(
            1,
            avro(
                {
                    name: number.to_bytes(size, signed=True)
                    for name, size in sizes.items()
                },
                schema,
            ),
        )

    subject = make_subject(schema)
    decoded_df = decode(
        create_records_df(spark, list(map(encode_unscaled, numbers))), subject
    )
    expected = [
        Decimal(f"{number}E-{scale}") if abs(number) <= max_unscaled else None
        for number in numbers
    ]
    assert collect_rows(decoded_df.select("short", "wide")) == list(
        zip(expected, expected)
    )
    reencoded_df = encode(decoded_df.dropna(), subject.version(), "offset", 1)
    assert [row.value for row in reencoded_df.collect()] == [
        encode_unscaled(number) for number in numbers if abs(number) <= max_unscaled
    ]


def test_only_values_unresolvable_by_reader_schema_are_marked_incompatible(spark):
    def make_colours_field(*symbols: str) -> dict:
        return field(
            "colours",
            {
                "type": "array",
                "items": {"type": "enum", "name": "Colour", "symbols": symbols},
            },
        )

    writer_schema = record_schema(
        make_colours_field("RED", "TEAL"), field("n", ["null", "long"])
    )
    subject = make_subject(
        writer_schema,
        record_schema(field("n", "long")),
        record_schema(make_colours_field("RED"), field("n", "long")),
    )
    data = [
        {"colours": ["RED"], "n": 1},
        {"colours": ["RED", "TEAL"], "n": 1},
        {"colours": [], "n": None},
    ]
    values = [
        *(to_wire_format(1, avro(datum, writer_schema)) for datum in data),
        to_wire_format(2, encode_varint(1)),
        to_wire_format(2, b""),
        None,
    ]
    classified_df = classify_records(
        create_records_df(spark, values), subject, allow_incompatible=True
    ).select("reason", "record.n")
    assert collect_rows(classified_df) == [
        (None, 1),
        *[("incompatible", None)] * 3,
        ("bad_body", None),
        (None, None),
    ]
