"""Avro binary encoding using built-in Spark SQL expressions, so publishing runs entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.avro_types import AvroType

# Lookup table of all 256 byte values: a one-byte substring converts an integer to that byte.
_BYTES = f"X'{bytes(range(256)).hex()}'"

# SQL templates that convert a date or timestamp to its epoch offset, keyed by logical type.
_SINCE_EPOCH = {
    "date": "unix_date({})",
    "timestamp-millis": "unix_millis({})",
    "timestamp-micros": "unix_micros({})",
    "local-timestamp-millis": "floor(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {}) / 1000.0)",
    "local-timestamp-micros": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {})",
}


def is_encodable(column: str, avro_type: AvroType) -> Column:
    """Check whether a column of the matching Spark type can be encoded as ``avro_type``. The result is never null."""
    return F.expr(_is_encodable_sql(f"`{column}`", avro_type))


def to_avro(column: str, avro_type: AvroType) -> Column:
    """Encode a column as Avro binary. Its values must satisfy ``is_encodable``."""
    return F.expr(_encode_sql(f"`{column}`", avro_type))


def _is_encodable_sql(value: str, avro_type: AvroType) -> str:
    value_type = avro_type.present
    field_checks = [
        _is_encodable_sql(f"{value}.`{f.name}`", f.type) for f in value_type.fields
    ]
    match value_type.kind:
        case "null":
            is_valid = "false"
        case "fixed" if value_type.is_decimal:
            is_valid = f"length({_twos_complement(value, value_type)}) <= {2 * value_type.size}"
        case "enum":
            is_valid = f"array_contains({_enum_symbols_sql(value_type)}, {value})"
        case "fixed":
            is_valid = f"length({value}) = {value_type.size}"
        case "record":
            is_valid = " AND ".join(field_checks)
        case "array" | "map":
            is_valid = f"forall({_items_sql(value, value_type)}, item -> {_is_encodable_sql('item', value_type.items)})"
        case "union":
            non_null_count = " + ".join(
                f"int({value}.{name} IS NOT NULL)" for name in value_type.names
            )
            is_valid = f"{non_null_count} = 1 AND ({' OR '.join(field_checks)})"
        case _:
            return "true" if avro_type.nullable else f"{value} IS NOT NULL"
    return f"if({value} IS NULL, {avro_type.nullable}, {is_valid})"


def _encode_sql(value: str, avro_type: AvroType) -> str:
    if avro_type.is_decimal:
        padded = (
            f"unhex(lpad(digits, {2 * avro_type.size}, if(digits >= '8', 'F', '0')))"
        )
        encoded = (
            padded
            if avro_type.size
            else _encode_sql("unhex(digits)", AvroType("bytes"))
        )
        return f"transform(array({_twos_complement(value, avro_type)}), digits -> {encoded})[0]"
    match avro_type.kind:
        case "null":
            return "X''"
        case "boolean":
            return f"if({value}, X'01', X'00')"
        case "int" | "long":
            return _encode_zigzag_varint(
                f"bigint({_SINCE_EPOCH.get(avro_type.logical, '{}').format(value)})"
            )
        case "float":
            return _little_endian(
                f"java_method('java.lang.Float', 'floatToIntBits', {value})", 4
            )
        case "double":
            return _little_endian(
                f"java_method('java.lang.Double', 'doubleToLongBits', {value})", 8
            )
        case "string" | "bytes":
            return _concat(_encode_length(f"octet_length({value})"), f"binary({value})")
        case "fixed":
            return value
        case "enum":
            return _encode_length(
                f"int(array_position({_enum_symbols_sql(avro_type)}, {value}) - 1)"
            )
        case "record":
            return _concat(
                *[_encode_sql(f"{value}.`{f.name}`", f.type) for f in avro_type.fields]
            )
        case "union":
            return _union(value, avro_type)
        case _:
            return _block(_items_sql(value, avro_type), avro_type.items)


def _twos_complement(decimal: str, avro_type: AvroType) -> str:
    """Return SQL for a decimal's unscaled value as minimal big-endian two's complement bytes, in hex."""
    low_bits = f"pmod(unscaled, {2**64}BD)"
    high_bits = f"unscaled DIV {2**64}BD - int(unscaled < 0 AND {low_bits} != 0)"
    padded_hex = f"concat(lpad(hex({high_bits}), 16, '0'), lpad(conv(string({low_bits}), 10, 16), 16, '0'))"
    minimal_hex = (
        f"regexp_replace({padded_hex}, '^(00)+(?=[0-7])|^(FF)+(?=[89A-F])', '')"
    )
    number_format = f"S{'0' * (avro_type.precision - avro_type.scale)}.{'0' * avro_type.scale}".rstrip(
        "."
    )
    unscaled = (
        f"CAST(replace(to_char({decimal}, '{number_format}'), '.', '') AS DECIMAL(38))"
    )
    return f"transform(array({unscaled}), unscaled -> {minimal_hex})[0]"


def _enum_symbols_sql(enum_type: AvroType) -> str:
    return f"array({', '.join(map(repr, enum_type.symbols))})"


def _items_sql(value: str, avro_type: AvroType) -> str:
    return f"map_entries({value})" if avro_type.kind == "map" else value


def _union(value: str, avro_type: AvroType) -> str:
    cases = []
    for index, branch in avro_type.branches.items():
        member = value if len(avro_type.fields) == 1 else f"{value}.{branch.name}"
        cases.append(
            f"WHEN {member} IS NOT NULL THEN {_concat(_encode_zigzag_varint(f'{index}L'), _encode_sql(member, branch.type))}"
        )
    if avro_type.nullable:
        cases.append(f"ELSE {_encode_zigzag_varint(f'{avro_type.null_index}L')}")
    return f"CASE {' '.join(cases)} END"


def _block(items: str, item_type: AvroType) -> str:
    """Encode an array or map as a single block followed by the empty terminator block."""
    encoded_items = f"unhex(array_join(transform({items}, item -> hex({_encode_sql('item', item_type)})), ''))"
    return f"if(size({items}) = 0, X'00', concat({_encode_length(f'size({items})')}, {encoded_items}, X'00'))"


def _encode_length(length: str) -> str:
    """Encode a length as a zigzag varint. Most lengths are below 64 and use a single-byte fast path."""
    multi_byte = f"transform(array(2L * {length}), bits -> {_encode_unsigned_varint('bits', 5)})[0]"
    return f"if({length} < 64, substring({_BYTES}, 2 * {length} + 1, 1), {multi_byte})"


def _encode_zigzag_varint(number: str) -> str:
    return _encode_unsigned_varint(
        f"(shiftleft({number}, 1) ^ shiftright({number}, 63))", 10
    )


def _encode_unsigned_varint(bits: str, max_bytes: int) -> str:
    """Encode a varint: seven bits per byte, least significant first, with the high bit as the continuation flag."""
    shifted_values = [
        f"shiftrightunsigned({bits}, {7 * index})" for index in range(max_bytes)
    ]
    positions = [
        f"int({shifted} & 127) + if({shifted} & -128 = 0, 1, 129)"
        for shifted in shifted_values
    ]
    lengths = ["1", *[f"int({shifted} != 0)" for shifted in shifted_values[1:]]]
    return _concat(
        *[
            f"substring({_BYTES}, {position}, {length})"
            for position, length in zip(positions, lengths)
        ]
    )


def _little_endian(bits: str, num_bytes: int) -> str:
    swapped = _concat(
        *[
            f"substring(digits, {15 - 2 * byte_index}, 2)"
            for byte_index in range(num_bytes)
        ]
    )
    return f"unhex(transform(array(lpad(hex(bigint({bits})), 16, '0')), digits -> {swapped})[0])"


def _concat(*parts: str) -> str:
    return f"concat({', '.join(parts)})"
