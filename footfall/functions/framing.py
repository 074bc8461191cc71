"""Wire format of a topic value: a zero magic byte, a four-byte big-endian schema id, then the payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
HEADER_BYTES = 5


def frame(schema_id: int, payload: Column) -> Column:
    """Prepend the header for ``schema_id`` to an Avro payload."""
    return F.concat(F.lit(MAGIC + schema_id.to_bytes(4, "big")), payload)


def has_header(value: Column) -> Column:
    """Check whether the value is long enough to contain a header."""
    return F.length(value) >= HEADER_BYTES


def is_framed(value: Column) -> Column:
    """Check whether the value has a header that begins with the magic byte."""
    return has_header(value) & (F.substring(value, 1, 1) == F.lit(MAGIC))


def magic_byte(value: Column) -> Column:
    """Return the first byte as an integer from 0 to 255, or null if there is no header."""
    return _read_header_number(value, 1, 1).cast("int")


def schema_id(value: Column) -> Column:
    """Return the unsigned schema id without validating the magic byte, or null if there is no header."""
    return _read_header_number(value, 2, 4).cast("bigint")


def body(value: Column) -> Column:
    """Return the payload after the header, or null if there is no header."""
    return F.when(has_header(value), F.substr(value, F.lit(HEADER_BYTES + 1)))


def key_partition(key: Column, num_partitions: int) -> Column:
    """Return the partition that producers assign to a key: its CRC-32 modulo the partition count."""
    return (F.crc32(key) % num_partitions).cast("int")


def _read_header_number(value: Column, start: int, length: int) -> Column:
    return F.when(
        has_header(value), F.conv(F.hex(F.substring(value, start, length)), 16, 10)
    )
