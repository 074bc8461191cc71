"""Helpers for event times in epoch milliseconds.

All calculations use integer arithmetic in UTC, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The first and last millisecond of UTC years 1 to 9999, the range of a SQL timestamp.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def epoch_ms(iso_string: str) -> int:
    """Parse an ISO date or datetime into epoch milliseconds, assuming UTC if no time zone is given."""
    parsed = datetime.fromisoformat(iso_string)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return (parsed - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def in_calendar(ms: Column | str) -> Column:
    """Check whether a client-reported time falls within UTC years 1 to 9999."""
    return _to_column(ms).between(FIRST_MS, LAST_MS)


def ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp. Out-of-range values return null, as they could overflow."""
    return F.timestamp_millis(F.when(in_calendar(ms), _to_column(ms)))


def as_utc(local_time: Column) -> Column:
    """Convert a date or timezone-naive timestamp to a timestamp, interpreting it as UTC."""
    seconds = (
        local_time.cast("TIMESTAMP_NTZ") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("DECIMAL(19, 6)")
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))


def floor_to(ms: Column | str, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``, including for times before 1970."""
    return _to_column(ms) - F.pmod(ms, F.lit(interval_ms))


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date. The value must be within the SQL timestamp range."""
    return F.date_from_unix_date((floor_to(ms, DAY) / DAY).cast("int"))


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
