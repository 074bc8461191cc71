"""Compare client timestamps with record time to measure event lateness and correct clock errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from footfall.operators.ordered import OrderedGroups, running_max
from footfall.sources.scratch import materialize_counted

# Allowed clock skew: a client timestamp further ahead of the record time than this is invalid.
CLOCK_TOLERANCE = 60 * SECOND

CANDIDATE_DELAYS = (0, SECOND, 5 * SECOND, 30 * SECOND, MINUTE, 10 * MINUTE, HOUR, DAY)


def is_plausible_event_time() -> Column:
    """Return whether a timestamp may advance a watermark: between zero and the record time plus ``CLOCK_TOLERANCE``."""
    return F.col("timestamp").between(0, F.col("record_ms") + CLOCK_TOLERANCE)


def count_late_events_by_delay(
    events: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the events with plausible timestamps that would be late under each watermark delay, in milliseconds.

    Each partition has its own watermark. Lateness relative to the running maximum timestamp is
    computed once, over parallel slices of the partition, and reused for every delay.
    """
    timestamps, row_count = materialize_counted(
        events.where(is_plausible_event_time()).select(
            "partition", "offset", "timestamp"
        )
    )
    scanned = OrderedGroups.of(
        timestamps, ["partition"], ["offset"], size=row_count
    ).scan(peak=running_max(F.col("timestamp")))
    lateness = F.col("peak") - F.col("timestamp")
    delay_stats = [
        F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            F.count("*").alias("events"),
            F.count_if(lateness > delay).alias("late"),
        )
        for delay in delays
    ]
    counts = scanned.rows.agg(F.array(*delay_stats).alias("lines")).select(
        F.inline("lines")
    )
    return counts.withColumn("late_share", F.try_divide("late", "events"))


def repair_times(events: DataFrame, max_age: int = WEEK) -> DataFrame:
    """Add a corrected ``event_time`` and a ``clock`` label describing how it was derived.

    A timestamp is valid ("sound") from ``max_age`` before the record time to ``CLOCK_TOLERANCE`` after
    it. One that is in range when interpreted as "seconds" or "microseconds" is converted. Any other is
    labeled "ahead" or "behind" and falls back to the record time. ``timestamp`` itself is unchanged,
    and rows without one, such as tombstones, get a null ``event_time``.
    """
    client_timestamp = F.col("timestamp")
    record_ms = F.col("record_ms")
    candidates = {
        "sound": client_timestamp,
        "seconds": F.try_multiply(client_timestamp, F.lit(SECOND)),
        "microseconds": F.expr("`timestamp` DIV 1000"),
    }
    is_valid = {
        name: ms.between(record_ms - max_age, record_ms + CLOCK_TOLERANCE)
        for name, ms in candidates.items()
    }
    skew_direction = F.when(client_timestamp > record_ms, "ahead").when(
        client_timestamp < record_ms, "behind"
    )
    clock_status = F.coalesce(
        *[F.when(is_valid[name], name) for name in candidates], skew_direction
    )
    fallback_ms = F.when(client_timestamp.isNotNull(), record_ms)
    event_ms = F.coalesce(
        *[F.when(is_valid[name], ms) for name, ms in candidates.items()], fallback_ms
    )
    return events.withColumns(
        {"clock": clock_status, "event_time": F.timestamp_millis(event_ms)}
    )
