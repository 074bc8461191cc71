"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per group instead of raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audience import filter_known_user_events
from footfall.functions.times import SECOND, in_calendar, utc_day
from footfall.operators.records import require_columns

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB. Small sets take far less.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def users_by_page(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct user count per page."""
    require_columns(events, "user")
    valid_events = events.where(F.col("user").isNotNull() & F.col("page").isNotNull())
    page_stats = valid_events.groupBy("page").agg(
        F.count("*").alias("events"), _user_sketch().alias("users")
    )
    return page_stats.select(
        "page",
        "events",
        _estimate_distinct_count(F.col("users")).alias("users_estimate"),
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``users`` per company and day. Sketches can be merged over any date range."""
    valid_events = filter_known_user_events(events).where(F.col("company").isNotNull())
    return valid_events.groupBy("company", utc_day("timestamp").alias("day")).agg(
        _user_sketch().alias("users")
    )


def weekly_reach(daily_sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct users for each day and the ``window_days`` ending on it, using only the daily sketches."""
    exploded = daily_sketches.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_same_day = F.col("later") == 0
    merged = exploded.groupBy("company", F.date_add("day", "later").alias("day")).agg(
        F.max(F.when(is_same_day, _estimate_distinct_count(F.col("users")))).alias(
            "day_estimate"
        ),
        F.hll_union_agg("users").alias("week"),
    )
    active_days = merged.where(F.col("day_estimate").isNotNull())
    return active_days.withColumn(
        "week_estimate", _estimate_distinct_count(F.col("week"))
    ).drop("week")


def delivery_delay(events: DataFrame) -> DataFrame:
    """Compute event-to-send latency percentiles and the number of delays over five seconds per company."""
    delay = F.col("record_ms") - F.col("timestamp")
    percents = (50, 95, 99)
    company_stats = (
        events.where(in_calendar("timestamp"))
        .groupBy("company")
        .agg(
            F.count("*").alias("events"),
            F.count_if(delay > 5 * SECOND).alias("over_5s"),
            F.percentile_approx(
                delay, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
            ).alias("delays"),
        )
    )
    percentiles = {
        f"p{percent}_ms": F.col("delays")[index]
        for index, percent in enumerate(percents)
    }
    return company_stats.withColumns(percentiles).drop("delays")


def _user_sketch() -> Column:
    # Hash the user name first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("user"), SKETCH_BITS)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, since an unmerged sketch's estimate depends on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
