"""Audience reports: active users, retention and rate-based bot detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, floor_to, in_calendar, utc_day
from footfall.operators.records import require_columns
from footfall.operators.skew import join_dimension, min_slice_rows
from footfall.sources.scratch import materialize


def filter_known_user_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user and a timestamp in the supported calendar range."""
    require_columns(events, "user", "timestamp")
    return events.where(F.col("user").isNotNull() & in_calendar("timestamp"))


def active_users(events: DataFrame) -> DataFrame:
    """Return exact daily active, weekly active and new user counts for each day with activity.

    Each active day counts its user for seven days starting on that day, or until their next active day.
    This counts a user at most once per rolling week, so plain sums replace seven distinct counts.
    """
    day = F.col("day")
    user_window = Window.partitionBy("user").orderBy("day")
    covered_days = F.least(F.datediff(F.lead(day).over(user_window), day), F.lit(7))
    is_first = F.lag(day).over(user_window).isNull()
    user_days = _distinct_user_days(events).select(
        day, is_first.alias("new"), covered_days.alias("covered")
    )
    exploded = user_days.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("covered") - 1))
    )
    is_active_day = F.col("later") == 0
    counts = exploded.groupBy(F.date_add(day, "later").alias("day")).agg(
        F.count_if(is_active_day).alias("daily_users"),
        F.count("*").alias("weekly_users"),
        F.count_if(is_active_day & F.col("new")).alias("new_users"),
    )
    return counts.where("daily_users > 0").withColumn(
        "stickiness", F.col("daily_users") / F.col("weekly_users")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    user_days = _distinct_user_days(events).withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("user"))
    )
    counts = user_days.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("days_later")
    ).agg(F.count("*").alias("users"))
    cohorts = counts.withColumn(
        "cohort_size", F.max("users").over(Window.partitionBy("cohort_day"))
    )
    return cohorts.withColumn("retention", F.col("users") / F.col("cohort_size"))


def weekly_user_flows(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users for each company and week with activity.

    Weeks start on Monday. A user is new in their first week, retained if they were active the previous
    week, and returning otherwise. Lapsed users were active the previous week but not the current one.
    Net growth is new + returning - lapsed.
    """
    day, week = utc_day("timestamp"), F.col("week")
    valid_events = filter_known_user_events(events).where(F.col("company").isNotNull())
    user_weeks = valid_events.select(
        "company", "user", F.date_sub(day, F.weekday(day)).alias("week")
    ).distinct()
    user_window = Window.partitionBy("company", "user").orderBy(week)
    days_since_prev = F.datediff(week, F.lag(week).over(user_window))
    days_to_next = F.datediff(F.lead(week).over(user_window), week)
    flow = (
        F.when(days_since_prev.isNull(), "new")
        .when(days_since_prev == 7, "retained")
        .otherwise("returning")
    )
    classified = user_weeks.select(
        "company", week, flow.alias("flow"), days_to_next.eqNullSafe(7).alias("stays")
    )
    next_week = F.struct(
        F.date_add(week, 7).alias("week"),
        F.when(~F.col("stays"), "lapsed").alias("flow"),
    )
    flows = classified.select(
        "company", F.inline(F.array(F.struct(week, "flow"), next_week))
    )
    active_flows = ["new", "retained", "returning"]
    counts = flows.groupBy("company", week).agg(
        F.count_if(F.col("flow").isin(active_flows)).alias("users"),
        *[
            F.count_if(F.col("flow") == name).alias(f"{name}_users")
            for name in [*active_flows, "lapsed"]
        ],
    )
    return counts.where("users > 0")


def high_rate_users(
    events: DataFrame, threshold: int = 60, window_ms: int = MINUTE
) -> DataFrame:
    """Find users who reach ``threshold`` events within ``window_ms``, with their peak count and when it first occurred.

    Each event adds one at its timestamp and subtracts one a window later, so the rolling count is a running
    sum. This is linear, whereas a sliding frame would be quadratic in a bot's event rate. The sum restarts
    in each tumbling bucket of ``window_ms``, seeded with the events that expire during that bucket. A bucket
    has at most two rows per millisecond, so even a hot user key fits in one task.
    """
    timestamp = F.col("timestamp")
    count = F.col("count")
    delta = F.col("step")
    counts_by_time = (
        _filter_high_rate_candidates(events, threshold, window_ms)
        .distinct()
        .groupBy("user", timestamp)
        .count()
    )
    increment = F.struct(timestamp.alias("at"), count.alias("step"))
    decrement = F.struct((timestamp + window_ms).alias("at"), (-count).alias("step"))
    deltas = counts_by_time.select(
        "user", F.inline(F.array(increment, decrement))
    ).withColumn("period", floor_to("at", window_ms))
    bucket_window = Window.partitionBy("period", "user").orderBy("at", "step")
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_count = F.sum(F.greatest(-delta, F.lit(0))).over(full_window) + F.sum(
        delta
    ).over(running_window)
    rolling_counts = deltas.withColumn("load", rolling_count).where(delta > 0)
    histogram = rolling_counts.groupBy("user", "load").agg(
        F.min("at").alias("at"), F.sum(delta).alias("events")
    )
    peaks = histogram.groupBy("user").agg(
        F.max("load").alias("peak_events"),
        F.max_by("at", "load").alias("peak_ms"),
        F.sum("events").alias("events"),
    )
    return peaks.where(F.col("peak_events") >= threshold)


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a hash-based sample of users. Inclusion depends only on the user name and the seed."""
    require_columns(events, "user")
    num_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user"), F.lit(num_buckets))
    return events.where(F.col("user").isNotNull() & (bucket < fraction * num_buckets))


def _filter_high_rate_candidates(
    events: DataFrame, threshold: int, window_ms: int
) -> DataFrame:
    """Keep all events for users who could reach the threshold.

    A sliding window overlaps two tumbling buckets, so reaching the threshold requires at least half of it in one.
    If every candidate is known to fit in one task, repartition by user once so later steps need no further shuffle.
    """
    valid_events = filter_known_user_events(events).select(
        "user", "event_id", "timestamp"
    )
    bucket_counts = valid_events.groupBy(
        "user", floor_to("timestamp", window_ms)
    ).count()
    user_stats = bucket_counts.groupBy("user").agg(
        F.max("count").alias("busiest"), F.sum("count").alias("rows")
    )
    candidates = materialize(user_stats.where(2 * F.col("busiest") >= threshold))
    candidate_events = join_dimension(
        valid_events, candidates.select("user"), "user", "left_semi"
    )
    all_users_fit = candidates.where(
        F.col("rows") > min_slice_rows(events.sparkSession)
    ).isEmpty()
    return candidate_events.repartition("user") if all_users_fit else candidate_events


def _distinct_user_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active day, which bounds each user's window partition by the number of days."""
    return (
        filter_known_user_events(events)
        .select("user", utc_day("timestamp").alias("day"))
        .distinct()
    )
