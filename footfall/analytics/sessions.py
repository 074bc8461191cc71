"""Sessionization and click burst detection based on inactivity gaps between a user's events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.audience import filter_known_user_events
from footfall.functions.actions import SESSION_GAP, is_click
from footfall.functions.times import HOUR, SECOND, floor_to
from footfall.operators.ordered import OrderedGroups

EVENT_ORDER = ("timestamp", "event_id")


def user_timelines(
    events: DataFrame, *columns: str | Column, keys: tuple[str, ...] = ("user",)
) -> OrderedGroups:
    """Return each user's deduplicated events in time order, with only the keys, sort columns and ``columns``."""
    projected = filter_known_user_events(events).select(*keys, *EVENT_ORDER, *columns)
    # Counting before the filter reads fewer columns, and only the file footers if the input is a whole table.
    return OrderedGroups.of(
        projected, keys, EVENT_ORDER, distinct=True, size=events.count()
    )


def is_within_gap(neighbour_col: str, gap_ms: int) -> Column:
    """Check whether the event in the struct ``neighbour_col`` exists and is at most ``gap_ms`` away. Never null."""
    return F.coalesce(
        F.abs(F.col(f"{neighbour_col}.timestamp") - F.col("timestamp")) <= gap_ms,
        F.lit(False),
    )


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its bounds, starting company, and event, click and distinct page counts."""
    sessionized = user_timelines(
        events, is_click().alias("click"), "page", "company"
    ).runs(gap_ms)
    # Aggregating strings forces a sort-based aggregation, so pre-aggregate with fixed-width types first.
    page_stats = sessionized.groupBy("user", "start_ms", "page", "company").agg(
        F.max("timestamp").alias("end_ms"),
        F.count("*").alias("events"),
        F.count_if("click").alias("clicks"),
        F.bool_or(F.isnull("pause_ms")).alias("opens"),
    )
    return page_stats.groupBy("user", "start_ms").agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        F.count_distinct("page").alias("pages"),
        F.max(F.when(F.col("opens"), F.col("company"))).alias("company"),
    )


def session_spans(
    events: DataFrame,
    keys: Sequence[str],
    gap_ms: int = SESSION_GAP,
    **conditions: Column,
) -> DataFrame:
    """Sessionize events by ``keys`` and return each session's ``start_ms`` and ``end_ms``.

    For each named condition, ``first_<name>`` and ``last_<name>`` hold the first and last time it was true.
    Events need no sorting or deduplication: a time bucket of ``gap_ms`` never spans two sessions, so each task
    pre-aggregates to one row per key and bucket, and even the busiest user has only a few dozen of those per day.
    """
    timestamp = F.col("timestamp")
    first_conditions = {"start_ms": F.lit(True)}
    last_conditions = {"end_ms": F.lit(True)}
    for name, condition in conditions.items():
        first_conditions[f"first_{name}"] = last_conditions[f"last_{name}"] = condition
    buckets = (
        filter_known_user_events(events)
        .groupBy(*keys, floor_to(timestamp, gap_ms))
        .agg(
            *[
                F.min(F.when(condition, timestamp)).alias(name)
                for name, condition in first_conditions.items()
            ],
            *[
                F.max(F.when(condition, timestamp)).alias(name)
                for name, condition in last_conditions.items()
            ],
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("start_ms")
    flagged = buckets.withColumn(
        "paused", F.col("start_ms") - F.lag("end_ms").over(key_window) > gap_ms
    )
    sessionized = flagged.withColumn("session", F.count_if("paused").over(key_window))
    bounds = [F.min(name).alias(name) for name in first_conditions] + [
        F.max(name).alias(name) for name in last_conditions
    ]
    return sessionized.groupBy(*keys, "session").agg(*bounds).drop("session")


def concurrent_sessions(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Compute active sessions, peak concurrency and when the peak was first reached, per company and hour.

    A session is active from its first to its last event on the company's site. Sessions are split at hour boundaries,
    and each segment emits +1 at its start and -1 after its end, so each hour's running sum is independent.
    """
    spans = session_spans(
        events.where(F.col("company").isNotNull()), ["company", "user"], gap_ms
    )
    hour, delta = F.col("hour_ms"), F.col("step")
    hours = F.explode(
        F.sequence(floor_to("start_ms", HOUR), floor_to("end_ms", HOUR), F.lit(HOUR))
    )
    increment = F.struct(
        F.greatest("start_ms", hour).alias("at"), F.lit(1).alias("step")
    )
    decrement = F.struct(
        F.least(F.col("end_ms") + 1, hour + HOUR).alias("at"), F.lit(-1).alias("step")
    )
    deltas = spans.withColumn("hour_ms", hours).select(
        "company", hour, F.inline(F.array(increment, decrement))
    )
    net_deltas = deltas.groupBy("company", hour, "at").agg(
        F.sum(delta).alias("net"), F.count_if(delta > 0).alias("opened")
    )
    concurrency = F.sum("net").over(Window.partitionBy("company", hour).orderBy("at"))
    return (
        net_deltas.withColumn("open", concurrency)
        .groupBy("company", hour)
        .agg(
            F.sum("opened").alias("sessions"),
            F.max("open").alias("peak_sessions"),
            F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_ms"),
        )
    )


def click_bursts(
    events: DataFrame, gap_ms: int = SECOND, min_clicks: int = 3
) -> DataFrame:
    """Detect bursts of rapid clicks (rage clicks) per user and page, a sign of frustration or a broken control."""
    clicks = user_timelines(
        events.where(is_click() & F.col("page").isNotNull()), keys=("user", "page")
    ).runs(gap_ms)
    by_burst = clicks.groupBy("user", "page", "start_ms")
    bursts = by_burst.agg(
        F.max("timestamp").alias("end_ms"), F.count("*").alias("clicks")
    )
    return bursts.where(F.col("clicks") >= min_clicks)
