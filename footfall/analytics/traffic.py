"""Traffic by page, company and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.actions import is_action, is_click
from footfall.functions.times import DAY, HOUR, floor_to, in_calendar, utc_day
from footfall.operators.ordered import top_n_per_group
from footfall.operators.records import require_columns


def count_views(
    events: DataFrame, dimensions: Sequence[str], action: str = "click"
) -> DataFrame:
    """Count events that exactly match ``action`` as ``views``, grouped by ``dimensions``."""
    require_columns(events, "action", *dimensions)
    return (
        events.where(is_action(action))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("views"))
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Count events, clicks and distinct users per company and UTC hour."""
    by_hour = events.where(in_calendar("timestamp")).groupBy(
        floor_to("timestamp", HOUR).alias("hour_ms"), "company"
    )
    counts = by_hour.agg(
        F.count("*").alias("events"),
        F.count_if(is_click()).alias("clicks"),
        F.count_distinct("user").alias("users"),
    )
    return counts.withColumn("click_share", F.col("clicks") / F.col("events"))


def action_cube(events: DataFrame) -> DataFrame:
    """Build a cube of event counts and exact distinct user counts over day, company and action.

    ``level`` is a bitmask of the rolled-up dimensions (4 for day, 2 for company, 1 for action), which distinguishes
    subtotals from nulls in the data. Events are pre-aggregated to one row per user, day and action, both per company
    and across companies. Each user is then counted by their first row in a group, so subtotals can be partially
    aggregated before the shuffle. Even for a hot user key, a window partition has at most one row per day and action.
    """
    dated_events = events.where(in_calendar("timestamp")).withColumn(
        "day", utc_day("timestamp")
    )
    keys = ["day", "action", "company", "user"]
    pre_aggregated = dated_events.groupingSets(
        [keys, ["day", "action", "user"]], *keys
    ).agg(F.grouping("company").alias("all_companies"), F.count("*").alias("events"))
    company_keys = ["all_companies", "company"]
    ranked = pre_aggregated.select(
        "*",
        F.row_number()
        .over(Window.partitionBy("user", *company_keys).orderBy("day", "action"))
        .alias("place"),
        F.row_number()
        .over(Window.partitionBy("user", *company_keys, "day").orderBy("action"))
        .alias("place_in_day"),
        F.row_number()
        .over(Window.partitionBy("user", *company_keys, "action").orderBy("day"))
        .alias("place_in_action"),
    )
    all_days = F.grouping("day")
    all_actions = F.grouping("action")
    rank_in_group = (
        F.when((all_days == 1) & (all_actions == 1), F.col("place"))
        .when(all_actions == 1, F.col("place_in_day"))
        .when(all_days == 1, F.col("place_in_action"))
        .otherwise(1)
    )
    grouping_sets = [
        [*company_keys, "day", "action"],
        [*company_keys, "day"],
        [*company_keys, "action"],
        company_keys,
    ]
    cube = ranked.groupingSets(grouping_sets, *company_keys, "day", "action").agg(
        (4 * all_days + 2 * F.col("all_companies") + all_actions).alias("level"),
        F.sum("events").alias("events"),
        F.count_if((rank_in_group == 1) & F.col("user").isNotNull()).alias("users"),
    )
    return cube.select("level", "day", "company", "action", "events", "users")


def top_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each company's most clicked pages with their share of its total clicks."""
    clicks = events.where(is_click()).dropna(subset=["company", "page"])
    page_clicks = clicks.groupBy("company", "page").agg(F.count("*").alias("clicks"))
    totals = page_clicks.groupBy("company").agg(F.sum("clicks").alias("total"))
    top_n = top_n_per_group(
        page_clicks, ["company"], [F.desc("clicks"), "page"], limit
    ).join(totals, "company")
    return top_n.select(
        "company",
        "position",
        "page",
        "clicks",
        (F.col("clicks") / F.col("total")).alias("share"),
    )


def trending_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top pages by increase in clicks over the previous calendar day."""
    clicks = events.where(
        is_click() & F.col("page").isNotNull() & in_calendar("timestamp")
    )
    daily_clicks = clicks.groupBy(utc_day("timestamp").alias("day"), "page").agg(
        F.count("*").alias("clicks")
    )
    prev_day_window = (
        Window.partitionBy("page").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    gains = (
        daily_clicks.withColumn(
            "previous_clicks",
            F.coalesce(F.sum("clicks").over(prev_day_window), F.lit(0)),
        )
        .withColumn("gain", F.col("clicks") - F.col("previous_clicks"))
        .where(F.col("gain") > 0)
    )
    top_n = top_n_per_group(gains, ["day"], [F.desc("gain"), "page"], limit)
    return top_n.select("day", "position", "page", "clicks", "previous_clicks", "gain")


def hourly_series(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return zero-filled hourly event counts over ``[start_ms, end_ms)`` for every company in the input."""
    hour = F.when(
        F.col("timestamp").between(start_ms, end_ms - 1), floor_to("timestamp", HOUR)
    )
    counts = (
        events.where(F.col("company").isNotNull())
        .groupBy("company", hour.alias("hour_ms"))
        .count()
    )
    # Each company's map is bounded to one entry per hour in the time range.
    entries = F.collect_list(
        F.when(F.col("hour_ms").isNotNull(), F.struct("hour_ms", "count"))
    )
    company_counts = counts.groupBy("company").agg(
        F.map_from_entries(entries).alias("counts")
    )
    hours = F.explode(
        F.sequence(F.lit(start_ms).cast("bigint"), F.lit(end_ms - 1), F.lit(HOUR))
    )
    count = F.coalesce(F.try_element_at("counts", "hour_ms"), F.lit(0))
    return company_counts.withColumn("hour_ms", hours).select(
        "company", "hour_ms", count.alias("events")
    )


def anomaly_scores(
    events: DataFrame, start_ms: int, end_ms: int, lookback_days: int = 7
) -> DataFrame:
    """Compute z-scores of each company's hourly event counts against the same hour over the previous ``lookback_days``.

    The standard deviation is floored at one event so a quiet site's first visitor does not register as a spike.
    """
    baseline_window = (
        Window.partitionBy("company", F.pmod("hour_ms", F.lit(DAY)))
        .orderBy("hour_ms")
        .rowsBetween(-lookback_days, -1)
    )
    baseline = F.avg("events").over(baseline_window)
    stddev = F.stddev_pop("events").over(baseline_window)
    scored = hourly_series(events, start_ms - lookback_days * DAY, end_ms).withColumns(
        {
            "baseline": baseline,
            "score": (F.col("events") - baseline) / F.greatest(stddev, F.lit(1.0)),
        }
    )
    return scored.where(F.col("hour_ms") >= start_ms)


def heavy_hitters(
    events: DataFrame, dimensions: Sequence[str], support_divisor: int = 200
) -> DataFrame:
    """Return exact counts for values that make up at least ``1 / support_divisor`` of their column's non-null rows."""
    unpivoted = events.unpivot([], list(dimensions), "dimension", "value").where(
        F.col("value").isNotNull()
    )
    counts = unpivoted.groupBy("dimension", "value").agg(F.count("*").alias("events"))
    totals = counts.groupBy("dimension").agg(F.sum("events").alias("total"))
    # The totals have one row per dimension, so they are safe to broadcast.
    return (
        counts.join(F.broadcast(totals), "dimension")
        .where(F.col("events") * support_divisor >= F.col("total"))
        .drop("total")
    )
