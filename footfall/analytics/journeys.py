"""Page navigation reports. A visit is a sequence of a user's page views with no gap longer than ``gap_ms``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analytics.sessions import is_within_gap, user_timelines
from footfall.functions.actions import SESSION_GAP, is_action
from footfall.operators.ordered import OrderedGroups, following, lag_scan, running_max
from footfall.operators.skew import join_dimension
from footfall.sources.scratch import materialize_counted


def page_views(events: DataFrame) -> OrderedGroups:
    """Return each user's deduplicated page views in time order."""
    return user_timelines(
        events.where(is_action("view") & F.col("page").isNotNull()), "page"
    )


def views_with_next_page(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Return each view with ``dwell_ms`` until the visit's next view, and ``to_page`` if the page changes."""
    has_next_view = is_within_gap("after", gap_ms)
    next_view = F.col("after")
    return (
        page_views(events)
        .scan(after=following("timestamp", "page"))
        .rows.select(
            "user",
            "page",
            F.when(has_next_view, next_view["timestamp"] - F.col("timestamp")).alias(
                "dwell_ms"
            ),
            F.when(
                has_next_view & (next_view["page"] != F.col("page")), next_view["page"]
            ).alias("to_page"),
        )
    )


def entry_exit_pages(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Count views, entries, exits and bounces (single-view visits) per page."""
    views = (
        page_views(events)
        .scan(before=lag_scan("timestamp"), after=following("timestamp"))
        .rows
    )
    is_entry = ~is_within_gap("before", gap_ms)
    is_exit = ~is_within_gap("after", gap_ms)
    page_stats = views.groupBy("page").agg(
        F.count("*").alias("views"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit).alias("bounces"),
    )
    return page_stats.withColumn("bounce_rate", F.try_divide("bounces", "entries"))


def page_transitions(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Compute the count, distinct users and probability of each transition from one page to another."""
    transitions = views_with_next_page(events, gap_ms).where(
        F.col("to_page").isNotNull()
    )
    pairs = transitions.groupBy(F.col("page").alias("from_page"), "to_page").agg(
        F.count("*").alias("moves"), F.count_distinct("user").alias("users")
    )
    pairs, row_count = materialize_counted(pairs)
    totals = pairs.groupBy("from_page").agg(F.sum("moves").alias("total"))
    probabilities = join_dimension(
        pairs, totals, "from_page", size=row_count
    ).withColumn("probability", F.col("moves") / F.col("total"))
    return probabilities.drop("total")


def top_paths(
    events: DataFrame, limit: int = 100, gap_ms: int = SESSION_GAP
) -> DataFrame:
    """Return the most frequent three-page paths, ignoring page reloads."""
    continues_visit = is_within_gap("before", gap_ms)
    steps = (
        page_views(events)
        .scan(before=lag_scan("timestamp", "page"))
        .where(~continues_visit | (F.col("before.page") != F.col("page")))
        .transform(lambda views: views.withColumn("continues", continues_visit))
        .stored()
        .scan(
            after=following("continues", "page"),
            visit=running_max(F.when(~continues_visit, F.col("timestamp"))),
        )
    )
    paths = (
        steps.rows.where(F.col("continues") & F.col("after.continues"))
        .selectExpr(
            "before.page AS page_1",
            "page AS page_2",
            "after.page AS page_3",
            "user",
            "visit",
        )
        .groupBy("page_1", "page_2", "page_3")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("user", "visit").alias("visits"),
        )
    )
    order = [F.desc("occurrences"), "page_1", "page_2", "page_3"]
    # Apply the limit first so the unpartitioned window only ranks the top rows.
    return (
        paths.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def dwell_times(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of dwell time (time to the next view) per page.

    Percentiles are computed from a histogram, so even the busiest page sorts at most ``gap_ms`` + 1 rows.
    """
    histogram = (
        views_with_next_page(events, gap_ms)
        .where(F.col("dwell_ms").isNotNull())
        .groupBy("page", "dwell_ms")
        .count()
    )
    page_window = Window.partitionBy("page")
    running_window = page_window.orderBy("dwell_ms").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(running_window),
            "total": F.sum("count").over(page_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("dwell_ms"))
        )

    return ranked.groupBy("page").agg(
        F.sum("count").alias("dwells"),
        (
            F.sum(F.col("dwell_ms").cast("double") * F.col("count")) / F.sum("count")
        ).alias("mean_ms"),
        percentile(50).alias("median_ms"),
        percentile(90).alias("p90_ms"),
    )
