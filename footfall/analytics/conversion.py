"""Conversion funnel and attribution reports. These sort events at most once and never self-join them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.audience import filter_known_user_events
from footfall.analytics.sessions import session_spans
from footfall.functions.actions import (
    CART_PAGE,
    CHECKOUT_PAGE,
    SESSION_GAP,
    is_action,
    is_click,
    is_item_page,
)
from footfall.functions.times import DAY, HOUR, in_calendar, utc_day
from footfall.operators.ordered import OrderedGroups, latest, running_max
from footfall.operators.skew import join_dimension
from footfall.sources.scratch import materialize_counted


def action_funnel(events: DataFrame, window_ms: int = HOUR) -> DataFrame:
    """Count users per company who viewed, then clicked, then purchased within ``window_ms`` of the view.

    Only the latest view before a click needs checking, since it leaves the most time to complete the funnel.
    """
    view = is_action("view")
    click = is_click()
    purchase = is_action("purchase")
    # On timestamp ties, later funnel steps sort first so they do not match a simultaneous earlier step.
    tie_break = F.when(purchase, 0).when(click, 1).otherwise(2).alias("tie_break")
    steps = filter_known_user_events(events).where(
        F.col("company").isNotNull() & (view | click | purchase)
    )
    steps = steps.select("company", "user", "timestamp", "action", tie_break)
    timestamp = F.col("timestamp")
    timelines = (
        OrderedGroups.of(
            steps, ["company", "user"], ["timestamp", "tie_break"], distinct=True
        )
        .scan(last_view=running_max(F.when(view, timestamp)))
        .scan(last_clicked_view=running_max(F.when(click, F.col("last_view"))))
    )
    user_stages = timelines.rows.groupBy("company", "user").agg(
        F.bool_or(view).alias("viewed"),
        F.bool_or(click & (timestamp - F.col("last_view") <= window_ms)).alias(
            "clicked"
        ),
        F.bool_or(
            purchase & (timestamp - F.col("last_clicked_view") <= window_ms)
        ).alias("purchased"),
    )
    stages = ("viewed", "clicked", "purchased")
    counts = (
        user_stages.where("viewed")
        .groupBy("company")
        .agg(*[F.count_if(stage).alias(stage) for stage in stages])
    )
    return counts.withColumn("conversion", F.col("purchased") / F.col("viewed"))


def purchase_attribution(events: DataFrame, lookback_ms: int = DAY) -> DataFrame:
    """Attribute each purchase to the user's last item page click at the same company within ``lookback_ms``."""
    # On timestamp ties, purchases sort first so they are not attributed to a simultaneous click.
    candidates = _purchases_and_item_clicks(events)
    groups = OrderedGroups.of(
        candidates,
        ["user", "company"],
        ["timestamp", "is_click", "event_id"],
        distinct=True,
    )
    click = F.when(F.col("is_click") == 1, F.struct("event_id", "page", "timestamp"))
    purchases = groups.scan(click=latest(click)).rows.where(F.col("is_click") == 0)
    lag_ms = F.col("timestamp") - F.col("click.timestamp")
    return purchases.withColumn(
        "click", F.when(lag_ms <= lookback_ms, F.col("click"))
    ).select(
        F.col("event_id").alias("purchase_id"),
        F.col("click.event_id").alias("click_id"),
        "click.page",
        lag_ms.alias("lag_ms"),
    )


def multi_touch_attribution(events: DataFrame, lookback_ms: int = DAY) -> DataFrame:
    """Compute first-touch, last-touch and linear purchase attribution per company and item page.

    A click is a touchpoint for the user's next purchase at the company if it follows within ``lookback_ms``.
    The models credit the first touchpoint, the last one, or all of them equally. Pages that start
    journeys rank high under first-touch attribution and are overlooked by last-touch.
    """
    # Scan in reverse time order. On ties, clicks sort first so they do not match a simultaneous purchase.
    candidates = _purchases_and_item_clicks(events).withColumns(
        {"ago": -F.col("timestamp"), "turn": -F.col("is_click")}
    )
    groups = OrderedGroups.of(
        candidates, ["user", "company"], ["ago", "turn", "event_id"], distinct=True
    )
    purchase = F.when(F.col("is_click") == 0, F.struct("event_id", "timestamp"))
    clicks = groups.scan(purchase=latest(purchase)).rows.where(F.col("is_click") == 1)
    touchpoints = clicks.where(
        F.col("purchase.timestamp") - F.col("timestamp") <= lookback_ms
    )

    sort_key = F.struct("timestamp", "event_id")
    by_page = touchpoints.groupBy(
        F.col("purchase.event_id").alias("purchase_id"), "company", "page"
    ).agg(
        F.count("*").alias("touches"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    by_page, row_count = materialize_counted(by_page)
    journeys = by_page.groupBy("purchase_id").agg(
        F.sum("touches").alias("length"),
        F.min("first").alias("opening"),
        F.max("last").alias("closing"),
    )
    return (
        join_dimension(by_page, journeys, "purchase_id", size=row_count)
        .groupBy("company", "page")
        .agg(
            F.sum("touches").alias("touches"),
            F.count_if(F.col("first") == F.col("opening")).alias("first_touch"),
            F.count_if(F.col("last") == F.col("closing")).alias("last_touch"),
            F.sum(F.col("touches") / F.col("length")).alias("linear"),
        )
    )


def cart_abandonment(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Count sessions with a cart view by outcome, and compute the abandonment rate per company and day.

    A session is dated by its first cart view. Without a later purchase, it counts as abandoned at checkout
    if it viewed that page afterwards, and as abandoned at the cart otherwise.
    """
    view, page = is_action("view"), F.col("page")
    conditions = {
        "cart": view & (page == CART_PAGE),
        "checkout": view & (page == CHECKOUT_PAGE),
    }
    company_events = events.where(F.col("company").isNotNull())
    spans = session_spans(
        company_events,
        ["company", "user"],
        gap_ms,
        purchase=is_action("purchase"),
        **conditions
    )
    outcome = (
        F.when(F.col("last_purchase") > F.col("first_cart"), "purchased")
        .when(F.col("last_checkout") > F.col("first_cart"), "left_at_checkout")
        .otherwise("left_at_cart")
    )
    counts = [
        F.count_if(outcome == name).alias(name)
        for name in ("left_at_cart", "left_at_checkout", "purchased")
    ]
    by_day = spans.where(F.col("first_cart").isNotNull()).groupBy(
        "company", utc_day("first_cart").alias("day")
    )
    abandoned = F.col("left_at_cart") + F.col("left_at_checkout")
    return by_day.agg(F.count("*").alias("carts"), *counts).withColumn(
        "abandonment", abandoned / F.col("carts")
    )


def _purchases_and_item_clicks(events: DataFrame) -> DataFrame:
    is_eligible_click = (
        is_click()
        & is_item_page()
        & F.col("user").isNotNull()
        & F.col("company").isNotNull()
    )
    return events.where(
        in_calendar("timestamp") & (is_action("purchase") | is_eligible_click)
    ).select(
        "user",
        "company",
        "timestamp",
        is_click().cast("int").alias("is_click"),
        "event_id",
        "page",
    )
