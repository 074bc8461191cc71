"""Traffic and audience metrics for dashboards.

Days and hours are in UTC. Time-based reports exclude events with out-of-range timestamps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics import audience, estimates, traffic
from footfall.functions.times import DAY, epoch_ms
from footfall.operators.records import decode
from footfall.plans.sql_parts import (
    TIMESTAMP_IN_RANGE,
    TIMELINE,
    epoch_ms_to_date,
    floor_to_window,
)
from footfall.sources.dataset import Dataset
from footfall.sources.workspace import Workspace

_DAY = epoch_ms_to_date('"timestamp"')
_WITH_USER_DAYS = f"""WITH days AS (
    SELECT *, min(day) OVER (PARTITION BY "user") AS first_day
    FROM (SELECT DISTINCT "user", {_DAY} AS day FROM {TIMELINE}))"""


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, clicks and distinct users per company and hour.

    Duplicate rows count as events. Events with a null company form their own group, and hours without
    events are omitted.
    """
    return traffic.hourly_traffic(Dataset(spark, folder).site_events())


HOURLY_TRAFFIC_SQL = f"""
SELECT {floor_to_window('"timestamp"', 3_600_000)} AS hour_ms, company, count(*) AS events,
       count(*) FILTER (action = 'click') AS clicks, count(DISTINCT "user") AS users, clicks / events AS click_share
FROM site_events WHERE {TIMESTAMP_IN_RANGE} GROUP BY hour_ms, company"""


def company_action_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cube of event and user counts by day, company and action to a summary table, and return it.

    Distinct counts are not additive, so a dashboard cannot derive subtotals itself. ``level`` is a bitmask
    of the rolled-up columns: 4 for day, 2 for company and 1 for action.
    """
    cube_df = traffic.action_cube(Dataset(spark, folder).site_events())
    return Workspace(spark).table("action_cube").create_from(cube_df).read()


ACTION_CUBE_SQL = f"""
SELECT grouping(day, company, action)::INT AS level, day, company, action, count(*) AS events,
       count(DISTINCT "user") AS users
FROM (SELECT *, {_DAY} AS day FROM site_events WHERE {TIMESTAMP_IN_RANGE})
GROUP BY CUBE (day, company, action) HAVING events > 0"""


def top_pages_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's top ten pages by clicks.

    Ties are broken by page in ascending order. ``share`` is the fraction of the company's clicks on all pages.
    """
    return traffic.top_pages(Dataset(spark, folder).site_events())


TOP_PAGES_SQL = """
SELECT company, (row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, page))::INT AS position, page,
       count(*) AS clicks, count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM site_events WHERE action = 'click' AND company IS NOT NULL AND page IS NOT NULL
GROUP BY company, page QUALIFY position <= 10"""


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten pages by day-over-day click gain.

    A page with no clicks on the previous calendar day has a baseline of 0. Pages without a gain are excluded,
    and ties are broken by page in ascending order.
    """
    return traffic.trending_pages(Dataset(spark, folder).site_events())


TRENDING_PAGES_SQL = f"""
WITH daily AS (
    SELECT {_DAY} AS day, page, count(*) AS clicks FROM site_events
    WHERE action = 'click' AND page IS NOT NULL AND {TIMESTAMP_IN_RANGE} GROUP BY ALL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, page))::INT AS position, * EXCLUDE (day)
FROM (
    SELECT today.*, coalesce(before.clicks, 0) AS previous_clicks, today.clicks - previous_clicks AS gain
    FROM daily today LEFT JOIN daily before ON before.page = today.page AND before.day = today.day - 1)
WHERE gain > 0 QUALIFY position <= 10"""


def traffic_anomaly_scores(
    spark: SparkSession,
    folder: str,
    first_day: str = "2025-03-10",
    last_day: str = "2025-03-30",
) -> DataFrame:
    """Compute hourly traffic anomaly scores for each company over a date range.

    The score is a z-score against the same hour on the previous seven days. Hours without events are also
    scored, so that outages show up as strongly negative scores.
    """
    return traffic.anomaly_scores(
        Dataset(spark, folder).site_events(),
        epoch_ms(first_day),
        epoch_ms(last_day) + DAY,
    )


ANOMALY_SCORES_SQL = """
WITH counts AS (SELECT company, "timestamp" // 3600000 * 3600000 AS at_ms, count(*) AS n FROM site_events GROUP BY ALL),
cells AS (
    SELECT company, hour_ms, back, hour_ms - back * 86400000 AS at_ms
    FROM (SELECT DISTINCT company FROM site_events WHERE company IS NOT NULL), range(8) days(back),
         range(epoch_ms(DATE '2025-03-10'), epoch_ms(DATE '2025-03-31'), 3600000) hours(hour_ms))
SELECT company, hour_ms, max(coalesce(n, 0)) FILTER (back = 0) AS events,
       avg(coalesce(n, 0)) FILTER (back > 0) AS baseline,
       (events - baseline) / greatest(stddev_pop(coalesce(n, 0)) FILTER (back > 0), 1) AS score
FROM cells LEFT JOIN counts USING (company, at_ms) GROUP BY company, hour_ms"""


def heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the users, pages and companies that account for at least 0.5% of traffic.

    These hot keys cause skew in joins and windows. Each column is evaluated independently over its non-null
    rows. The counts are exact.
    """
    hot_keys_df = traffic.heavy_hitters(
        Dataset(spark, folder).site_events(), ["user", "page", "company"]
    )
    return hot_keys_df.withColumnRenamed("events", "events_estimate")


HEAVY_HITTERS_SQL = """
SELECT dimension, value, count(*) AS events_estimate
FROM site_events UNPIVOT (value FOR dimension IN ("user", page, company))
GROUP BY dimension, value QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY dimension)"""


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact counts of daily active (DAU), weekly active (WAU) and new users.

    WAU uses a trailing seven-day window that includes the current day. ``stickiness`` is DAU / WAU.
    Any action counts as activity.
    """
    return audience.active_users(Dataset(spark, folder).site_events())


ACTIVE_USERS_SQL = f"""{_WITH_USER_DAYS}
SELECT today AS day, count(*) FILTER (days.day = today) AS daily_users, count(DISTINCT "user") AS weekly_users,
       count(*) FILTER (first_day = today) AS new_users, daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT day AS today FROM days) JOIN days ON today - days.day BETWEEN 0 AND 6 GROUP BY today"""


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users.

    A user's cohort is their first active day. Days on which no member of the cohort was active
    are omitted.
    """
    return audience.retention_cohorts(Dataset(spark, folder).site_events())


RETENTION_COHORTS_SQL = f"""{_WITH_USER_DAYS}
SELECT first_day AS cohort_day, (day - first_day)::INT AS days_later, count(*) AS users, cohort_size,
       users / cohort_size AS retention
FROM days JOIN (SELECT first_day, count(DISTINCT "user") AS cohort_size FROM days GROUP BY ALL) USING (first_day)
GROUP BY first_day, day, cohort_size"""


def weekly_user_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each company's weekly audience growth into new, retained, returning and lapsed users.

    Returns one row per company and week (starting Monday) with at least one active user. Lapsed users were
    active in the previous week but not in the current one.
    """
    return audience.weekly_user_flows(Dataset(spark, folder).site_events())


WEEKLY_USER_FLOWS_SQL = f"""
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY company, "user") AS first_week
    FROM (SELECT DISTINCT company, "user", date_trunc('week', {_DAY})::DATE AS week FROM {TIMELINE}
          WHERE company IS NOT NULL))
SELECT now.company, now.week, count(*) AS users, count(*) FILTER (now.week = now.first_week) AS new_users,
       count(before.week) AS retained_users, users - new_users - retained_users AS returning_users,
       (SELECT count(*) FROM weeks WHERE company = now.company AND week = now.week - 7) - count(before.week)
           AS lapsed_users
FROM weeks now
LEFT JOIN weeks before ON before.company = now.company AND before."user" = now."user" AND before.week = now.week - 7
GROUP BY now.company, now.week"""


def high_rate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely bots: users with 60 or more events in a minute.

    Uses a sliding 60-second window rather than a tumbling one. Events are deduplicated, so producer retries
    do not cause false positives.
    """
    return audience.high_rate_users(Dataset(spark, folder).site_events())


HIGH_RATE_USERS_SQL = f"""
SELECT "user", max(busy) AS peak_events, first("timestamp" ORDER BY busy DESC, "timestamp") AS peak_ms,
       count(*) AS events
FROM (SELECT *, count(*) OVER (PARTITION BY "user" ORDER BY "timestamp" RANGE 59999 PRECEDING) AS busy FROM {TIMELINE})
GROUP BY "user" HAVING peak_events >= 60"""


def sample_users(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Write all events for a deterministic sample of users to a table, and return the event count per user.

    Sampling users instead of rows keeps user journeys intact. Selection is based on a hash of the user name,
    so the same users are sampled across tables and runs.
    """
    sample_df = audience.sample_users(Dataset(spark, folder).site_events(), fraction)
    sample_table = Workspace(spark).table("sampled_events").create_from(sample_df)
    return sample_table.read().groupBy("user").agg(F.count("*").alias("events"))


def approx_users_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users per page.

    ``events`` is exact. The estimate is typically within 1% and is unaffected by duplicate rows.
    """
    return estimates.users_by_page(Dataset(spark, folder).site_events())


def approx_weekly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a daily user sketch for each company, and estimate daily and weekly users from the sketches.

    Weekly reach counts distinct users in a trailing seven-day window that includes the current day. Estimates
    are typically within 1%.
    """
    sketches_df = estimates.daily_user_sketches(Dataset(spark, folder).site_events())
    return estimates.weekly_reach(
        Workspace(spark).table("daily_audiences").create_from(sketches_df).read()
    )


def approx_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the delay from event time to record time, to validate the watermark delay.

    Returns one row per company. Each percentile is an observed delay with a relative rank error of at
    most 0.0001. ``over_5s`` is exact.
    """
    dataset = Dataset(spark, folder)
    events_df = decode(
        dataset.event_topic().read(),
        dataset.event_subject(),
        fields=["timestamp", "company"],
        on_damage="skip",
    )
    return estimates.delivery_delay(events_df)
