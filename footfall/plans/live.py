"""Streaming jobs that maintain live tables, each run from its topic's earliest offsets until it has caught up.

Each job produces the same table regardless of micro-batch boundaries or restarts.
The jobs on the event topic skip tombstones and corrupt records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analytics.estimates import weekly_reach
from footfall.operators.profiles import get_current_profiles
from footfall.plans.sql_parts import (
    AND_PROFILES,
    TIMESTAMP_IN_RANGE,
    TIMESTAMP_IS_PLAUSIBLE,
    WITH_EVENTS,
    WITH_PROFILES,
    floor_to_window,
)
from footfall.sources.dataset import Dataset
from footfall.sources.workspace import Workspace
from footfall.streaming import aggregates
from footfall.streaming.alerts import start_silence_alerts
from footfall.streaming.dedupe import start_deduplication
from footfall.streaming.matching import start_view_click_matching
from footfall.streaming.monitoring import catch_up
from footfall.streaming.profiles import start_click_enrichment, start_profile_mirror
from footfall.streaming.watermarks import start_closed_windows, start_late_routing

_COUNT_AGGREGATES = "count(*) AS events, count(*) FILTER (action = 'click') AS clicks"


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and clicks per company in five-minute tumbling windows, updating as late events arrive.

    Windows use event time and never close, so the table always matches a batch count of the events received.
    """
    return _run_job_and_read_table(aggregates.start_window_counts, spark, folder)


WINDOW_COUNTS_SQL = f"""{WITH_EVENTS}
SELECT {floor_to_window("event_ms", 300_000)} AS window_ms, company, {_COUNT_AGGREGATES} FROM sound WHERE {TIMESTAMP_IN_RANGE} GROUP BY ALL"""


def stream_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and clicks in one-minute windows, emitting each when the five-second watermark passes its end.

    The output is append-only, which suits consumers that cannot handle updates. The trade-off is that
    events for a closed window are dropped, and the last windows stay open.
    """
    return _run_job_and_read_table(start_closed_windows, spark, folder)


CLOSED_WINDOWS_SQL = f"""{WITH_EVENTS}
SELECT window_ms, {_COUNT_AGGREGATES}
FROM (
    SELECT *, "timestamp" // 60000 * 60000 AS window_ms, max("timestamp") OVER () - 5000 AS last_watermark,
           max("timestamp") OVER (ORDER BY "offset", "partition") - 5000 AS watermark
    FROM sound WHERE {TIMESTAMP_IS_PLAUSIBLE})
WHERE watermark < window_ms + 60000 AND window_ms + 60000 <= last_watermark GROUP BY window_ms"""


def stream_route_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Route each event as ``on_time``, ``late`` or ``bad_time``, and return the union of the main and side tables.

    An event is ``bad_time`` if its timestamp is before 1970 or over a minute after it was sent. Otherwise it is
    ``late`` if it is more than five seconds behind the maximum event time seen so far in its partition.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    main_table = workspace.table("on_time")
    side_table = workspace.table("set_aside")
    catch_up(
        start_late_routing,
        dataset.event_topic(),
        dataset.event_subject(),
        main_table,
        workspace.checkpoint,
        side_table=side_table,
    )
    return (
        main_table.read()
        .unionByName(side_table.read())
        .select("partition", "offset", "event_id", "route", "behind_ms")
    )


ROUTED_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT "partition", "offset", event_id,
       CASE WHEN ms IS NULL THEN 'bad_time' WHEN ms < watermark THEN 'late' ELSE 'on_time' END AS route,
       if(route = 'late', watermark - ms, NULL) AS behind_ms
FROM (
    SELECT *, if({TIMESTAMP_IS_PLAUSIBLE}, "timestamp", NULL) AS ms, max(ms) OVER earlier - 5000 AS watermark FROM sound
    WINDOW earlier AS (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events by id, keeping the first record.

    Records are ordered by offset, then partition. Seen ids never expire, so a duplicate is dropped
    however late it arrives, even if its fields differ.
    """
    return _run_job_and_read_table(start_deduplication, spark, folder)


FIRST_ARRIVALS_SQL = f"""{WITH_EVENTS}
SELECT event_id, "partition", "offset", "user", action, "timestamp", company FROM sound
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "offset", "partition") = 1"""


def stream_sliding_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the five most clicked pages in one-hour windows that slide every fifteen minutes.

    Windows use event time, and a late click updates all four windows that contain it. Ties are broken by page
    in ascending order.
    """
    return _run_job_and_read_table(aggregates.start_top_pages, spark, folder)


SLIDING_TOP_PAGES_SQL = f"""{WITH_EVENTS}
SELECT {floor_to_window("event_ms", 900_000)} - 900000 * back AS window_ms,
       (row_number() OVER (PARTITION BY window_ms ORDER BY count(*) DESC, page))::INT AS position,
       page, count(*) AS clicks
FROM sound, range(4) quarters(back) WHERE action = 'click' AND page IS NOT NULL AND {TIMESTAMP_IN_RANGE}
GROUP BY window_ms, page QUALIFY position <= 5"""


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events, extending and merging sessions as late events arrive.

    A session ends at an inactivity gap of over thirty minutes. Open sessions are included, and events are
    not deduplicated.
    """
    return _run_job_and_read_table(aggregates.start_sessions, spark, folder)


LIVE_SESSIONS_SQL = f"""{WITH_EVENTS}
SELECT "user", min(event_ms) AS start_ms, max(event_ms) AS end_ms, {_COUNT_AGGREGATES}
FROM (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY "user" ORDER BY event_ms) AS session
    FROM (
        SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY "user" ORDER BY event_ms) AS pause
        FROM sound WHERE {TIMESTAMP_IN_RANGE}))
GROUP BY "user", session"""


def stream_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each user's running totals and latest action.

    The latest action is chosen by the raw numeric event timestamp, then by partition and offset, so
    arrival order does not matter.
    """
    return _run_job_and_read_table(aggregates.start_user_totals, spark, folder)


USER_TOTALS_SQL = f"""{WITH_EVENTS}
SELECT "user", {_COUNT_AGGREGATES}, min("timestamp") AS first_ms, max("timestamp") AS last_ms,
       last(action ORDER BY "timestamp", "partition", "offset") AS last_action
FROM sound GROUP BY ALL"""


def stream_weekly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each company's daily and weekly distinct users without keeping per-user state.

    The stream maintains one sketch per company and event date, which late events still update.
    The week is a trailing seven-day window, including the day itself. Estimates are typically within one percent.
    """
    return weekly_reach(
        _run_job_and_read_table(aggregates.start_daily_audiences, spark, folder)
    )


def stream_upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the profile topic into a table of current profiles.

    Each user's latest change by record timestamp is kept, and a tombstone deletes the row. A change that arrives
    after a newer one is ignored. Corrupt records are quarantined.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    topic = dataset.profile_topic()
    subject = dataset.profile_subject()
    fields = ["tier", "opted_in", "logins"]
    table = workspace.table("profiles")
    quarantine = workspace.table("quarantine")
    catch_up(
        start_profile_mirror,
        topic,
        subject,
        table,
        workspace.checkpoint,
        quarantine=quarantine,
        fields=fields,
    )
    return table.read().select("user", *fields, F.col("record_ms").alias("updated_ms"))


CURRENT_PROFILES_SQL = f"""{WITH_PROFILES}
SELECT "user", tier, opted_in, logins, record_ms AS updated_ms FROM changes WHERE is_last AND tier IS NOT NULL"""


def stream_enrich_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each click with its user's current tier and opt-in status.

    Both are null if the user's profile is missing or deleted. No click is dropped or duplicated.
    """
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    fields = ["tier", "opted_in"]
    clicks = workspace.table("clicks")
    profiles = workspace.table("profiles")
    profiles.create_from(
        get_current_profiles(
            dataset.profile_topic().read(), dataset.profile_subject(), fields
        )
    )
    topic = dataset.event_topic()
    subject = dataset.event_subject()
    catch_up(
        start_click_enrichment,
        topic,
        subject,
        clicks,
        workspace.checkpoint,
        profiles=profiles,
    )
    return clicks.read().select("partition", "offset", "event_id", "user", *fields)


ENRICHED_CLICKS_SQL = f"""{WITH_EVENTS} {AND_PROFILES}
SELECT "partition", "offset", event_id, "user", tier, opted_in
FROM sound LEFT JOIN (FROM changes WHERE is_last) USING ("user") WHERE action = 'click'"""


def stream_view_click_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each page view to the clicks that followed it within a minute.

    The join keys are user and page. Either side may arrive first, with no limit on lateness; a view has
    null click columns only until a matching click arrives.
    """
    return _run_job_and_read_table(start_view_click_matching, spark, folder)


VIEW_CLICK_PAIRS_SQL = f"""{WITH_EVENTS}
SELECT v.event_id AS view_id, c.event_id AS click_id, c.event_ms - v.event_ms AS wait_ms
FROM sound v LEFT JOIN (FROM sound WHERE action = 'click') c
    ON c."user" = v."user" AND c.page = v.page AND c.event_ms BETWEEN v.event_ms AND v.event_ms + 60000
WHERE v.action = 'view' AND v.page IS NOT NULL AND v.event_ms IS NOT NULL"""


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect inactivity gaps in which a company's site sent no events for over an hour.

    Gaps are measured by record timestamp, which is unaffected by client clock skew. ``to_ms`` is null for a
    company that is still inactive at the end of the topic.
    """
    return _run_job_and_read_table(start_silence_alerts, spark, folder)


INACTIVITY_GAPS_SQL = f"""{WITH_EVENTS}
SELECT company, record_ms AS from_ms, lead(record_ms) OVER (PARTITION BY company ORDER BY record_ms) AS to_ms FROM sound
QUALIFY coalesce(to_ms, max(record_ms) OVER ()) - from_ms > 3600000"""


def _run_job_and_read_table(
    job: Callable, spark: SparkSession, folder: str
) -> DataFrame:
    dataset = Dataset(spark, folder)
    workspace = Workspace(spark)
    table = workspace.table("result")
    catch_up(
        job, dataset.event_topic(), dataset.event_subject(), table, workspace.checkpoint
    )
    return table.read()
