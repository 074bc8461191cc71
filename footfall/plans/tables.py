"""Queries and maintenance jobs for the landed tables. Jobs that modify a table operate on a copy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics.traffic import count_views
from footfall.operators import click_table, landed, profiles
from footfall.operators.clicks import with_epoch_ms
from footfall.operators.sql import run_sql
from footfall.plans.sql_parts import (
    TIMESTAMP_IN_RANGE,
    WITH_EVENTS,
    WITH_PROFILES,
    epoch_ms_to_date,
    floor_to_window,
)
from footfall.sources.dataset import Dataset
from footfall.sources.workspace import Workspace

_STORED_CLICKS = '(SELECT event_id, "user", action, epoch_ms(event_time) AS event_ms, company FROM stored_clicks) stored'

# Default queries for the two SQL plans. Both are valid in Spark SQL and DuckDB.
LANDED_METRICS_SQL = """
SELECT company, action, count(*) AS events, count(DISTINCT "user") AS users,
       count(DISTINCT nullif(page, 'None')) AS pages
FROM landed_events GROUP BY company, action"""

CLICKS_BY_TABLE_SQL = """
WITH clicks AS (
    SELECT company, l.user AS visitor, 1 AS landed, 0 AS stored FROM landed_events l WHERE action = 'click'
    UNION ALL SELECT company, s.user, 0, 1 FROM stored_clicks s)
SELECT company, CAST(sum(landed) AS BIGINT) AS landed_clicks, CAST(sum(stored) AS BIGINT) AS stored_clicks,
       count(DISTINCT visitor) AS users
FROM clicks GROUP BY company"""


def landed_sql_metrics(
    spark: SparkSession, folder: str, text: str = LANDED_METRICS_SQL
) -> DataFrame:
    """Run a dashboard query on ``landed_events``: by default, events, users and pages by company and action.

    The table is queried as landed, so rows that failed to decode form a null group. The default query
    does not count the string "None" as a page.
    """
    return run_sql(
        spark, text, {"landed_events": Dataset(spark, folder).table("landed_events")}
    )


def run_user_sql(
    spark: SparkSession, folder: str, text: str = CLICKS_BY_TABLE_SQL
) -> DataFrame:
    """Run ad hoc SQL on ``landed_events`` and ``stored_clicks``: by default, each company's clicks in both.

    ``text`` must be a single Spark SQL query. It reads only committed rows and cannot modify a table.
    """
    dataset = Dataset(spark, folder)
    return run_sql(
        spark,
        text,
        {name: dataset.table(name) for name in ("landed_events", "stored_clicks")},
    )


def views_by_page(
    spark: SparkSession, folder: str, dimension: str = "page", action: str = "click"
) -> DataFrame:
    """Count landed events with the given action, grouped by one dimension.

    Defaults to clicks per page. Duplicate rows are counted, and rows with a null page form
    one group.
    """
    return count_views(
        Dataset(spark, folder).table("landed_events").read(), [dimension], action
    )


VIEWS_BY_PAGE_SQL = "SELECT page, count(*) AS views FROM landed_events WHERE action = 'click' GROUP BY page"


def retype_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the landed strings into a typed table, write rejected rows separately, and return the typed table.

    A valid row has an event ID and an in-range, plain integer timestamp. A page of "None" is converted back
    to null. Each rejected row is stored with its rejection reason.
    """
    workspace = Workspace(spark)
    typed_table = workspace.table("events")
    landed.retype(
        Dataset(spark, folder).read("landed_events"),
        typed_table,
        workspace.table("rejected"),
    )
    return with_epoch_ms(typed_table.read())


RETYPED_EVENTS_SQL = f"""
SELECT event_id, "user", action, "timestamp" AS event_ms, company, nullif(page, 'None') AS page
FROM (
    SELECT * REPLACE (try_cast("timestamp" AS BIGINT) AS "timestamp") FROM landed_events
    WHERE regexp_full_match(landed_events."timestamp", '-?[0-9]{{1,19}}'))
WHERE event_id IS NOT NULL AND {TIMESTAMP_IN_RANGE}"""


def landed_column_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the landed table to detect decode failures, stringified nulls and untrimmed spaces.

    Returns one row per column. All counts are exact, and lengths are in code points.
    """
    return landed.profile_column_quality(Dataset(spark, folder).read("landed_events"))


COLUMN_QUALITY_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count(value) AS nulls,
       count(*) FILTER (value = '') AS empties, count(*) FILTER (value = 'None') AS none_texts,
       count(*) FILTER (value <> trim(value, ' ')) AS padded, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length
FROM (SELECT "{name}" AS value FROM landed_events)"""
    for name in ("event_id", "user", "action", "timestamp", "company", "page")
)


def dedupe_stored_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the click table by event ID, then write and return the result.

    Producer retries and repeated loads create duplicate IDs. The earliest row is kept, with ties broken by
    the remaining columns. ``copies`` is the event's row count before deduplication.
    """
    deduped_df = click_table.dedupe(Dataset(spark, folder).read("stored_clicks"))
    return with_epoch_ms(
        Workspace(spark).table("clicks").create_from(deduped_df).read()
    )


DEDUPED_CLICKS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM {_STORED_CLICKS}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ms NULLS LAST, "user", action, company) = 1"""


def merge_topic_into_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the topic's upserts and deletes into the click table, and return the table.

    Each event's latest click or tombstone by record time is applied: a click replaces all rows with its ID,
    and a tombstone deletes them. ``origin`` is inserted, updated or kept.
    """
    dataset = Dataset(spark, folder)
    clicks = Workspace(spark).table("clicks").create_from(dataset.read("stored_clicks"))
    click_table.merge(clicks, dataset.event_topic().read(), dataset.event_subject())
    return with_epoch_ms(clicks.read())


MERGED_CLICKS_SQL = f"""{WITH_EVENTS},
last_changes AS (
    SELECT *, if(is_sound, encode(event_id), key) AS id FROM records WHERE action = 'click' OR value IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_ms DESC, "partition" DESC, "offset" DESC) = 1)
SELECT *, 'kept' AS origin FROM {_STORED_CLICKS} ANTI JOIN last_changes ON id = encode(stored.event_id)
UNION ALL
SELECT event_id, "user", action, if({TIMESTAMP_IN_RANGE}, "timestamp", NULL), company,
       if(event_id IN (SELECT event_id FROM stored_clicks), 'updated', 'inserted')
FROM last_changes WHERE is_sound"""


def reconcile_topic_and_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the click table against the topic, counting missing and surplus rows per hour.

    Audits the exactly-once guarantee by comparing full rows, including duplicates. Returns a row for each hour
    on either side; an hour with ``missing`` or ``surplus`` rows means its day needs a backfill.
    """
    dataset = Dataset(spark, folder)
    return click_table.reconcile(
        dataset.read("stored_clicks"),
        dataset.event_topic().read(),
        dataset.event_subject(),
    )


RECONCILED_HOURS_SQL = f"""{WITH_EVENTS},
topic AS (SELECT event_id, "user", action, event_ms, company FROM sound WHERE action = 'click'),
sides AS (
    SELECT event_ms, 'topic' AS side FROM topic
    UNION ALL SELECT event_ms, 'table' FROM {_STORED_CLICKS}
    UNION ALL SELECT event_ms, 'missing' FROM (FROM topic EXCEPT ALL FROM {_STORED_CLICKS})
    UNION ALL SELECT event_ms, 'surplus' FROM (FROM {_STORED_CLICKS} EXCEPT ALL FROM topic))
SELECT {floor_to_window("event_ms", 3_600_000)} AS hour_ms, count(*) FILTER (side = 'topic') AS topic_rows,
       count(*) FILTER (side = 'table') AS table_rows, count(*) FILTER (side = 'missing') AS missing,
       count(*) FILTER (side = 'surplus') AS surplus
FROM sides GROUP BY hour_ms"""


def backfill_click_days(
    spark: SparkSession, folder: str, days: Sequence[str] = ("2025-03-21", "2025-03-22")
) -> DataFrame:
    """Partition the click table by day, backfill the given days from the topic, and return the table.

    Those partitions are overwritten with the topic's clicks by event date, including late arrivals. Files
    in other partitions are untouched, and the backfill is idempotent.
    """
    dataset = Dataset(spark, folder)
    clicks = Workspace(spark).table("clicks")
    click_table.write_partitioned_by_day(clicks, dataset.read("stored_clicks"))
    click_table.backfill(
        clicks,
        dataset.event_topic().read(),
        dataset.event_subject(),
        list(map(date.fromisoformat, days)),
    )
    return with_epoch_ms(clicks.read())


BACKFILLED_CLICKS_SQL = f"""{WITH_EVENTS}
SELECT *, {epoch_ms_to_date("event_ms")} AS day FROM {_STORED_CLICKS} WHERE day IS NULL OR day NOT IN ('2025-03-21', '2025-03-22')
UNION ALL
SELECT event_id, "user", action, event_ms, company, {epoch_ms_to_date("event_ms")} AS day FROM sound
WHERE action = 'click' AND day IN ('2025-03-21', '2025-03-22')"""


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Remove users with a deleted profile from the click table, and return the remaining rows.

    A profile is deleted if its key's latest record, by record time, is a tombstone. The affected files are
    rewritten, so this is a hard delete.
    """
    dataset = Dataset(spark, folder)
    clicks = Workspace(spark).table("clicks").create_from(dataset.read("stored_clicks"))
    click_table.erase(
        clicks, profiles.get_deleted_users(dataset.profile_topic().read())
    )
    return with_epoch_ms(clicks.read())


CLICKS_AFTER_ERASURE_SQL = f"""
SELECT * FROM {_STORED_CLICKS} ANTI JOIN (
    SELECT key FROM profile_topic
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
        AND value IS NULL
) ON key = encode("user")"""


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each user's tier history as an SCD Type 2 table, and return it.

    A validity period starts when a profile is created or changes tier, and ends at the next tier change or
    deletion. ``to_ms`` is null for the current period. Corrupt values are ignored.
    """
    dataset = Dataset(spark, folder)
    history_df = profiles.build_tier_history(
        dataset.profile_topic().read(), dataset.profile_subject()
    )
    return Workspace(spark).table("tier_history").create_from(history_df).read()


TIER_HISTORY_SQL = f"""{WITH_PROFILES}
SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY place) AS period, tier, record_ms AS from_ms,
       (SELECT min(record_ms) FROM changes later
        WHERE later."user" = starts."user" AND later.place > starts.place
          AND later.tier IS DISTINCT FROM starts.tier) AS to_ms
FROM (
    SELECT * FROM changes
    QUALIFY tier IS NOT NULL AND tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY "user" ORDER BY place)) starts"""


def clicks_by_tier_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored clicks by company and by the user's tier as of the click time.

    Using the current tier would attribute pre-upgrade clicks to the new tier. The tier is null if the user had
    no profile at that time or the click has no timestamp.
    """
    dataset = Dataset(spark, folder)
    return profiles.clicks_by_tier(
        dataset.read("stored_clicks"),
        dataset.profile_topic().read(),
        dataset.profile_subject(),
    )


CLICKS_BY_TIER_SQL = f"""{WITH_PROFILES}
SELECT company, tier, count(*) AS clicks, count(DISTINCT "user") AS users
FROM (
    SELECT *, (SELECT tier FROM changes WHERE changes."user" = stored."user" AND record_ms <= event_ms
               ORDER BY place DESC LIMIT 1) AS tier
    FROM {_STORED_CLICKS})
GROUP BY ALL"""
