"""Test sketch-based estimates and sampling against exact results."""

import math

import pytest

from footfall.analytics import audience, estimates
from footfall.analytics.traffic import heavy_hitters
from footfall.plans import live, traffic
from footfall.plans.sql_parts import TIMELINE, WITH_EVENTS, epoch_ms_to_date
from footfall.sources.dataset import Dataset
from footfall.streaming.aggregates import start_daily_audiences
from footfall.streaming.monitoring import catch_up
from tests.compare import assert_same_rows, duck, collect_rows


@pytest.fixture(params=["site", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], exact: list[tuple], keys: int) -> None:
    assert sorted(row[:keys] for row in estimated) == sorted(
        row[:keys] for row in exact
    )
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact)):
        assert estimated_row[keys:] == pytest.approx(exact_row[keys:], rel=0.03, abs=1)


def test_users_by_page(spark, folder):
    exact_sql = """SELECT page, count(*), count(DISTINCT "user") FROM site_events
               WHERE "user" IS NOT NULL AND page IS NOT NULL GROUP BY page"""
    estimated = collect_rows(traffic.approx_users_by_page(spark, folder))
    assert_close_counts(estimated, duck(folder).sql(exact_sql).fetchall(), keys=2)


def test_estimate_is_independent_of_duplicates_and_partitioning(spark):
    events_df = spark.range(120_000, numPartitions=1).selectExpr(
        "string(id) AS user", "string(length(id)) AS page"
    )
    baseline_df = estimates.users_by_page(events_df)
    assert all(
        estimate == pytest.approx(exact, rel=0.03)
        for _, exact, estimate in collect_rows(baseline_df)
    )
    assert_same_rows(
        estimates.users_by_page(events_df.union(events_df).repartition(7)).drop(
            "events"
        ),
        baseline_df.drop("events"),
    )


def test_weekly_reach(spark, folder):
    exact_sql = f"""
        WITH days AS (SELECT DISTINCT company, "user", {epoch_ms_to_date('"timestamp"')} AS day FROM {TIMELINE})
        SELECT company, today, count(*) FILTER (day = today), count(DISTINCT "user")
        FROM (SELECT DISTINCT company, day AS today FROM days) JOIN days USING (company)
        WHERE today - day BETWEEN 0 AND 6 GROUP BY ALL"""
    assert_close_counts(
        collect_rows(traffic.approx_weekly_reach(spark, folder)),
        duck(folder).sql(exact_sql).fetchall(),
        keys=2,
    )


def test_streaming_reach_is_close_to_exact(spark, folder):
    exact_sql = f"""{WITH_EVENTS},
        days AS (SELECT DISTINCT company, "user", {epoch_ms_to_date("event_ms")} AS day FROM sound)
        SELECT company, today, count(*) FILTER (day = today), count(DISTINCT "user")
        FROM (SELECT DISTINCT company, day AS today FROM days) JOIN days USING (company)
        WHERE today - day BETWEEN 0 AND 6 GROUP BY ALL"""
    assert_close_counts(
        collect_rows(live.stream_weekly_reach(spark, folder)),
        duck(folder).sql(exact_sql).fetchall(),
        keys=2,
    )


def test_streaming_reach_is_independent_of_batching_and_restarts(spark, work, site):
    dataset = Dataset(spark, site)
    topic = work.topic("events")
    sketch_table = work.table("sketches")
    for batch_index in range(3):
        topic.store(
            dataset.event_topic()
            .read()
            .where(f"pmod(hash(`offset`), 3) = {batch_index}")
        )
        catch_up(
            start_daily_audiences,
            topic,
            dataset.event_subject(),
            sketch_table,
            work.checkpoint,
        )
    assert_same_rows(
        estimates.weekly_reach(sketch_table.read()),
        live.stream_weekly_reach(spark, site),
    )


def test_delivery_delay(spark, folder):
    exact_sql = f"""{WITH_EVENTS} SELECT company, list_sort(list(record_ms - event_ms)) FROM sound
                WHERE event_ms IS NOT NULL GROUP BY company"""
    delays_by_company = dict(duck(folder).sql(exact_sql).fetchall())
    report = collect_rows(traffic.approx_delivery_delay(spark, folder))
    assert sorted(company for company, *_ in report) == sorted(delays_by_company)
    for company, event_count, slow_count, *percentiles in report:
        delays = delays_by_company[company]
        assert (event_count, slow_count) == (
            len(delays),
            sum(delay > 5_000 for delay in delays),
        )
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [rank for rank, delay in enumerate(delays, 1) if delay == estimate]
            assert (
                min(abs(rank - quantile * event_count) for rank in ranks)
                <= 0.002 * event_count + 1
            )


def test_sample_keeps_all_events_for_about_ten_percent_of_users(spark, folder):
    exact_sql = (
        'SELECT "user", count(*) FROM site_events WHERE "user" IS NOT NULL GROUP BY ALL'
    )
    exact_counts = duck(folder).sql(exact_sql).fetchall()
    sampled_counts = collect_rows(traffic.sample_users(spark, folder))
    assert set(sampled_counts) <= set(exact_counts)
    assert (
        abs(len(sampled_counts) - len(exact_counts) / 10)
        <= 1.5 * math.sqrt(len(exact_counts)) + 1
    )


def test_user_sampling_is_independent_of_other_rows(spark, site):
    events_df = Dataset(spark, site).site_events()
    is_click = "action = 'click'"
    sampled_clicks_df = audience.sample_users(events_df.where(is_click).repartition(3))
    assert_same_rows(
        sampled_clicks_df, audience.sample_users(events_df).where(is_click)
    )


def test_heavy_hitter_exactly_at_threshold_is_found_in_long_tail(spark):
    user_expr = "CASE WHEN id % 200 = 0 THEN 'at' WHEN id % 200 = 1 AND id > 1 THEN 'below' ELSE string(id) END"
    users_df = spark.range(400_000, numPartitions=7).selectExpr(
        f"if(id < 100000, {user_expr}, NULL) AS user"
    )
    assert_same_rows(heavy_hitters(users_df, ["user"]), [("user", "at", 500)])
