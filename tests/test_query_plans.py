"""Test the properties of Spark's physical plans that determine how a job scales."""

import re

import pytest
from pyspark.sql import DataFrame

from footfall.analytics.traffic import action_cube
from footfall.operators.clicks import extract_clicks
from footfall.operators.records import encode
from footfall.plans import behaviour, tables, topics, traffic
from footfall.sources.dataset import Dataset


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("on_damage", ["fail", "skip", "null"])
def test_ingestion_decodes_once_and_never_shuffles(spark, site, on_damage):
    dataset = Dataset(spark, site)
    plan = get_executed_plan(
        extract_clicks(
            dataset.event_topic().read(), dataset.event_subject(), on_damage=on_damage
        )
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "key:binary" not in plan


def test_encoding_stays_in_the_jvm(spark, site):
    dataset = Dataset(spark, site)
    plan = get_executed_plan(
        encode(dataset.site_events(), dataset.event_subject().version(), "event_id", 3)
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_count_uses_predicate_pushdown_and_column_pruning(spark, site):
    plan = get_executed_plan(tables.views_by_page(spark, site))
    assert (
        "EqualTo(action,click)" in plan
        and "ReadSchema: struct<action:string,page:string>" in plan
    )
    assert "partial_count" in plan


def test_replay_pushes_down_start_offsets(spark, site):
    plan = get_executed_plan(topics.replay_from_time(spark, site))
    assert "GreaterThanOrEqual(offset" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "report",
    [
        behaviour.user_sessions,
        behaviour.rapid_click_bursts,
        behaviour.purchase_attribution,
        traffic.high_rate_users,
    ],
    ids=lambda report: report.__name__,
)
def test_deduplication_sort_and_aggregation_share_one_shuffle(spark, site, report):
    assert (
        get_executed_plan(report(spark, site)).count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize(
    "report", [traffic.top_pages_per_company, traffic.trending_pages]
)
def test_ranking_applies_window_group_limit_before_shuffle(spark, site, report):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(report(spark, site))
    )


def test_cube_does_not_shuffle_by_user_after_expand(spark, site):
    plan = get_executed_plan(action_cube(Dataset(spark, site).site_events()))
    [shuffle] = re.findall(r"Exchange .*", plan.partition("Expand")[0])
    assert "user" not in shuffle
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        3,
        2,
    )
    assert all("company" in shuffle for shuffle in re.findall(r"Exchange .*", plan))
