"""Test the operators that replace standard windows and joins on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.ordered import (
    OrderedGroups,
    following,
    latest,
    lag_scan,
    row_number,
    running_max,
    running_sum,
)
from footfall.operators.skew import (
    cut_points,
    join_dimension,
    salted_join,
    shuffle_partitions,
)
from footfall.session import configured
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + ["a", "b", ""]
    values = [None] * 150 + list(range(-3, 4))
    data = [
        (rng.choice(keys), rng.randrange(-2, 3), f"é{n}", rng.choice(values))
        for n in range(3_000)
    ]
    return spark.createDataFrame(
        data, "key STRING, time BIGINT, id STRING, value INT"
    ).cache()


def test_sliced_scans_match_window_functions(rows, tiny_slices):
    value = F.col("value")
    amount = F.coalesce("value", F.lit(1))
    groups = OrderedGroups.of(rows, ["key"], ["time", "id"])
    assert len(groups.points) > 5
    scanned = groups.scan(
        before=lag_scan("id", "value"),
        after=following("id"),
        number=row_number(),
        total=running_sum(amount),
        peak=running_max(value),
        last=latest(value),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    window_functions = [
        F.lag(F.struct("id", "value")),
        F.lead(F.struct("id")),
        F.row_number(),
    ]
    window_functions += [F.sum(amount), F.max(value), F.last(value, ignorenulls=True)]
    assert_same_rows(
        scanned.rows,
        rows.select("*", *[function.over(window) for function in window_functions]),
    )


def test_lag_scan_skips_slices_emptied_by_filter(rows, tiny_slices):
    selective_filter = F.col("value") > 1
    scanned_df = (
        OrderedGroups.of(rows, ["key"], ["time", "id"])
        .where(selective_filter)
        .scan(before=lag_scan("id"))
        .rows
    )
    expected_lag = F.lag(F.struct("id")).over(
        Window.partitionBy("key").orderBy("time", "id")
    )
    assert_same_rows(
        scanned_df, rows.where(selective_filter).withColumn("before", expected_lag)
    )


@pytest.mark.parametrize("gap", [1, 40, 10_000])
def test_runs_continue_across_slices(spark, rows, request, gap):
    input_df = rows.withColumn("time", F.xxhash64("id") % 5_000)
    expected = collect_rows(
        OrderedGroups.of(input_df, ["key"], ["time", "id"]).runs(gap)
    )
    request.getfixturevalue("tiny_slices")
    assert_same_rows(
        OrderedGroups.of(
            input_df.union(input_df), ["key"], ["time", "id"], distinct=True
        ).runs(gap),
        expected,
    )


def test_slices_are_balanced_despite_timestamp_ties(rows, tiny_slices):
    slice_sizes = (
        OrderedGroups.of(rows, ["key"], ["time", "id"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert max(size for *_, size in collect_rows(slice_sizes)) < rows.count() / 8


def test_hot_key_slices_are_distributed_evenly_across_partitions(
    spark, rows, tiny_slices
):
    hot_df = OrderedGroups.of(rows.where("key = 'hot'"), ["key"], ["time", "id"]).frame
    slice_counts = [
        count
        for _, count in collect_rows(
            hot_df.groupBy(F.spark_partition_id()).agg(F.count_distinct("_slice"))
        )
    ]
    assert (
        len(slice_counts) == shuffle_partitions(spark)
        and max(slice_counts) - min(slice_counts) <= 1
    )


def test_heavily_repeated_rows_are_deduplicated_before_shuffle(rows, tiny_slices):
    duplicates = (
        rows.where("id = 'é7'")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1_500))))
        .drop("copy")
    )
    groups = OrderedGroups.of(
        rows.union(duplicates), ["key"], ["time", "id"], distinct=True
    )
    assert (
        "HashAggregate" in groups.rows._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(groups.rows, rows)


def test_small_data_is_not_sliced(rows):
    assert cut_points(rows, ["key"], ["time", "id"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_matches_standard_join(spark, rows, tiny_slices, how):
    dimension = spark.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "key STRING, label INT"
    )
    assert_same_rows(
        join_dimension(rows, dimension, "key", how), rows.join(dimension, "key", how)
    )


def test_join_dimension_isolates_hot_keys_only_above_broadcast_threshold(
    spark, rows, tiny_slices
):
    def get_plan(threshold: str) -> str:
        dimension = spark.range(1_000).selectExpr("string(id) AS key")
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            return (
                join_dimension(rows, dimension, "key", "left_anti")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    assert "Union" not in get_plan(
        "1m"
    ) and "Exchange hashpartitioning" not in get_plan("1m")
    assert "Union" in get_plan("1k")


def test_salted_join_matches_standard_join_when_both_sides_are_skewed(
    rows, tiny_slices
):
    left = rows.where("time = 0").select("key", "id")
    right = rows.where("value IS NOT NULL").select("key", F.col("id").alias("other"))
    assert cut_points(left, ["key"]) and cut_points(right, ["key"])
    assert_same_rows(salted_join(left, right, ["key"]), left.join(right, "key"))
