"""Detect hot keys that have too many rows for one task, and mitigate the resulting skew in joins."""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import collection_literal

# Session config key for the minimum number of rows that justifies a separate task.
MIN_SLICE_ROWS_KEY = "spark.footfall.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Four slices per core on a cluster of about 8,000 cores.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 24

# Number of hash buckets in ``prefilter_by_keys``, which also caps the number of values it broadcasts.
FILTER_SLOTS = 2**23


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS)))


def cut_points(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    size: int | None = None,
) -> list[tuple]:
    """Return the boundaries that split hot keys into evenly sized slices, as sorted ``(key hash, *order)`` tuples.

    A slice is a quarter of an average shuffle partition, and a key is hot if it would fill two slices.
    The boundaries come from a sample of at most about ``MAX_SLICES * SAMPLES_PER_SLICE`` rows, regardless
    of the input size. They only affect partitioning, never results.
    Pass ``size``, an upper bound on the number of rows, to avoid counting them.
    """
    spark = rows.sparkSession
    row_count = rows.count() if size is None else size
    slice_rows = max(
        min_slice_rows(spark),
        math.ceil(row_count / min(4 * shuffle_partitions(spark), MAX_SLICES)),
    )
    if row_count < 2 * slice_rows:
        return []
    step = min(SAMPLES_PER_SLICE, slice_rows)
    sample = (
        rows.select(F.xxhash64(*keys), *order)
        .sample(step / slice_rows, seed=0)
        .collect()
    )
    boundaries = []
    for _, key_samples in groupby(sorted(map(tuple, sample)), key=lambda row: row[0]):
        key_samples = list(key_samples)
        if len(key_samples) >= 2 * step:
            boundaries += key_samples[step::step]
    return boundaries


def is_hot_key(keys: Sequence[str], boundaries: Collection[tuple]) -> Column:
    """Return whether a row's key is one of the hot keys found by ``cut_points``. Never null."""
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    hashes = ", ".join(
        f"{key_hash}L" for key_hash in sorted({boundary[0] for boundary in boundaries})
    )
    return F.expr(f"xxhash64({quoted_keys}) IN ({hashes})")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | list[str],
    how: str = "left",
    size: int | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a dimension that has at most one row per join key.

    A dimension under the session's broadcast threshold needs no shuffle of the facts, so skew is harmless.
    Otherwise, hot keys use a broadcast join against just their dimension rows (at most one per slice
    boundary), and the planner chooses the join strategy for the rest. Both sides may then be read twice, and
    the join keys must have the same types in both. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = [keys] if isinstance(keys, str) else keys
    boundaries = (
        [] if _will_be_broadcast(dimension) else cut_points(facts, keys, size=size)
    )
    if not boundaries:
        return facts.join(dimension, keys, how)
    is_hot = is_hot_key(keys, boundaries)
    hot_joined = facts.where(is_hot).join(
        F.broadcast(dimension.where(is_hot)), keys, how
    )
    return facts.where(~is_hot).join(dimension, keys, how).unionByName(hot_joined)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys`` without shuffling ``rows``, allowing false positives.

    This matches a batch against a large history at the cost of a scan. With ``k`` distinct keys, the false
    positive rate is about ``k / FILTER_SLOTS``. Rows with the same key are all kept or all dropped.
    """
    bucket = F.pmod(F.xxhash64(*keys.columns), F.lit(FILTER_SLOTS))
    key_buckets = F.broadcast(keys.select(bucket.alias("_slot")).distinct())
    return (
        rows.withColumn("_slot", bucket)
        .join(key_buckets, "_slot", "left_semi")
        .drop("_slot")
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], size: int | None = None
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides.

    A hot key's rows are salted by row hash, so they must not all be identical. The other side's rows for
    that key are replicated to every salt bucket. ``size`` is an upper bound on each side's row count.
    """
    sides, salt_columns = [left, right], []
    for index, boundaries in enumerate(
        [cut_points(side, keys, size=size) for side in sides]
    ):
        if boundaries:
            salt_column = f"_shard{index}"
            num_buckets = salt_bucket_count(keys, boundaries)
            sides[index] = sides[index].withColumn(
                salt_column, hash_salt(num_buckets, *sides[index].columns)
            )
            sides[1 - index] = sides[1 - index].withColumn(
                salt_column, explode_salts(num_buckets)
            )
            salt_columns.append(salt_column)
    return sides[0].join(sides[1], keys + salt_columns).drop(*salt_columns)


def salt_bucket_count(keys: Sequence[str], boundaries: Collection[tuple]) -> Column:
    """Return the number of salt buckets for a row's key: one per slice if it is hot, otherwise 1."""
    counts = Counter(boundary[0] for boundary in boundaries)
    counts_by_hash = F.map_from_arrays(
        collection_literal(list(counts), "ARRAY<BIGINT>"),
        collection_literal(list(counts.values()), "ARRAY<INT>"),
    )
    return F.when(
        is_hot_key(keys, boundaries), counts_by_hash[F.xxhash64(*keys)] + 1
    ).otherwise(1)


def hash_salt(num_buckets: Column, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), num_buckets).cast("int")


def explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _will_be_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's estimate of these rows lies within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
