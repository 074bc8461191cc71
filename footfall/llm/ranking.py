"""Assign globally ordered row numbers without shuffling all rows into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import collection_literal
from footfall.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


def with_ascending_ids(
    df: DataFrame, id_col: str, *order_by: Column | str
) -> DataFrame:
    """Add positive ids that increase in sort order and may have gaps. The result is materialized to keep them stable."""
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id() + 1)
    )


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive, zero-based ``rank``. Only per-partition row counts are collected to the driver."""
    indexed = with_ascending_ids(df, "rank", *order_by)
    partition_id = F.shiftright(F.col("rank") - 1, _ROW_BITS)
    row_index = (F.col("rank") - 1) % 2**_ROW_BITS
    counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0)
    )
    return indexed.withColumn(
        "rank",
        F.get(collection_literal(offsets, "ARRAY<BIGINT>"), partition_id.cast("int"))
        + row_index,
    )
