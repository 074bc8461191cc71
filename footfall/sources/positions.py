"""Consumer offsets: the next offset to read in each partition of a topic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PartitionOffsets = Mapping[int, int]

OFFSETS_SCHEMA = (
    "consumer_group STRING, topic STRING, `partition` INT, next_offset BIGINT"
)
MAX_PARTITIONS = 100_000

# Up to this many partitions, use explicit comparisons so predicate pushdown can skip Parquet row groups.
_MAX_PUSHDOWN_PARTITIONS = 64


def collect_per_partition(df: DataFrame) -> dict[int, int]:
    """Collect (partition, value) rows into a dict keyed by partition."""
    rows = df.orderBy("partition").take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"a topic can have at most {MAX_PARTITIONS} partitions")
    return dict(rows)


def end_positions(records: DataFrame) -> dict[int, int]:
    """Return each partition's end offset: its highest offset plus one."""
    return collect_per_partition(records.groupBy("partition").agg(F.max("offset") + 1))


def get_group_offsets(offsets_df: DataFrame, group: str, topic: str) -> dict[int, int]:
    """Return a group's committed offsets from a table of consumer_group, topic, partition and next_offset."""
    committed_df = offsets_df.where(
        (F.col("consumer_group") == group) & (F.col("topic") == topic)
    )
    return collect_per_partition(committed_df.select("partition", "next_offset"))


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up the value for each record's partition, returning null if there is none."""
    map_entries = ", ".join(
        f"{int(partition)}, {int(value)}L" for partition, value in values.items()
    )
    return F.expr(
        f"try_element_at(CAST(map({map_entries}) AS MAP<INT, BIGINT>), `partition`)"
    )


def is_unread(offsets: PartitionOffsets) -> Column:
    """Build a predicate for records at or after their partition's offset. Unlisted partitions match in full."""
    if not offsets:
        return F.lit(True)
    if len(offsets) > _MAX_PUSHDOWN_PARTITIONS:
        return F.coalesce(F.col("offset") >= lookup_by_partition(offsets), F.lit(True))
    predicates = [
        f"(`partition` != {int(p)} OR `offset` >= {int(offset)})"
        for p, offset in offsets.items()
    ]
    return F.expr(" AND ".join(predicates))
