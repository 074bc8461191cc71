"""Skew-resistant window functions over ordered groups.

``Window.partitionBy("user")`` sends all of a user's rows to one task, which fails when one user, or
one of three topic partitions, holds a third of the data. This module range-partitions such groups
into evenly sized slices. Each slice evaluates the window independently, then merges in state carried
over from the other slices, such as the preceding row or the running sum. The results are identical to
those of a regular window, and without hot keys the plan is a regular window too.
"""

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from footfall.functions.times import floor_to
from footfall.operators.skew import cut_points, is_hot_key, shuffle_partitions
from footfall.session import collection_literal
from footfall.sources.scratch import materialize


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    ``within`` evaluates it over one slice, and ``summary`` aggregates a slice to a single value,
    given the sort key. ``across`` derives each slice's carry-over state from the group's
    summaries, and ``merge`` combines that state with the slice's local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    counts_copies: bool = False


def lag_scan(*columns: str) -> WindowScan:
    """Build a scan that returns the previous row's ``columns`` as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return WindowScan(
        F.lag(row).over,
        lambda sort_key: F.max_by(row, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def following(*columns: str) -> WindowScan:
    """Build a scan that returns the next row's ``columns`` as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return WindowScan(
        F.lead(row).over,
        lambda sort_key: F.min_by(row, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum through the current row. ``value`` must not be null."""
    scan = _cumulative_scan(
        F.sum,
        value,
        lambda _: F.sum(value),
        lambda local_sum, prior_sum: local_sum + F.coalesce(prior_sum, F.lit(0)),
    )
    return dataclasses.replace(scan, counts_copies=True)


def row_number() -> WindowScan:
    """Build a scan for the 1-based row number within each group, as a long."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> WindowScan:
    """Build a scan for the cumulative maximum through the current row."""
    return _cumulative_scan(F.max, value, lambda _: F.max(value), F.greatest)


def latest(value: Column) -> WindowScan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""

    def last_in_slice(sort_key: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), sort_key))

    return _cumulative_scan(
        lambda column: F.last(column, ignorenulls=True),
        value,
        last_in_slice,
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with hot groups split into slices at ``points``.

    Until the first scan, ``unsorted`` holds the same rows before any shuffle, including duplicates.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    points: Sequence[tuple]
    unsorted: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
        size: int | None = None,
    ) -> "OrderedGroups":
        """Detect and split hot groups. This reads ``rows`` eagerly, so materialize expensive inputs first.

        The ``order`` columns must be non-null numbers or strings that uniquely identify a row in its group.
        With ``distinct``, rows that tie on them are duplicates and are dropped using the window's own sort.
        """
        points = cut_points(rows, keys, order, size)
        # Repeated cut points mean that duplicates of one row would fill a slice, so deduplicate before slicing.
        if distinct and len(set(points)) < len(points):
            rows, distinct = rows.distinct(), False
        rows = _with_slice_id(rows, keys, order, points) if points else rows
        groups = cls(
            _repartition_by_slice(rows, keys) if points else rows,
            keys,
            order,
            points,
            rows,
        )
        if not distinct:
            return groups
        is_duplicate = reduce(
            and_,
            [
                F.lag(name).over(groups._window).eqNullSafe(F.col(name))
                for name in order
            ],
        )
        deduplicated = (
            groups.frame.withColumn("_copy", is_duplicate)
            .where("NOT _copy")
            .drop("_copy")
        )
        return dataclasses.replace(groups, frame=deduplicated)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_slice", "_lane")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a function that adds columns or filters rows between scans."""
        return dataclasses.replace(self, frame=func(self.frame), unsorted=None)

    def where(self, condition: Column) -> "OrderedGroups":
        return self.transform(lambda frame: frame.where(condition))

    def stored(self) -> "OrderedGroups":
        """Materialize the rows if sliced, since another scan would read them twice and recompute earlier scans."""
        if not self.points:
            return self
        rows = materialize(self.frame)
        return dataclasses.replace(
            self, frame=_repartition_by_slice(rows, self.keys), unsorted=rows
        )

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add a column for each scan. Successive scans share one shuffle and one sort."""
        window = self._window
        frame = self.frame.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if self.points:
            sort_key = F.struct(*self.order)
            slices = self._hot_rows(
                any(scan.counts_copies for scan in scans.values())
            ).groupBy(*self._units)
            summaries = slices.agg(
                *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
            )
            cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
            carry_over = summaries.withColumns(
                {
                    name: scan.across(F.col(name), cross_slice_window)
                    for name, scan in scans.items()
                }
            )
            merged = {
                name: scan.merge(F.col(name), F.col(f"_other.{name}"))
                for name, scan in scans.items()
            }
            frame = (
                self._taking_in(frame, carry_over).withColumns(merged).drop("_other")
            )
        return self.transform(lambda _: frame)

    def runs(self, gap: int) -> DataFrame:
        """Sessionize the rows, starting a new run when time (the first order column) advances by more than ``gap``.

        Adds ``start_ms``, the run's start time, and ``pause_ms``, the time since the previous row in the run.
        """
        time = F.col(self.order[0])
        prev_time = F.col("_before")
        frame = self.frame.withColumn("_before", F.lag(time).over(self._window))
        start = _run_start(time, gap)
        if self.points:
            frame = self._taking_in(frame, self._open_runs(gap))
            frame = frame.withColumn("_before", F.coalesce(prev_time, "_other._before"))
            start = F.coalesce(start, "_other.start")
        cumulative_window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        run_columns = {
            "start_ms": F.max(start).over(cumulative_window),
            "pause_ms": F.when(time - prev_time <= gap, time - prev_time),
        }
        return frame.withColumns(run_columns).drop(
            "_before", "_other", "_slice", "_lane"
        )

    @property
    def _units(self) -> list[str]:
        return [*self.keys, "_slice"] if self.points else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            ["_lane", *self._units] if self.points else self._units
        ).orderBy(*self.order)

    def _hot_rows(self, deduplicated: bool = False) -> DataFrame:
        rows = self.frame if deduplicated or self.unsorted is None else self.unsorted
        return rows.where(is_hot_key(self.keys, self.points))

    def _taking_in(self, frame: DataFrame, carry_over: DataFrame) -> DataFrame:
        """Join each slice's carry-over state to its rows as ``_other``. The cut point count bounds the broadcast size."""
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_other.{name}")) for name in self._units
        ]
        return frame.join(
            F.broadcast(carry_over.select(F.struct("*").alias("_other"))),
            join_conditions,
            "left",
        )

    def _open_runs(self, gap: int) -> DataFrame:
        """Return, for each slice, the time of the preceding row and the start time of that row's run.

        A time bucket of width ``gap`` cannot span two runs, so only each bucket's first and last times are needed.
        """
        time = self.order[0]
        buckets = self._hot_rows().groupBy(*self._units, floor_to(time, gap))
        buckets = buckets.agg(F.min(time).alias("first"), F.max(time).alias("last"))
        buckets = buckets.withColumn(
            "_before",
            F.lag("last").over(Window.partitionBy(*self._units).orderBy("first")),
        )
        inner_start = F.when(
            F.col("_before").isNotNull(), _run_start(F.col("first"), gap)
        )
        slices = buckets.groupBy(*self._units).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(inner_start).alias("start"),
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        last_start = F.max(F.coalesce("start", _run_start(F.col("first"), gap)))
        preceding_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return slices.withColumn(
            "_before", F.lag("last").over(cross_slice_window)
        ).withColumn("start", last_start.over(preceding_window))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark plans this filter as a group limit below the shuffle, so no task shuffles more than
    ``limit`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(F.col("position") <= limit)


def _cumulative_scan(
    aggregate: Callable, value: Column, summary: Callable, merge: Callable
) -> WindowScan:
    return WindowScan(
        lambda window: aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary,
        lambda summaries, window: aggregate(summaries).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        merge,
    )


def _run_start(time: Column, gap: int) -> Column:
    """Return ``time`` if it starts a new run, based on the previous time in ``_before``; otherwise null."""
    return F.when(F.coalesce(time - F.col("_before") > gap, F.lit(True)), time)


def _with_slice_id(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], points: Sequence[tuple]
) -> DataFrame:
    """Add ``_slice``: the number of cut points at or before the row for hot keys, otherwise null.

    Uses a binary search, unrolled so that it compiles with the surrounding scan. Each step embeds only
    the points it can probe, so each point appears in the plan once. Filter with ``is_hot_key``, never
    on ``_slice``: predicate pushdown would inline the search, doubling the expression size at each step.
    """
    sort_key = F.struct(F.xxhash64(*keys).alias("_key"), *order)
    rows = rows.withColumns(
        {"_place": sort_key, "_slice": F.when(is_hot_key(keys, points), 0)}
    )
    point_type = rows.schema["_place"].dataType
    slice_id = F.col("_slice")
    for level in reversed(range(len(points).bit_length())):
        probes = [
            dict(zip(point_type.names, point))
            for point in points[2**level - 1 :: 2 ** (level + 1)]
        ]
        in_upper_half = F.get(
            collection_literal(probes, ArrayType(point_type)), slice_id
        ) <= F.col("_place")
        rows = rows.withColumn(
            "_slice", 2 * slice_id + F.when(in_upper_half, 1).otherwise(0)
        )
    return rows.drop("_place")


def _repartition_by_slice(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by a new ``_lane`` column, assigning slices round-robin because hashing would spread them unevenly."""
    with_partition_id = rows.withColumn("_lane", F.coalesce("_slice", F.hash(*keys)))
    return with_partition_id.repartitionById(
        shuffle_partitions(rows.sparkSession), "_lane"
    )
