"""Streaming jobs with per-event watermarks, whose results do not depend on batch boundaries.

Spark's built-in watermark only advances between micro-batches. Here it is a running maximum in offset
order, computed in parallel slices within each offset range and passed as state to the next range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.actions import is_click
from footfall.functions.times import MINUTE, SECOND, floor_to
from footfall.operators.clocks import is_plausible_event_time
from footfall.operators.ordered import OrderedGroups, running_max
from footfall.operators.records import decode
from footfall.session import create_literal_df
from footfall.sources.positions import lookup_by_partition, collect_per_partition
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.in_order import for_each_offset_range
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger

WATERMARK_DELAY = 5 * SECOND

_WINDOW_SCHEMA = "window_ms BIGINT, events BIGINT, clicks BIGINT"


def start_late_routing(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    side_table: Table,
    delay: int = WATERMARK_DELAY,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Append on-time events to ``table``, and late events or those with implausible timestamps to ``side_table``.

    Each partition has its own watermark, which implausible timestamps never advance. ``route`` holds the
    event's classification, and ``behind_ms`` how far a late event lags the watermark.
    """
    events = decode(topic.stream(), subject, on_damage="skip")
    for destination in (table, side_table):
        destination.declare(
            f"{events.schema.toNullable().toDDL()}, route STRING, behind_ms BIGINT"
        )

    def route_batch(batch: Batch, prev_max_timestamps: list | None) -> list:
        max_timestamps = dict(prev_max_timestamps or [])
        max_timestamp = F.max(
            F.when(
                is_plausible_event_time(),
                F.greatest("timestamp", lookup_by_partition(max_timestamps)),
            )
        ).alias("peak")
        partition_stats = collect_per_partition(
            batch.rows.groupBy("partition").agg(
                F.struct(max_timestamp, F.count("*").alias("events"))
            )
        )
        routed = batch.cache(
            _route_by_watermark(
                batch.rows,
                max_timestamps,
                delay,
                sum(stats.events for stats in partition_stats.values()),
            )
        )
        batch.sink(table, routed.where(F.col("route") == "on_time"))
        batch.sink(
            side_table, routed.where(F.col("route") != "on_time").hint("rebalance")
        )
        max_timestamps |= {
            partition: stats.peak
            for partition, stats in partition_stats.items()
            if stats.peak is not None
        }
        return list(max_timestamps.items())

    return for_each_offset_range(
        topic,
        subject,
        route_batch,
        claim_checkpoint(checkpoint, table, side_table),
        trigger,
    )


def start_closed_windows(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    width: int = MINUTE,
    delay: int = WATERMARK_DELAY,
    hold_back: bool = False,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Append each tumbling window's event and click counts once, when the global watermark reaches its end.

    Events that arrive for a closed window are dropped. Only windows within ``delay`` of the maximum
    timestamp are open, so the state is a couple of rows at any volume. A record is deferred until every
    partition has passed its offset; bounded runs only defer records if ``hold_back`` is set.
    """

    def emit_closed_windows(
        batch: Batch, open_windows: list[dict] | None
    ) -> list[dict]:
        events = batch.rows.where(is_plausible_event_time()).select(
            F.lit(topic.name).alias("topic"),
            "offset",
            "partition",
            "timestamp",
            is_click().alias("click"),
        )
        windows = batch.cache(
            _update_window_counts(events, open_windows or [], width, delay)
        )
        latest_windows = windows.orderBy(F.desc("window_ms")).take(delay // width + 2)
        watermark = latest_windows[0]["last_ms"] - delay if latest_windows else 0
        closed_windows = windows.where(F.col("window_ms") + width <= watermark)
        batch.sink(table, closed_windows.drop("last_ms").hint("rebalance"))
        return [
            window.asDict()
            for window in latest_windows
            if window["window_ms"] + width > watermark
        ]

    checkpoint_dir = claim_checkpoint(checkpoint, table.declare(_WINDOW_SCHEMA))
    fields = ["action", "timestamp"]
    return for_each_offset_range(
        topic,
        subject,
        emit_closed_windows,
        checkpoint_dir,
        trigger,
        fields=fields,
        across_partitions=True,
        hold_back=hold_back,
    )


def _route_by_watermark(
    events: DataFrame, prev_max_timestamps: dict[int, int], delay: int, event_count: int
) -> DataFrame:
    """Add ``route`` and ``behind_ms`` columns, given each partition's maximum timestamp prior to these events."""
    event_time = F.when(is_plausible_event_time(), F.col("timestamp"))
    scanned = (
        OrderedGroups.of(events, ["partition"], ["offset"], size=event_count)
        .scan(peak=running_max(event_time))
        .rows
    )
    lateness = (
        F.greatest("peak", lookup_by_partition(prev_max_timestamps))
        - delay
        - event_time
    )
    route = (
        F.when(event_time.isNull(), "bad_time")
        .when(lateness > 0, "late")
        .otherwise("on_time")
    )
    return scanned.withColumns(
        {"route": route, "behind_ms": F.when(lateness > 0, lateness)}
    ).drop("peak")


def _update_window_counts(
    events: DataFrame, open_windows: list[dict], width: int, delay: int
) -> DataFrame:
    """Merge the counts in ``open_windows`` with the events that arrive before their window closes.

    The maximum timestamp seen so far is always the ``last_ms`` of an open window.
    """
    scanned = OrderedGroups.of(events, ["topic"], ["offset", "partition"]).scan(
        peak=running_max(F.col("timestamp"))
    )
    prev_max_timestamp = max((window["last_ms"] for window in open_windows), default=0)
    window_start = floor_to("timestamp", width)
    watermark = F.greatest("peak", F.lit(prev_max_timestamp)) - delay
    on_time_df = scanned.rows.where(window_start + width > watermark).select(
        window_start.alias("window_ms"),
        F.lit(1).alias("events"),
        F.col("click").cast("int").alias("clicks"),
        F.col("timestamp").alias("last_ms"),
    )
    state_df = create_literal_df(
        events.sparkSession, open_windows, f"{_WINDOW_SCHEMA}, last_ms BIGINT"
    )
    aggregates = [
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
        F.max("last_ms").alias("last_ms"),
    ]
    return on_time_df.unionByName(state_df).groupBy("window_ms").agg(*aggregates)
