"""Match the stream of page views with the clicks that follow them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.actions import is_action, is_click
from footfall.functions.times import DAY, MINUTE, floor_to, in_calendar
from footfall.operators.records import decode
from footfall.operators.skew import prefilter_by_keys, salted_join
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch
from footfall.streaming.spans import build_time_range_filter

_MATCH_SCHEMA = (
    "`partition` INT, `offset` BIGINT, view_id STRING, click_id STRING, wait_ms BIGINT"
)
_MATCHED_AND_UNMATCHED_SQL = """
SELECT view_id, click_id, wait_ms FROM {matches}
UNION ALL
SELECT event_id, NULL, NULL FROM {events} LEFT ANTI JOIN {matches} USING (`partition`, `offset`)
WHERE action = 'view'"""


def start_view_click_matching(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    within: int = MINUTE,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Join each page view to the clicks by the same user on the same page in the next ``within`` milliseconds.

    Spark's stream-stream outer join evicts a page view once the watermark passes it. Here either side may be
    arbitrarily late: views and clicks are stored in ``<name>_events``, and each batch appends its new
    matches to ``<name>_matches``. ``<name>`` exposes these matches along with the unmatched page views.
    A batch scans only the affected days and shuffles only the events for its own users, pages and time buckets.
    """
    fields = ["event_id", "user", "action", "timestamp", "page"]
    decoded = decode(topic.stream(), subject, fields=fields, on_damage="skip")
    is_relevant = (
        (is_action("view") | is_click())
        & F.col("page").isNotNull()
        & in_calendar("timestamp")
    )
    events = decoded.where(is_relevant).drop("record_ms")
    events_schema = (
        f"{events.schema.toNullable().toDDL()}, batch_id BIGINT, day_ms BIGINT"
    )
    events_table, matches_table = table.declare_view(
        _MATCHED_AND_UNMATCHED_SQL, events=events_schema, matches=_MATCH_SCHEMA
    )

    def match_batch(batch: Batch) -> None:
        new_events = batch.rows
        row_count = batch.cache(batch.rows).count()
        pairs = _join_views_to_clicks(new_events, new_events, within, row_count)
        if batch.id:
            in_time_range = build_time_range_filter(
                new_events.select("timestamp"),
                within,
                "timestamp",
                "timestamp",
                "day_ms",
            )
            bucket = floor_to("timestamp", within)
            nearby_buckets = F.explode(
                F.array(bucket - within, bucket, bucket + within)
            ).alias("period")
            history = (
                events_table.read()
                .where(in_time_range & (F.col("batch_id") < batch.id))
                .withColumn("period", bucket)
            )
            prior_events = batch.cache(
                prefilter_by_keys(
                    history, new_events.select("user", "page", nearby_buckets)
                )
            )
            row_count = max(row_count, prior_events.count())
            pairs = pairs.union(
                _join_views_to_clicks(new_events, prior_events, within, row_count)
            ).union(_join_views_to_clicks(prior_events, new_events, within, row_count))
        batch.sink(matches_table, pairs)
        dated_events = new_events.withColumns(
            {
                "batch_id": F.lit(batch.id).cast("bigint"),
                "day_ms": floor_to("timestamp", DAY),
            }
        )
        batch.sink(
            events_table,
            dated_events.hint("rebalance", "day_ms").sortWithinPartitions(
                "day_ms", "timestamp"
            ),
            "day_ms",
        )

    return for_each_batch(
        events,
        match_batch,
        claim_checkpoint(checkpoint, events_table, matches_table),
        trigger,
    )


def _join_views_to_clicks(
    view_source: DataFrame, click_source: DataFrame, within: int, row_count: int
) -> DataFrame:
    """Join on user, page and time bucket, so a view is compared only with clicks in its own bucket and the next."""
    bucket = floor_to("timestamp", within)
    views = view_source.where(is_action("view")).withColumn("period", bucket)
    clicks = click_source.where(is_click()).select(
        "user",
        "page",
        F.explode(F.array(bucket, bucket - within)).alias("period"),
        F.col("event_id").alias("click_id"),
        F.col("timestamp").alias("click_ms"),
        F.struct("partition", "offset").alias("click_record"),
    )
    wait_ms = F.col("click_ms") - F.col("timestamp")
    pairs = salted_join(views, clicks, ["user", "page", "period"], 2 * row_count).where(
        wait_ms.between(0, within)
    )
    return pairs.select(
        "partition",
        "offset",
        F.col("event_id").alias("view_id"),
        "click_id",
        wait_ms.alias("wait_ms"),
    )
