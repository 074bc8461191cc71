"""Streaming count, audience, ranking and session tables that accept arbitrarily late events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.analytics.estimates import daily_user_sketches
from footfall.functions.actions import SESSION_GAP, is_click
from footfall.functions.times import HOUR, MINUTE, floor_to, in_calendar
from footfall.operators.ordered import top_n_per_group
from footfall.operators.records import decode
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch
from footfall.streaming.spans import extend_spans
from footfall.streaming.upserts import UpsertTable


def start_window_counts(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    width: int = 5 * MINUTE,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain event and click counts per company and event-time window. A late event updates its window."""
    events = _read_events_with_valid_time(topic, subject, "company")
    counts = events.groupBy(
        floor_to("timestamp", width).alias("window_ms"), "company"
    ).agg(F.count("*").alias("events"), F.count_if(is_click()).alias("clicks"))
    return _upsert_stream(counts, table, ["window_ms", "company"], checkpoint, trigger)


def start_user_totals(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain each user's event and click counts, first and last timestamps, and most recent action."""
    events = decode(
        topic.stream(),
        subject,
        fields=["user", "action", "timestamp"],
        on_damage="skip",
    )
    totals = events.groupBy("user").agg(
        F.count("*").alias("events"),
        F.count_if(is_click()).alias("clicks"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
        F.max_by("action", F.struct("timestamp", "partition", "offset")).alias(
            "last_action"
        ),
    )
    return _upsert_stream(totals, table, ["user"], checkpoint, trigger)


def start_daily_audiences(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain a distinct-user sketch per company and event-time day, for use by ``weekly_reach``.

    State is at most 16 KB per company and day, regardless of the number of users.
    """
    sketches = daily_user_sketches(
        _read_events_with_valid_time(topic, subject, "user", "company")
    )
    return _upsert_stream(sketches, table, ["company", "day"], checkpoint, trigger)


def start_top_pages(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    limit: int = 5,
    width: int = HOUR,
    slide: int = 15 * MINUTE,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain the most clicked pages in each sliding event-time window.

    Counts only increase, so a window's new top pages must come from its previous top pages and the
    pages updated in this batch. Only those are re-ranked.
    """
    if width % slide:
        raise ValueError("the width of a window must be a multiple of its slide")
    clicks = _read_events_with_valid_time(topic, subject, "page").where(
        is_click() & F.col("page").isNotNull()
    )
    last_start = floor_to("timestamp", slide)
    windows = F.explode(
        F.sequence(last_start - (width - slide), last_start, F.lit(slide))
    )
    counts = (
        clicks.withColumn("window_ms", windows)
        .groupBy("window_ms", "page")
        .agg(F.count("*").alias("clicks"))
    )
    schema = "window_ms BIGINT, position INT, page STRING, clicks BIGINT"
    ranking = UpsertTable(table, schema, ["window_ms", "position"])

    def get_top_pages(page_counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            page_counts, ["window_ms"], [F.desc("clicks"), "page"], limit
        )

    def update_ranking(batch: Batch) -> None:
        top_pages = get_top_pages(batch.rows)
        if batch.id:
            previous_top = ranking.current(
                among=batch.cache(top_pages).select("window_ms")
            ).join(top_pages, "window_ms", "left_semi")
            top_pages = get_top_pages(
                top_pages.unionByName(previous_top)
                .groupBy("window_ms", "page")
                .agg(F.max("clicks").alias("clicks"))
            )
        ranking.apply(batch, top_pages)

    return for_each_batch(
        counts,
        update_ranking,
        claim_checkpoint(checkpoint, ranking.changes),
        trigger,
        "update",
    )


def start_sessions(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    gap: int = SESSION_GAP,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Maintain each user's sessions, including open ones. A late event can extend a session or merge two.

    Spark's session windows cannot do this: they emit a session only once a watermark has closed it.
    """
    schema = (
        "`user` STRING, start_ms BIGINT, end_ms BIGINT, events BIGINT, clicks BIGINT"
    )
    sessions = UpsertTable(table, schema, ["user", "start_ms"], sort_by="end_ms")

    def update_sessions(batch: Batch) -> None:
        extend_spans(
            batch,
            sessions,
            batch.rows,
            "timestamp",
            gap,
            events=F.count("*"),
            clicks=F.count_if(is_click()),
        )

    return for_each_batch(
        _read_events_with_valid_time(topic, subject, "user"),
        update_sessions,
        claim_checkpoint(checkpoint, sessions.changes),
        trigger,
    )


def _read_events_with_valid_time(
    topic: Topic, subject: Subject, *fields: str
) -> DataFrame:
    events = decode(
        topic.stream(),
        subject,
        fields=["action", "timestamp", *fields],
        on_damage="skip",
    )
    return events.where(in_calendar("timestamp"))


def _upsert_stream(
    df: DataFrame, table: Table, keys: list[str], checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    target = UpsertTable(table, df.schema, keys)
    checkpoint_dir = claim_checkpoint(checkpoint, target.changes)
    return for_each_batch(
        df,
        lambda batch: target.apply(batch, batch.rows),
        checkpoint_dir,
        trigger,
        "update",
    )
