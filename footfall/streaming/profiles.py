"""Mirror the profile topic to a table and enrich streaming clicks with profiles."""

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from footfall.functions.actions import is_click
from footfall.operators.clicks import EVENT_FIELDS
from footfall.operators.profiles import (
    CHANGE_ORDER,
    to_profile_changes,
    get_latest_changes,
)
from footfall.operators.records import QUARANTINE_SCHEMA, classify_records, decode
from footfall.operators.skew import join_dimension, prefilter_by_keys
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.quarantine import quarantine_corrupt_records
from footfall.streaming.sinks import EVERY_10_SECONDS, Batch, Trigger, for_each_batch
from footfall.streaming.upserts import UpsertTable


def start_profile_mirror(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    quarantine: Table,
    fields: Sequence[str] | None = None,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Upsert one profile row per user from their latest change by record time.

    A tombstone deletes the row. An older change that arrives out of order neither overwrites nor restores it.
    """
    fields = fields or [
        name for name in subject.version().record.names if name != "user"
    ]
    classified = classify_records(topic.stream(), subject, fields=fields)
    profiles = UpsertTable(
        table,
        to_profile_changes(classified).drop("deleted").schema,
        ["user"],
        CHANGE_ORDER,
    )
    quarantine.declare(QUARANTINE_SCHEMA)

    def upsert_profiles(batch: Batch) -> None:
        profiles.apply(
            batch,
            get_latest_changes(
                to_profile_changes(quarantine_corrupt_records(batch, quarantine))
            ),
        )

    return for_each_batch(
        classified,
        upsert_profiles,
        claim_checkpoint(checkpoint, profiles.changes, quarantine),
        trigger,
    )


def start_click_enrichment(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    profiles: Table,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Left join clicks to ``profiles`` on user and append them, with nulls where there is no profile.

    Each batch re-reads ``profiles``, so it can be the table maintained by ``start_profile_mirror``.
    """
    clicks = decode(
        topic.stream(), subject, fields=EVENT_FIELDS, on_damage="skip"
    ).where(is_click())
    profile_cols = [
        name for name in profiles.read().columns if name not in clicks.columns
    ]
    table.declare(
        clicks.join(
            profiles.read().select("user", *profile_cols), "user", "left"
        ).schema
    )

    def enrich_batch(batch: Batch) -> None:
        row_count = batch.cache(batch.rows).count()
        batch_profiles = prefilter_by_keys(
            profiles.read().select("user", *profile_cols), batch.rows.select("user")
        )
        batch.sink(
            table, join_dimension(batch.rows, batch_profiles, "user", size=row_count)
        )

    return for_each_batch(
        clicks, enrich_batch, claim_checkpoint(checkpoint, table), trigger
    )
