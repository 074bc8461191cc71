"""The main ingestion job, which loads the click table from the event topic."""

import logging

from pyspark.sql.streaming import StreamingQuery

from footfall.operators.clicks import (
    CLICK_SCHEMA,
    align_to_table_schema,
    extract_clicks,
)
from footfall.operators.records import (
    QUARANTINE_SCHEMA,
    CorruptRecordMode,
    classify_records,
    get_corrupt_records,
)
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic
from footfall.streaming.checkpoints import claim_checkpoint
from footfall.streaming.monitoring import catch_up
from footfall.streaming.sinks import (
    EVERY_10_SECONDS,
    Trigger,
    append_stream,
    append_streams,
)

log = logging.getLogger(__name__)


def start_click_ingest(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    on_damage: CorruptRecordMode | Table = "fail",
    action: str = "click",
    version: int | None = None,
    trigger: Trigger = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Replay the topic from its earliest offsets and append its clicks to ``table``, each record exactly once.

    The database and table are created if missing. Late events and producer duplicates are kept.
    A corrupt record fails its batch, is skipped, or is quarantined in the table passed as
    ``on_damage``. ``version`` selects the reader schema; pin it so that a later version that
    drops a field or changes a default cannot affect the table.

    Both tables commit through their providers' native sinks. The quarantine stream only validates values.
    """
    target_df = table.declare(CLICK_SCHEMA).read()
    use_quarantine = isinstance(on_damage, Table)
    clicks = extract_clicks(
        topic.stream(),
        subject,
        action,
        "skip" if use_quarantine else on_damage,
        version,
    )
    if not use_quarantine:
        return append_stream(
            align_to_table_schema(clicks, target_df),
            table,
            claim_checkpoint(checkpoint, table),
            trigger,
        )
    corrupt_records = get_corrupt_records(
        classify_records(topic.stream(), subject, fields=[])
    )
    streams = {
        table: align_to_table_schema(clicks, target_df),
        on_damage.declare(QUARANTINE_SCHEMA): corrupt_records,
    }
    return append_streams(streams, claim_checkpoint(checkpoint, *streams), trigger)


def rebuild_clicks(
    topic: Topic,
    subject: Subject,
    table: Table,
    checkpoint: str,
    *,
    on_damage: CorruptRecordMode | Table = "skip",
    action: str = "click",
    version: int | None = None,
) -> None:
    """Recreate the click table with a new checkpoint and backfill it from the whole topic, then stop.

    A quarantine table passed as ``on_damage`` is also rebuilt. An ingest with the same arguments can resume
    where this run ended. Readers see an empty or partial table during the rebuild. Old files are deleted
    if the catalog manages the table's location or this process created them. Any others are logged.
    """
    schemas = {table: CLICK_SCHEMA} | (
        {on_damage: QUARANTINE_SCHEMA} if isinstance(on_damage, Table) else {}
    )
    for target, schema in schemas.items():
        target.recreate(schema)
        target.retire_own_versions()
        if stale_dirs := target.superseded_folders():
            log.warning(
                "earlier runs left folders of %s that can be removed: %s",
                target.name,
                ", ".join(stale_dirs),
            )
    claim_checkpoint(checkpoint, *schemas, start_over=True)
    catch_up(
        start_click_ingest,
        topic,
        subject,
        table,
        checkpoint,
        on_damage=on_damage,
        action=action,
        version=version,
    )
