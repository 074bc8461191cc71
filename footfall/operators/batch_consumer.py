"""Scheduled batch consumer that appends a topic's new records to a table and commits the offsets."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from footfall.operators.records import decode
from footfall.session import create_literal_df
from footfall.sources.positions import (
    OFFSETS_SCHEMA,
    PartitionOffsets,
    end_positions,
    get_group_offsets,
    is_unread,
    lookup_by_partition,
)
from footfall.sources.registry import Subject
from footfall.sources.tables import Table
from footfall.sources.topics import Topic


def consume(
    topic: Topic,
    subject: Subject,
    events: Table,
    offsets: Table,
    group: str,
    fields: Sequence[str] | None = None,
) -> PartitionOffsets:
    """Append valid records starting at ``group``'s committed offsets, then commit and return the new offsets.

    If a previous run failed between the append and the commit, its rows are not appended again.
    """
    committed_offsets = get_group_offsets(offsets.read(), group, topic.name)
    unread = topic.read().where(is_unread(committed_offsets))
    end_offsets = end_positions(unread)
    decoded = decode(
        unread.where(F.col("offset") < lookup_by_partition(end_offsets)),
        subject,
        fields=fields,
        on_damage="skip",
    )
    events.declare(decoded.schema)
    if not end_offsets:
        return committed_offsets
    uncommitted = events.read().where(is_unread(committed_offsets))
    events.append(
        decoded
        if uncommitted.isEmpty()
        else decoded.join(uncommitted, ["partition", "offset"], "left_anti")
    )
    new_offsets = {**committed_offsets, **end_offsets}
    _commit_offsets(offsets, group, topic.name, new_offsets)
    return new_offsets


def _commit_offsets(
    offsets: Table, group: str, topic: str, new_offsets: PartitionOffsets
) -> None:
    offset_rows = [
        {
            "consumer_group": group,
            "topic": topic,
            "partition": partition,
            "next_offset": offset,
        }
        for partition, offset in new_offsets.items()
    ]
    other_offsets = offsets.read().where(
        (F.col("consumer_group") != group) | (F.col("topic") != topic)
    )
    offsets.replace(
        other_offsets.unionByName(
            create_literal_df(offsets.spark, offset_rows, OFFSETS_SCHEMA)
        )
    )
