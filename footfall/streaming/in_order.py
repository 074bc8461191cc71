"""Process a topic in offset order, regardless of how the source splits it into micro-batches.

A micro-batch only supplies each partition's end offset. Records are read from the topic by offset range,
so results do not depend on the topic's file layout or the size of a backlog.
"""

import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.records import classify_records, get_valid_rows
from footfall.sources.paths import SharedPath
from footfall.sources.positions import (
    PartitionOffsets,
    is_unread,
    collect_per_partition,
)
from footfall.sources.registry import Subject
from footfall.sources.topics import RECORDS_PER_CORE, Topic
from footfall.streaming.sinks import Batch, Trigger, for_each_batch

log = logging.getLogger(__name__)

# Session config key for the approximate number of records to decode and cache at a time.
RANGE_RECORDS_KEY = "spark.footfall.rangeRecords"

_MIN_LONG = -(2**63)
_FILE_PATH_COLUMN = "_metadata.file_path"


class OutOfOrderOffset(RuntimeError):
    """A record arrived with an offset that the job had already passed."""


@dataclass(frozen=True)
class _BatchSummary:
    """A micro-batch's end offsets per partition, record count, and number of unread records in ``files``."""

    ends: PartitionOffsets
    records: int
    files: Sequence[str] = ()
    unread_in_files: int = 0


def for_each_offset_range(
    topic: Topic,
    subject: Subject,
    handler: Callable[[Batch, Any], Any],
    checkpoint_dir: SharedPath,
    trigger: Trigger,
    *,
    fields: Sequence[str] | None = None,
    across_partitions: bool = False,
    hold_back: bool = False,
) -> StreamingQuery:
    """Call ``handler`` on the valid events of consecutive offset ranges of bounded size.

    ``handler`` receives the state it returned for the previous range (a small JSON value, initially None). Ranges
    ascend within each partition or, with ``across_partitions``, across the whole topic. In that mode, a continuous
    job defers records until every partition has passed their offset. An ``availableNow`` run treats the topic as
    complete unless ``hold_back`` is set, which is required if lagging partitions can still receive lower offsets.
    A record that arrives below the processed offsets fails the job with ``OutOfOrderOffset``.
    """
    wait_for_partitions = across_partitions and (
        hold_back or not trigger.get("availableNow")
    )

    def process_batch(batch: Batch) -> None:
        end_offsets, positions, unprocessed_count, state = batch.carried(
            [[], [], 0, None]
        )
        end_offsets, positions = dict(end_offsets), dict(positions)
        summary = _summarize_batch(batch.rows, positions)
        end_offsets |= {
            partition: max(end, end_offsets.get(partition, end))
            for partition, end in summary.ends.items()
        }
        unprocessed_count += summary.records
        if end_offsets:
            partitions, offset_limit = {*range(topic.partitions), *end_offsets}, max(
                end_offsets.values()
            )
            read_until = (
                dict.fromkeys(partitions, offset_limit)
                if across_partitions
                else end_offsets
            )
            if across_partitions and positions:
                positions = dict.fromkeys(partitions, max(positions.values()))
            if wait_for_partitions:
                min_end_offset = min(
                    end_offsets.get(partition, _MIN_LONG) for partition in partitions
                )
                offset_limit = max([min_end_offset, *positions.values()])
            pending = topic.read_range(positions, read_until)
            boundaries, ready_count = _plan_offset_ranges(
                batch, pending, offset_limit, unprocessed_count, summary
            )
            for index, (low, high) in enumerate(pairwise(boundaries)):
                records = pending.where(
                    (F.col("offset") >= low) & (F.col("offset") < high)
                )
                with Batch(
                    records, batch.id, batch.notes / f"range-{index}"
                ) as range_batch:
                    range_batch.rows = _decode_valid_events(
                        range_batch, subject, fields
                    )
                    state = handler(range_batch, state)
            if ready_count:
                positions = {
                    partition: min(end, offset_limit)
                    for partition, end in read_until.items()
                }
                unprocessed_count = unprocessed_count - ready_count
        batch.carry(
            [
                list(end_offsets.items()),
                list(positions.items()),
                unprocessed_count,
                state,
            ]
        )

    # A stored topic arrives in whole files. Without cross-partition ordering, all their unread records are ready.
    file_cols = (
        [F.col(_FILE_PATH_COLUMN).alias("file")]
        if hasattr(topic, "location") and not across_partitions
        else []
    )
    return for_each_batch(
        topic.stream().select("partition", "offset", *file_cols),
        process_batch,
        checkpoint_dir,
        trigger,
    )


def _summarize_batch(df: DataFrame, positions: PartitionOffsets) -> _BatchSummary:
    """Summarize a micro-batch in one pass. Its files are listed only if ``df`` has a ``file`` column."""
    observation = Observation()
    has_files = "file" in df.columns
    if has_files:
        df = df.observe(observation, F.collect_set("file").alias("files"))
    end_offset = (F.max("offset") + 1).alias("end")
    record_count = F.count("*").alias("records")
    unread_count = F.count(F.when(is_unread(positions), F.col("offset"))).alias(
        "unread"
    )
    partition_stats = collect_per_partition(
        df.groupBy("partition").agg(F.struct(end_offset, record_count, unread_count))
    )
    end_offsets = {partition: stats.end for partition, stats in partition_stats.items()}
    total_count = sum(stats.records for stats in partition_stats.values())
    if not (has_files and partition_stats):
        return _BatchSummary(end_offsets, total_count)
    return _BatchSummary(
        end_offsets,
        total_count,
        observation.get["files"],
        sum(stats.unread for stats in partition_stats.values()),
    )


def _plan_offset_ranges(
    batch: Batch,
    pending: DataFrame,
    offset_limit: int,
    unprocessed_count: int,
    summary: _BatchSummary,
) -> tuple[list[int], int]:
    """Return the range boundaries and count of pending records below ``offset_limit``. Retries reuse the saved plan.

    ``pending`` must include every record reported by the stream but not yet processed. This check skips files
    already counted in ``summary`` but scans the rest, since later files in a backlog can contain pending records.
    """
    plan_path = batch.notes / "ranges.json"
    if saved_plan := plan_path.read_text():
        return json.loads(saved_plan)
    is_ready = F.col("offset") < offset_limit
    uncounted = (
        pending.where(~F.col(_FILE_PATH_COLUMN).isin(summary.files))
        if summary.files
        else pending
    )
    counts = uncounted.agg(F.count("*"), F.count_if(is_ready)).first()
    pending_count, ready_count = (count + summary.unread_in_files for count in counts)
    if pending_count < unprocessed_count:
        raise OutOfOrderOffset(
            f"{unprocessed_count - pending_count} records arrived below offsets that were already processed"
        )
    spark = pending.sparkSession
    range_size = int(
        spark.conf.get(
            RANGE_RECORDS_KEY,
            str(RECORDS_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )
    num_ranges, split_offsets = math.ceil(ready_count / range_size), []
    if num_ranges > 1:
        percentiles = [index / num_ranges for index in range(1, num_ranges)]
        [split_offsets] = (
            pending.where(is_ready)
            .agg(F.percentile_approx("offset", percentiles, 100 * num_ranges))
            .first()
        )
    plan = (
        sorted({_MIN_LONG, *(offset + 1 for offset in split_offsets), offset_limit})
        if ready_count
        else []
    ), ready_count
    plan_path.write_text(json.dumps(plan))
    return plan


def _decode_valid_events(
    batch: Batch, subject: Subject, fields: Sequence[str] | None
) -> DataFrame:
    classified = batch.cache(
        classify_records(batch.rows, subject, fields=fields).drop("key", "value")
    )
    if corrupt_count := classified.where(F.col("reason").isNotNull()).count():
        log.warning("batch %d: skipping %d damaged values", batch.id, corrupt_count)
    return get_valid_rows(classified)
