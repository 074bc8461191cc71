"""Bind a checkpoint to its target tables.

Spark does not enforce this, and a mismatch causes silent data loss: with a new checkpoint, a file sink
skips batch IDs it has already committed, and a recreated table stays empty under its old checkpoint.
"""

import uuid

from footfall.sources.paths import SharedPath
from footfall.sources.tables import Table

# Checkpoint subdirectory for the stream that writes a job's second table.
SIDE_CHECKPOINT_DIR = "side"


class CheckpointMismatch(RuntimeError):
    """The checkpoint does not match the target tables."""


def claim_checkpoint(
    checkpoint: str, *tables: Table, start_over: bool = False
) -> SharedPath:
    """Return the subdirectory of ``checkpoint`` for the job that writes ``tables``.

    New tables are bound to an unused checkpoint with a writer marker. With ``start_over``, new tables
    may also claim a used checkpoint: they get a new subdirectory alongside the old one.
    """
    root = SharedPath(tables[0].spark, checkpoint)
    markers = {table: table.writer_mark() for table in tables}
    unmarked_tables = [table for table, marker in markers.items() if marker is None]
    # A marker is the checkpoint directory's path. Only its basename must match, so a checkpoint can be moved.
    checkpoint_ids = {
        marker.rpartition("/")[2] for marker in markers.values() if marker
    }
    if len(checkpoint_ids) > 1:
        raise CheckpointMismatch(
            f"{', '.join(table.name for table in tables)} are fed by different jobs"
        )
    checkpoint_dir = root / next(iter(checkpoint_ids), uuid.uuid4().hex)
    if checkpoint_ids and not checkpoint_dir.exists():
        raise CheckpointMismatch(
            f"{tables[0].name} was written with a checkpoint other than {checkpoint}"
        )
    in_use = (
        (checkpoint_dir / "offsets").exists()
        if checkpoint_ids or start_over
        else bool(root.first("{,/*}/offsets"))
    )
    for table in unmarked_tables:
        if table.has_data():
            raise CheckpointMismatch(
                f"{table.name} holds rows that {checkpoint} knows nothing of"
            )
        if in_use:
            raise CheckpointMismatch(
                f"{checkpoint} holds progress that does not belong to {table.name}"
            )
    if not checkpoint_ids:
        checkpoint_dir.make_folder()
    for table in unmarked_tables:
        table.mark_writer(str(checkpoint_dir.absolute))
    return checkpoint_dir


def require_no_pending_batch(*tables: Table) -> None:
    """Raise if any table's job has an uncommitted batch, which a maintenance rewrite could lose."""
    for table in tables:
        marker = table.writer_mark()
        checkpoint_dir = SharedPath(table.spark, marker)
        for stream_dir in (
            (checkpoint_dir, checkpoint_dir / SIDE_CHECKPOINT_DIR) if marker else ()
        ):
            last_started_id = get_last_batch_id(stream_dir / "offsets")
            if last_started_id != get_last_batch_id(stream_dir / "commits"):
                raise CheckpointMismatch(
                    f"batch {last_started_id} of {table.name} is unfinished; let its job complete it first"
                )


def require_clean_stop(checkpoint_dir: SharedPath, table: Table) -> None:
    """Raise if the last batch is uncommitted. Once the sink log is gone, we cannot tell whether it was written."""
    last_started_id = get_last_batch_id(checkpoint_dir / "offsets")
    if last_started_id != get_last_batch_id(checkpoint_dir / "commits"):
        raise CheckpointMismatch(
            f"{table.name} was rewritten while batch {last_started_id} was unfinished; rebuild it"
        )


def get_last_batch_id(log_dir: SharedPath) -> int:
    """Return the latest batch ID in a Spark metadata log, including compacted entries, or -1 if there is none."""
    return max(
        (int(entry.name.partition(".")[0]) for entry in log_dir.glob("/[0-9]*")),
        default=-1,
    )
