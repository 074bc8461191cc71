"""Idempotent file appends that can be retried after a crash without duplicating rows."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrameWriter

from footfall.sources.paths import SharedPath

# Matches the entries Spark reads in a directory. Names starting with an underscore or a dot are hidden.
VISIBLE_FILES_GLOB = "/[!_.]*"

# Metadata log of Spark's streaming file sink. If it exists, readers only see the files it lists.
SINK_LOG_DIR = "_spark_metadata"

# Follows the target directory's name in the name of a batch's staging directory.
STAGING_MARKER = ".staged-"

_PARALLEL_MOVES = 32


def append_files(
    writer: DataFrameWriter,
    target_dir: SharedPath,
    commit_marker: SharedPath | None = None,
) -> None:
    """Append to ``target_dir``, idempotently if a ``commit_marker`` is given.

    With a marker, files are staged in a sibling directory and moved in only after the marker is written.
    The marker is the commit point: no rows are visible before it exists, and once it does, a retry
    skips the write and only moves any remaining staged files.
    """
    if (target_dir / SINK_LOG_DIR).exists():
        raise ValueError(
            f"{target_dir} is read through a streaming sink's log, which would hide appended files"
        )
    if not commit_marker:
        writer.mode("append").save(str(target_dir))
    elif committed_uri := commit_marker.read_text():
        staging_dir = SharedPath(target_dir.spark, committed_uri)
        if not staging_dir.name.startswith(
            target_dir.name + STAGING_MARKER
        ) and staging_dir.first(VISIBLE_FILES_GLOB):
            raise RuntimeError(
                f"{staging_dir} holds rows of a batch whose table has been rewritten since; rebuild it"
            )
        _move_files(staging_dir, target_dir)
    else:
        staging_dir = (
            target_dir.parent / f"{target_dir.name}{STAGING_MARKER}{uuid.uuid4().hex}"
        )
        try:
            writer.save(str(staging_dir))
            commit_marker.write_text(str(staging_dir))
        except Exception:
            if not commit_marker.exists():
                staging_dir.discard()
            raise
        _move_files(staging_dir, target_dir)
        staging_dir.discard()


def _move_files(source: SharedPath, target: SharedPath) -> None:
    moves = list(_list_file_moves(source, target))
    if len(moves) < _PARALLEL_MOVES:
        for file, destination in moves:
            file.move_to(destination)
    else:
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(SharedPath.move_to, *zip(*moves)))


def _list_file_moves(
    source: SharedPath, target: SharedPath
) -> Iterator[tuple[SharedPath, SharedPath]]:
    target.make_folder()
    for entry in source.glob(VISIBLE_FILES_GLOB):
        if "=" in entry.name:
            yield from _list_file_moves(entry, target / entry.name)
        else:
            yield entry, target / entry.name
