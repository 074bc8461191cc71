"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall.sources.paths import SharedPath


def get_checkpoint_root(spark: SparkSession) -> SharedPath:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession) -> SharedPath:
    """Return a unique scratch path on shared storage. Its data is deleted when the application exits."""
    return (
        _get_app_scratch_root(spark, str(get_checkpoint_root(spark)))
        / f"footfall_{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    The result survives executor loss, has its lineage truncated, and gives the planner size statistics.
    """
    return _write_and_read_back(new_scratch_path(rows.sparkSession), rows)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    return materialize_observed(rows, F.count("*"))


def materialize_observed(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute one aggregate over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block. On error, the files are kept for recovery."""
    staging_dir = (
        get_checkpoint_root(rows.sparkSession) / f"footfall-staged-{uuid.uuid4().hex}"
    )
    materialized_df = _write_and_read_back(staging_dir, rows)
    try:
        yield materialized_df
    except Exception as error:
        error.add_note(f"the rows that were being worked on are kept in {staging_dir}")
        raise
    staging_dir.discard()


def _write_and_read_back(folder: SharedPath, rows: DataFrame) -> DataFrame:
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


@cache
def _get_app_scratch_root(spark: SparkSession, shared: str) -> SharedPath:
    scratch_dir = SharedPath(spark, shared) / f"footfall-scratch-{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    atexit.register(_discard_if_reachable, scratch_dir)
    return scratch_dir


def _discard_if_reachable(folder: SharedPath) -> None:
    with suppress(Py4JError, OSError):
        folder.discard()
