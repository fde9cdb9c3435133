"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from peerprice import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can read and write"
    )


def _create_dir_with_cleanup(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], None]]:
    path = f"{_get_checkpoint_root(spark)}/peerprice-{label}-{uuid.uuid4().hex}"
    cleanup = files.make_temporary_folder(spark, path)
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return path, cleanup


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(f"{path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder under `spark.checkpoint.dir`, which goes when the application ends."""
    return _create_dir_with_cleanup(spark, label)[0]


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete temporary directories created in the block when it exits. Intended for long-running applications."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to Parquet and read them back, so a result used by several steps is computed once.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    return _written(rows, create_temp_dir(rows.sparkSession, label))


def outcome(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate directories it created."""
    path = create_temp_dir(spark, label)
    with short_lived_folders():
        return _written(build_df(), path)


def make_rolling_materializer(label: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` variant for loops that deletes each iteration's result once the next is written."""
    pending_cleanups = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        path, cleanup = _create_dir_with_cleanup(rows.sparkSession, label)
        materialized = _written(rows, path)
        if pending_cleanups:
            pending_cleanups.pop()()
        pending_cleanups.append(cleanup)
        return materialized

    return materialize_iteration
