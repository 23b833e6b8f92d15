"""Intermediate results. They lie under ``spark.checkpoint.dir``, so they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedwright.files import FileSystem

_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written_out(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in a new scratch directory and read it back.

    This avoids recomputation, truncates the lineage and gives the optimizer a known size.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    _scope_folders.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``written_out`` created within this context."""
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).discard(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-"))
    return sc.getCheckpointDir()
