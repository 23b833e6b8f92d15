"""Inspect physical plans to find which files and columns a job scans."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


class Scan(NamedTuple):
    paths: str
    columns: list[str]


def get_file_scans(df: DataFrame) -> list[Scan]:
    """Return the file scans in the DataFrame's physical plan. Cached data needs no file scan."""
    leaves = df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves()
    return [
        Scan(
            leaf.relation().location().rootPaths().mkString(" "),
            list(leaf.requiredSchema().fieldNames()),
        )
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    ]


@contextmanager
def recorded_scans() -> Iterator[list[Scan]]:
    """Record the file scans of every DataFrame written, persisted or collected inside the block."""
    scans: list[Scan] = []

    def with_scan_recording(method: Callable) -> Callable:
        def wrapper(
            instance: DataFrame | DataFrameWriter, *args: object, **kwargs: object
        ) -> object:
            scans.extend(
                get_file_scans(
                    instance._df if isinstance(instance, DataFrameWriter) else instance
                )
            )
            return method(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_name in (
            (DataFrameWriter, "parquet"),
            (DataFrame, "persist"),
            (DataFrame, "collect"),
        ):
            patches.enter_context(
                patch.object(
                    cls, method_name, with_scan_recording(getattr(cls, method_name))
                )
            )
        yield scans
