"""Helpers for exercising large-data code paths with small test inputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from feedwright.operators import skew


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and lower the skew threshold so that a few rows make a hot key."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(skew, "MIN_SLICE_ROWS", 2):
            yield
