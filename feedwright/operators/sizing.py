"""Size estimates that operators use to choose between a simple plan and one optimized for large inputs."""

from pyspark.sql import DataFrame

from feedwright.scratch import written_out
from feedwright.session import get_shuffle_partitions

SOURCE_BYTES_PER_PARTITION = 16 << 20
UNKNOWN_SIZE = (1 << 63) - 1


def can_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's planner takes the frame to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(frame)
    )


def has_small_sources(frame: DataFrame) -> bool:
    """Return whether every source table of the DataFrame is within the broadcast threshold."""
    return _get_max_source_bytes(frame) <= _get_broadcast_threshold(frame)


def estimate_partition_count(*frames: DataFrame) -> int | None:
    """Estimate enough partitions for a task to hold its share of any input, or None if a source size is unknown."""
    max_source_bytes = max(map(_get_max_source_bytes, frames))
    if max_source_bytes >= UNKNOWN_SIZE:
        return None
    return max(
        max_source_bytes // SOURCE_BYTES_PER_PARTITION,
        get_shuffle_partitions(frames[0].sparkSession),
    )


def get_source_files_and_size(frame: DataFrame) -> tuple[set[str], int]:
    """Return the files and size in bytes of the DataFrame's single source table, as of when it was opened."""
    return set(frame.inputFiles()), _get_max_source_bytes(frame)


def measured(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary if it derives from large tables, so that Spark knows its actual size.

    Spark assumes that a summary of a large table is also large, and recomputes it on every use. A materialized
    summary is computed once, and is broadcast if and only if its files are within the broadcast threshold.
    """
    return (
        summary_df
        if has_small_sources(summary_df)
        else written_out(summary_df, "measured")
    )


def compact_partitions(filtered_df: DataFrame) -> DataFrame:
    """Rebalance a small subset of large tables into fuller partitions to avoid writing small files."""
    return (
        filtered_df if has_small_sources(filtered_df) else filtered_df.hint("rebalance")
    )


def _get_max_source_bytes(frame: DataFrame) -> int:
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def _get_broadcast_threshold(frame: DataFrame) -> int:
    return (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
