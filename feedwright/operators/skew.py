"""Detect data skew: hot keys that have too many rows for a single task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
MIN_SLICE_ROWS = 1_000
BUCKETS_PER_SLICE = 16
# Largest growth factor at which ``is_skew_free`` still allows a bucket to have twice the average row count.
MAX_GROWTH_FACTOR = BUCKETS_PER_SLICE // 2


def get_slice_count(spark: SparkSession, row_count: int | None = None) -> int:
    """Return how many equal slices to split rows into: a few per shuffle partition, subject to a minimum size."""
    slice_count = min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
    return (
        slice_count
        if row_count is None
        else max(min(slice_count, row_count // MIN_SLICE_ROWS), 1)
    )


def is_skew_free(keys_df: DataFrame, growth: int = 1) -> bool:
    """Return True only if no key is hot, even with ``growth`` times as many rows for that key.

    A hot key makes its hash bucket hot too, so this counts a fixed number of buckets instead of shuffling the keys.
    """
    slice_count = get_slice_count(keys_df.sparkSession)
    bucket_counts_df = keys_df.groupBy(
        F.pmod(F.xxhash64(*keys_df.columns), F.lit(slice_count * BUCKETS_PER_SLICE))
    ).count()
    max_bucket_rows, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return not total_rows or max_bucket_rows * growth <= max(
        total_rows / slice_count, MIN_SLICE_ROWS
    )


def build_hot_key_slice_expr(keys_df: DataFrame) -> Column | None:
    """Build an expression over the columns of ``keys_df`` that gives a hot key's slice count, or null for other keys.

    Returns None if no key is hot. Keys are counted eagerly, by hash. There are always fewer hot keys than slices,
    so fewer than ``MAX_SLICES`` rows are collected to the driver, regardless of data size.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    counts_df = (
        keys_df.selectExpr(f"{key_hash} AS key_hash").groupBy("key_hash").count()
    )
    total_rows = counts_df.agg(F.sum("count")).scalar()
    rows_per_slice = F.greatest(
        total_rows / get_slice_count(keys_df.sparkSession), F.lit(MIN_SLICE_ROWS)
    )
    hot_keys_df = counts_df.select(
        "key_hash", F.ceil(F.col("count") / rows_per_slice).alias("slices")
    ).filter("slices > 1")
    map_entries = ", ".join(
        f"{row.key_hash}L, {row.slices}" for row in hot_keys_df.collect()
    )
    return (
        F.expr(f"try_element_at(map({map_entries}), {key_hash})")
        if map_entries
        else None
    )
