"""Compare the keys of a feed with those of a stored table. Blank keys never match."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank, null_to_empty
from feedwright.operators.sizing import can_broadcast
from feedwright.operators.totals import aggregate_by_keys

MAX_PUSHED_KEYS = 500

KeyFilter = Callable[[DataFrame], DataFrame]


def create_static_keys(
    spark: SparkSession, key: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of fixed keys that apply whether or not a feed contains them."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(values))).alias(key))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-blank keys."""
    return df.select(key).filter(all_non_blank(key)).distinct()


def find_new_keys(feed_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct feed keys that are missing from the stored table."""
    return distinct_keys(feed_df, key).join(stored_df, key, "left_anti")


def find_existing_keys(feed_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct feed keys that already exist in the stored table."""
    return distinct_keys(feed_df, key).join(stored_df, key, "left_semi")


def count_keys_by_status(
    feed_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return one row that breaks the feed's key count down into duplicate, blank, existing and new keys."""
    feed_keys_df = feed_df.select(
        null_to_empty(key).alias("key"),
        F.expr("1 AS fed"),
        F.expr("false AS is_stored"),
    )
    stored_keys_df = stored_df.filter(all_non_blank(key)).selectExpr(
        f"{key} AS key", "0 AS fed", "true AS is_stored"
    )
    per_key_df = aggregate_by_keys(
        feed_keys_df.unionByName(stored_keys_df),
        ["key"],
        fed="sum(fed)",
        is_stored="bool_or(is_stored)",
    )
    return aggregate_by_keys(
        per_key_df.filter("fed > 0"),
        total_values="coalesce(sum(fed), 0)",
        count_repeat="coalesce(sum(fed - 1), 0)",
        count_blank="count_if(key = '')",
        existing_keys="count_if(is_stored)",
        new_keys="count_if(key <> '' AND NOT is_stored)",
    )


def build_key_filter(keys_df: DataFrame) -> KeyFilter:
    """Build a best-effort, shuffle-free filter that drops rows whose key is not in the single-column ``keys_df``.

    A small key set is pushed down to the scan as an IN list, and a larger one as a min/max range, so most of a
    table sorted by key is skipped.
    """
    (key,) = keys_df.columns
    distinct_df = keys_df.dropna().distinct()
    key_values = [
        value for (value,) in distinct_df.limit(MAX_PUSHED_KEYS + 1).collect()
    ]
    if len(key_values) <= MAX_PUSHED_KEYS:
        return lambda df: df.filter(F.col(key).isin(key_values))
    in_range = F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    if can_broadcast(distinct_df):
        return (
            lambda df: df.filter(in_range)
            .join(distinct_df, key, "left_semi")
            .select(*df.columns)
        )
    return lambda df: df.filter(in_range)
