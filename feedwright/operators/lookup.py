"""Skew-aware join for data in which one key, possibly null, may account for a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.sizing import can_broadcast, has_small_sources
from feedwright.operators.skew import build_hot_key_slice_expr
from feedwright.operators.totals import union_all

# Salted keys hash to arbitrary partitions, so many small salt buckets are needed to balance the load.
SALTS_PER_SLICE = 8


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: Literal["left", "inner", "left_anti", "right"] = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Return the result of ``df.join(lookup_df, on, how)`` without sending a hot key of ``df`` to a single task.

    Uses a plain join if ``df`` is small, if Spark can broadcast ``lookup_df``, or if no key is hot. Otherwise
    the hot keys are salted: their rows are distributed by the hash of the ``spread_by`` column, which must vary
    within a key, and only their lookup rows are replicated. The salt is deterministic, so a retried task sends
    every row to the same partition as before.

    Hot keys are detected by counting the keys of ``df``. If it is expensive to compute twice, pass ``census``:
    a subset of the join columns, selected from an upstream DataFrame with a similar key distribution.
    """
    on = list(on)
    if has_small_sources(df) or (how != "right" and can_broadcast(lookup_df)):
        return df.join(lookup_df, on, how)
    hot_key_slices = build_hot_key_slice_expr(
        df.select(*on) if census is None else census
    )
    if hot_key_slices is None:
        return df.join(lookup_df, on, how)

    salt_count = F.coalesce(hot_key_slices * SALTS_PER_SLICE, F.lit(1)).cast("bigint")
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    if how != "right":
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
    # A lookup row may match under one salt but not another, so unmatched rows need a separate anti join.
    unmatched_df = lookup_df.join(df.select(*on).distinct(), on, "left_anti")
    return union_all(
        [salted_df.join(replicated_df, [*on, "_salt"]).drop("_salt"), unmatched_df]
    )
