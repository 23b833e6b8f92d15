"""Merge a deduplicated batch with the results of earlier batches, independently of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_superseding_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    rank_by: Sequence[str],
    *,
    lowest_wins: bool = False,
) -> DataFrame:
    """Return the incoming rows that have a new key or outrank the existing row. Both inputs must be unique by key.

    ``rank_by`` is a list of SQL expressions compared in order. The added ``displaces`` column is true for updates
    and false for inserts.
    """
    rank_expr = f"struct({', '.join(rank_by)})"
    existing_ranks_df = existing_df.selectExpr(*keys, f"{rank_expr} AS _applied_rank")
    return (
        incoming_df.join(existing_ranks_df, list(keys), "left")
        .filter(
            f"_applied_rank IS NULL OR {rank_expr} {'<' if lowest_wins else '>'} _applied_rank"
        )
        .withColumn("displaces", F.expr("_applied_rank IS NOT NULL"))
        .drop("_applied_rank")
    )


def union_with_previous_aggregates(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union a batch's partial aggregates with the existing ones for the same keys, ready for re-aggregation."""
    return existing_df.join(
        incoming_df.select(*keys), list(keys), "left_semi"
    ).unionByName(incoming_df)
