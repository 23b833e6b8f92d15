"""Deduplicate rows by key, using source order to choose which row to keep.

Deduplication uses aggregation, so each task reduces its share of a hot key to one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.operators.sizing import compact_partitions, measured
from feedwright.operators.totals import aggregate_by_keys


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the full first row for each key. ``aggregates`` adds SQL aggregates over all of the key's rows."""
    return _deduplicate_by_key("min", df, keys, order_by, aggregates)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the full last row for each key. ``aggregates`` adds SQL aggregates over all of the key's rows."""
    return _deduplicate_by_key("max", df, keys, order_by, aggregates)


def select_rows_at_positions(
    df: DataFrame, positions_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows at the given positions. Positions are unique, so the join cannot be skewed.

    Wide rows are best deduplicated in two steps: deduplicate only the keys and positions, then fetch the full rows.
    """
    return compact_partitions(
        df.join(measured(positions_df.select(*order_by)), list(order_by), "left_semi")
    )


def _deduplicate_by_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in {*keys, *aggregates}]
    if len(order_by) == 1 and value_cols == list(order_by):
        # A single position column needs no struct, which lets Spark use hash aggregation instead of sort aggregation.
        return aggregate_by_keys(
            df, keys, **{order_by[0]: f"{agg_func}({order_by[0]})"}, **aggregates
        )
    selected_row_expr = (
        f"{agg_func}_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"
    )
    return aggregate_by_keys(
        df, keys, _winner=selected_row_expr, **aggregates
    ).selectExpr(*keys, "_winner.*", *aggregates)
