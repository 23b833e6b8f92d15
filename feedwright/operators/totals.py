"""Aggregation and union helpers for counters."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_expressions(expressions: dict[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. Without keys, return exactly one row."""
    return rows.groupBy(*keys).agg(*alias_expressions(aggregates))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_source_tag(tag_col: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in frames.items()
    )


def sum_counters_by_key(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Sum every non-key column of the DataFrames by key, treating missing values as 0.

    Combines counters from different sources in one shuffle with partial aggregation instead of a chain of outer joins.
    """
    combined_df = union_all(frames)
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in combined_df.columns
        if name not in keys
    }
    return aggregate_by_keys(combined_df, keys, **sum_exprs)
