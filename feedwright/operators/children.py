"""Convert between a parent's array column and child rows numbered by ``idx``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import collect_ordered_lists
from feedwright.operators.totals import aggregate_by_keys


def child_rows(
    parents_df: DataFrame,
    parent_cols: Sequence[str],
    array_expr: str,
    fields: str = "entry.*",
) -> DataFrame:
    """Explode an array into rows of ``parent_cols``, a 1-based ``idx``, and ``fields`` selected from ``entry``."""
    exploded_df = parents_df.selectExpr(
        *parent_cols, f"posexplode({array_expr}) AS (_offset, entry)"
    )
    return exploded_df.selectExpr(
        *exploded_df.columns[:-2], "_offset + 1 AS idx", fields
    )


def collect_child_lists(
    children_df: DataFrame, key: str, name: str, entry_expr: str, **aggregates: str
) -> DataFrame:
    """Collect ``entry_expr`` into an array column ``name``, returning one row per parent.

    ``aggregates`` is passed to ``collect_ordered_lists``. Children with a null ``idx`` sort last. Each list becomes
    a single value, so use this only for presentation; the tables store lists as child rows.
    """
    indexed_df = children_df.withColumn("idx", F.expr(f"coalesce(idx, {2**63 - 1})"))
    return collect_ordered_lists(
        indexed_df, key, "idx", entry_expr, **aggregates
    ).withColumnRenamed("list", name)


def with_child_list(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    name: str,
    entry_expr: str,
    **aggregates: str,
) -> DataFrame:
    """Left-join the parents to the result of ``collect_child_lists``. Parents without children get an empty array."""
    lists_df = collect_child_lists(children_df, key, name, entry_expr, **aggregates)
    return parents_df.join(lists_df, key, "left").withColumn(
        name, F.expr(f"coalesce({name}, array())")
    )


def find_surplus_children(
    stored_df: DataFrame, replacements_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored children whose ``idx`` exceeds the length of their parent's new list."""
    lengths_df = aggregate_by_keys(replacements_df, [key], _length="max(idx)")
    return (
        lookup(stored_df, lengths_df, [key], spread_by="idx", how="inner")
        .filter("idx > _length")
        .drop("_length")
    )
