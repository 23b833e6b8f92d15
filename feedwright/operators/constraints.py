"""Validate declared constraints. Each check takes multiple rules, keyed by name, and runs them in one shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank, matching_condition_names
from feedwright.operators.totals import aggregate_by_keys, union_with_source_tag


def find_duplicate_keys(rules: dict[str, DataFrame]) -> DataFrame:
    """Return duplicate keys, ignoring blanks. Each DataFrame must contain only its one or two key columns."""
    keys_by_rule = {
        name: df.filter(all_non_blank(*df.columns))
        .selectExpr(*[*df.columns, "''"][:2])
        .toDF("key_1", "key_2")
        for name, df in rules.items()
    }
    counts_df = aggregate_by_keys(
        union_with_source_tag("rule_name", keys_by_rule),
        ["rule_name", "key_1", "key_2"],
        occurrences="count(*)",
    )
    return counts_df.filter("occurrences > 1")


def find_disallowed_values(
    rules: dict[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count each disallowed value, ignoring blanks. A rule is a single-column DataFrame and its allowed values."""
    invalid_by_rule = {
        name: df.toDF("bad_value").filter(~F.col("bad_value").isin("", *allowed_values))
        for name, (df, allowed_values) in rules.items()
    }
    return aggregate_by_keys(
        union_with_source_tag("rule_name", invalid_by_rule),
        ["rule_name", "bad_value"],
        occurrences="count(*)",
    )


def find_foreign_key_violations(
    rules: dict[str, tuple[DataFrame, str]], targets: dict[str, DataFrame]
) -> DataFrame:
    """Count each orphaned foreign key value. A rule is a single-column DataFrame and a name in ``targets``.

    Values are aggregated before the join, so a hot key contributes only one row to it. Blanks are ignored.
    """
    foreign_keys_by_rule = {
        name: df.toDF("missing_value")
        .filter(all_non_blank("missing_value"))
        .withColumn("target", F.lit(target))
        for name, (df, target) in rules.items()
    }
    counts_df = aggregate_by_keys(
        union_with_source_tag("rule_name", foreign_keys_by_rule),
        ["rule_name", "target", "missing_value"],
        occurrences="count(*)",
    )
    target_keys_df = union_with_source_tag(
        "target", {name: df.toDF("missing_value") for name, df in targets.items()}
    )
    orphans_df = counts_df.join(
        target_keys_df, ["target", "missing_value"], "left_anti"
    )
    return orphans_df.select("rule_name", "missing_value", "occurrences")


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill nulls with their column's default, and list the filled columns alphabetically in ``defaulted``."""
    was_filled = {
        name: F.col(name).isNull() & defaults[name].isNotNull()
        for name in sorted(defaults)
    }
    filled_cols = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    return df.withColumns(
        {**filled_cols, "defaulted": matching_condition_names(was_filled)}
    )
