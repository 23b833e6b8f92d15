"""Transformations for customer shipping methods.

The feed is a single ordered list. Consecutive valid rows for a customer form a streak (a gaps-and-islands group).
Each streak overwrites that customer's methods, so only the last one is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank
from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import (
    collect_ordered_batches,
    with_group_positions,
    get_last_streak_rows,
)
from feedwright.operators.totals import aggregate_by_keys, sum_counters_by_key
from feedwright.sources.schemas import RUN_KEY


def validate_rows(
    feed: DataFrame,
    customers: DataFrame,
    shipping_types: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Check that each row's customer and shipping method exist, adding ``is_valid`` and a failure ``reason``."""
    known_customers = customers.selectExpr("customer_number", "true AS has_customer")
    known_methods = shipping_types.selectExpr(
        "shipment_method AS shipping_method", "true AS has_method"
    )
    columns = ["feed_seq", "customer_number", "shipping_method", *extra_columns]
    rows = feed.select(*columns)
    for join_key, lookup_table in (
        ("shipping_method", known_methods),
        ("customer_number", known_customers),
    ):
        rows = lookup(
            rows,
            lookup_table.filter(all_non_blank(join_key)),
            [join_key],
            spread_by="feed_seq",
            census=feed.select(join_key),
        )
    reason = """CASE WHEN has_customer AND has_method THEN NULL
                     WHEN has_customer THEN 'unknown_method'
                     WHEN has_method THEN 'unknown_customer'
                     ELSE 'unknown_both' END"""
    return rows.selectExpr(
        *columns, f"{reason} AS reason", "reason IS NULL AS is_valid"
    )


def assign_sequence_numbers(
    validated_rows: DataFrame, range_id: Column, *lag_columns: str
) -> DataFrame:
    """Number valid and invalid rows separately so that an invalid row never breaks a streak."""
    return with_group_positions(
        validated_rows,
        ["is_valid"],
        "feed_seq",
        range_id,
        carry=["customer_number", *lag_columns],
    ).drop("group_size")


def assign_sequence_numbers_by_run(
    validated_rows: DataFrame, range_id: Column
) -> DataFrame:
    """Apply ``assign_sequence_numbers`` to a multi-run feed, ending streaks at run boundaries."""
    is_same_run = " AND ".join(f"{name} = previous_{name}" for name in RUN_KEY)
    previous_customer = F.expr(f"IF({is_same_run}, previous_customer_number, NULL)")
    return assign_sequence_numbers(validated_rows, range_id, *RUN_KEY).withColumn(
        "previous_customer_number", previous_customer
    )


def build_method_rows(sequenced_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Build shipping method child rows from each customer's last streak, with the streak count in ``streaks``."""
    last_streaks = get_last_streak_rows(
        sequenced_rows.filter("is_valid"), "customer_number"
    )
    return last_streaks.selectExpr(
        "customer_number",
        "idx",
        "shipping_method",
        "feed_seq",
        "streaks",
        *extra_columns,
    )


def select_superseding_streaks(
    methods: DataFrame, stored_methods: DataFrame
) -> DataFrame:
    """Filter ``build_method_rows`` output for part of the feed to the streaks that must replace the stored methods.

    A streak qualifies if it has a changed row (``is_touched``) and ends no earlier than the stored streak.
    """
    key_columns = ["customer_number"]
    changed_customers = aggregate_by_keys(
        methods, key_columns, last="max(feed_seq)", is_touched="bool_or(is_touched)"
    ).filter("is_touched")
    last_positions = changed_customers.join(
        aggregate_by_keys(stored_methods, key_columns, stored_last="max(feed_seq)"),
        key_columns,
        "left",
    )
    customers_to_update = last_positions.filter(
        "stored_last IS NULL OR last >= stored_last"
    ).select(*key_columns)
    return lookup(
        methods, customers_to_update, key_columns, spread_by="idx", how="inner"
    )


def build_error_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the invalid rows with an ``error_text`` column."""
    error_text = F.expr(
        "coalesce(customer_number, '') || ':' || coalesce(shipping_method, '')"
    )
    return validated_rows.filter("NOT is_valid").withColumn("error_text", error_text)


def build_numbered_errors(sequenced_rows: DataFrame) -> DataFrame:
    """Return the invalid rows with a 1-based ``error_no`` in feed order."""
    return build_error_rows(sequenced_rows).withColumnRenamed("position", "error_no")


def build_error_messages(
    sequenced_rows: DataFrame, errors_per_message: int
) -> DataFrame:
    """Batch all errors in feed order into messages of the form ``a, b and c`` that are short enough to send."""
    batches = collect_ordered_batches(
        build_error_rows(sequenced_rows), [], "error_text", errors_per_message
    )
    all_but_last = "nullif(array_join(slice(batch, 1, size(batch) - 1), ', '), '')"
    return batches.selectExpr(
        "batch_no AS message_no",
        "size(batch) AS error_count",
        f"concat_ws(' and ', {all_but_last}, element_at(batch, -1)) AS message",
    )


def compute_sync_counters(sequenced_rows: DataFrame) -> DataFrame:
    """Return one row with counts of feed rows, errors, method list replacements, affected customers and retained rows."""
    is_streak_start = "is_valid AND NOT customer_number <=> previous_customer_number"
    customer_counts = aggregate_by_keys(
        sequenced_rows,
        ["customer_number"],
        total_items="count(*)",
        error_rows="count_if(NOT is_valid)",
        count_cust_upd=f"count_if({is_streak_start})",
        customers="max(int(is_valid))",
        kept_rows=f"max(position) FILTER (WHERE is_valid) - max(position) FILTER (WHERE {is_streak_start}) + 1",
    )
    return sum_counters_by_key([], customer_counts.drop("customer_number"))
