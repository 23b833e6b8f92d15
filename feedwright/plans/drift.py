"""Drift detection between stored rows and the feeds, for fields that the insert-only syncs never update."""

from pyspark.sql import DataFrame

from feedwright.operators.dedupe import keep_last_per_key
from feedwright.plans.customers import build_customer_rows, filter_valid_rows
from feedwright.plans.items import select_item_rows
from feedwright.sources.schemas import FEED_ORDER

# Maps each stored item column to its source field in the feed.
ITEM_FIELD_MAPPING = {
    "item_name": "description",
    "item_group": "warehouse",
    "stock_uom": "base_unit",
    "sku": "sku",
    "item_class": "item_class",
}


def detect_item_drift(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per stored item and field for which the latest feed row has a different, non-blank value."""
    feed_columns = (
        f"{field} AS fed_{column}" for column, field in ITEM_FIELD_MAPPING.items()
    )
    latest_rows = keep_last_per_key(
        select_item_rows(feed, "feed_seq", *feed_columns), ["item_code"], FEED_ORDER
    )
    comparison_structs = ", ".join(
        f"struct('{column}' AS field_name, {column} AS stored_value, fed_{column} AS feed_value)"
        for column in ITEM_FIELD_MAPPING
    )
    values_match = "IF(field_name = 'stock_uom', upper(stored_value) <=> upper(feed_value), stored_value <=> feed_value)"
    comparisons = items.join(latest_rows, "item_code").selectExpr(
        "item_code", f"inline(array({comparison_structs}))"
    )
    return comparisons.filter(f"feed_value <> '' AND NOT {values_match}")


def detect_customer_drift(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the stored customers whose name, group or disabled flag differs from their latest valid feed row."""
    fields = [
        "customer_number",
        "feed_seq",
        "customer_name",
        "customer_class",
        "on_hold",
        "inactive",
    ]
    latest_rows = build_customer_rows(
        keep_last_per_key(
            filter_valid_rows(feed).select(*fields), ["customer_number"], FEED_ORDER
        )
    )
    feed_values = latest_rows.selectExpr(
        "customer_number",
        "customer_name AS feed_name",
        "customer_group AS feed_group",
        "disabled AS feed_disabled",
    )
    comparisons = feed_values.join(customers, "customer_number").selectExpr(
        *feed_values.columns,
        "feed_name <> coalesce(customer_name, '') AS name_differs",
        "feed_group <> coalesce(customer_group, '') AS group_differs",
        "feed_disabled <> coalesce(disabled, false) AS disabled_differs",
    )
    return comparisons.filter("name_differs OR group_differs OR disabled_differs")
