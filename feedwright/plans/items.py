"""New items and item groups, and updates to stored items from the feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import first_non_blank, all_non_blank, null_to_empty
from feedwright.operators.dedupe import (
    keep_first_per_key,
    keep_last_per_key,
    select_rows_at_positions,
)
from feedwright.operators.graph import roll_up_hierarchy
from feedwright.operators.keys import find_new_keys
from feedwright.operators.lookup import lookup
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys
from feedwright.sources.schemas import FEED_ORDER, RUN_KEY

# The root of the item group tree, and the default group for items with no warehouse in the feed.
ROOT_ITEM_GROUP = "All Item Groups"
DEFAULT_ITEM_GROUP = "Productos"

TEXT_FIELDS = ("full_description", "short_description")
# Feed fields whose values require a matching price list, unit or item group.
LABEL_FIELDS = ("master_name", "base_unit", "warehouse")
# Feed fields used to build a new item and its unit conversions.
SOURCE_FIELDS = (
    "description",
    "base_unit",
    "mul_cant",
    "warehouse",
    "sku",
    "item_class",
    "price_group",
    *TEXT_FIELDS,
)


def select_item_rows(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``item_code`` and the given columns from the feed rows with a non-blank item ID."""
    return feed.filter(all_non_blank("id_item")).selectExpr(
        "id_item AS item_code", *columns
    )


def extract_nightly_labels(feed: DataFrame) -> DataFrame:
    """Return one row per run date and distinct value of each ``LABEL_FIELDS`` column, with the other labels null.

    Rows are sorted within partitions so that, once written, reads filtered on ``run_date`` can skip most of the data.
    """
    grouped_labels = feed.groupingSets(
        [("run_date", name) for name in LABEL_FIELDS], "run_date", *LABEL_FIELDS
    )
    return grouped_labels.count().drop("count").sortWithinPartitions("run_date")


def find_new_item_positions(
    feed: DataFrame, items: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return each item that is not yet stored, with the ``order_by`` columns of its first feed row."""
    return keep_first_per_key(
        select_item_rows(feed, *order_by), ["item_code"], order_by
    ).join(items, "item_code", "left_anti")


def select_new_item_sources(
    feed: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = SOURCE_FIELDS,
    order_by: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Return the first feed row of each item that is not yet stored.

    Nearly all rows in a snapshot belong to stored items, so only IDs and positions are shuffled. The large text
    columns are fetched afterwards for the few rows that remain.
    """
    return select_rows_at_positions(
        select_item_rows(feed, *order_by, *fields),
        find_new_item_positions(feed, items, order_by),
        order_by,
    )


def item_rows(sources: DataFrame, item_group: Column | None = None) -> DataFrame:
    """Map source rows to the storefront's item schema. New items are disabled pending manual review."""
    if item_group is None:
        item_group = first_non_blank("warehouse", default=DEFAULT_ITEM_GROUP)
    return sources.withColumn("item_group", item_group).selectExpr(
        "*",
        "description AS item_name",
        "false AS is_stock_item",
        "true AS disabled",
        "NULL AS hub_sync_id",
    )


def build_new_item_groups(
    feed: DataFrame, groups: DataFrame, name: str = "warehouse"
) -> DataFrame:
    """Build a leaf group under the root for each value of the feed column ``name`` that is not yet an item group."""
    new_groups = find_new_keys(
        feed.selectExpr(f"{name} AS item_group_name"), groups, "item_group_name"
    )
    return new_groups.withColumns(
        {"is_group": F.lit(False), "parent_item_group": F.lit(ROOT_ITEM_GROUP)}
    )


def find_latest_positions(feed: DataFrame) -> DataFrame:
    """Return the position of each item's latest feed row."""
    return keep_last_per_key(
        select_item_rows(feed, *FEED_ORDER), ["item_code"], FEED_ORDER
    )


def get_texts_at_positions(feed: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the item code and ``TEXT_FIELDS`` of the feed rows at the given positions."""
    return select_rows_at_positions(
        select_item_rows(feed, *FEED_ORDER, *TEXT_FIELDS), positions, FEED_ORDER
    )


def resolve_price_groups(feed: DataFrame) -> DataFrame:
    """Resolve the final price group of each item in the feed.

    A run applies its groups sequentially, in order of first appearance. An item listed under several groups
    therefore gets the one whose first appearance is latest, which may differ from the group on its last row.
    """
    group_keys = [*RUN_KEY, "price_group"]
    normalized_feed = feed.withColumn("price_group", null_to_empty("price_group"))
    group_starts = aggregate_by_keys(
        normalized_feed, group_keys, group_start="min(feed_seq)"
    )
    group_items = select_item_rows(normalized_feed, *group_keys, "feed_seq")
    with_group_start = lookup(
        group_items,
        measured(group_starts),
        group_keys,
        spread_by="feed_seq",
        how="inner",
    )
    final_group_expr = "max_by(price_group, struct(run_date, master_name, group_start))"
    return aggregate_by_keys(
        with_group_start, ["item_code"], price_group=final_group_expr
    )


def compute_item_updates(
    items: DataFrame, feed_values: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the stored items whose ``fields`` differ from ``feed_values``, with both new and ``old_`` values.

    ``feed_values`` must have at most one row per item.
    """
    stored_items = items.withColumnsRenamed({name: f"old_{name}" for name in fields})
    is_unchanged = " AND ".join(f"{name} <=> old_{name}" for name in fields)
    return stored_items.join(
        feed_values.select("item_code", *fields), "item_code"
    ).filter(f"NOT ({is_unchanged})")


def compute_group_rollup(groups: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each item group's tree depth, cycle flag, direct item count and total item count over its subtree."""
    parent_lookup = groups.filter(all_non_blank("item_group_name")).selectExpr(
        "item_group_name AS parent_item_group", "item_group_name AS parent"
    )
    direct_counts = aggregate_by_keys(
        items.filter(all_non_blank("item_group")), ["item_group"], items="count(*)"
    )
    nodes = (
        lookup(
            groups, parent_lookup, ["parent_item_group"], spread_by="item_group_name"
        )
        .join(direct_counts, F.expr("item_group = item_group_name"), "left")
        .selectExpr("item_group_name AS node", "parent", "coalesce(items, 0) AS weight")
    )
    return roll_up_hierarchy(nodes, ROOT_ITEM_GROUP).selectExpr(
        "node AS item_group",
        "depth AS tree_depth",
        "in_cycle",
        "weight AS direct_items",
        "total AS total_items",
    )
