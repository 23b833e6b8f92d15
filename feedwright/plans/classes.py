"""The storefront's class table, which maps each level group to the SKUs its discounts apply to."""

from pyspark.sql import DataFrame

from feedwright.functions.text import all_non_blank
from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import (
    skewed_group_range_id,
    collect_ordered_batches,
    with_group_positions,
    collect_ordered_lists,
)
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys


def find_pending_classes(
    level_groups: DataFrame,
    levels: DataFrame,
    classes: DataFrame,
    *,
    strict: bool = False
) -> DataFrame:
    """Return the level groups that have a level but no class row yet, with their minimum ``id_level``.

    ``strict`` applies SQL ``NOT IN`` null semantics: if any class row has a null ``class_id``, the result is
    empty.
    """
    min_levels = aggregate_by_keys(levels, ["group_type"], id_level="min(id_level)")
    pending_classes = (
        level_groups.selectExpr("group_name AS class_id", "title")
        .filter(all_non_blank("class_id"))
        .join(min_levels.withColumnRenamed("group_type", "class_id"), "class_id")
        .join(classes, "class_id", "left_anti")
    )
    return (
        pending_classes.filter(~classes.filter("class_id IS NULL").exists())
        if strict
        else pending_classes
    )


def aggregate_class_skus(pending_classes: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``item_count`` per pending class and SKU, including null SKUs."""
    item_classes = items.selectExpr("item_code", "item_class AS class_id", "sku")
    pending_ids = measured(pending_classes.select("class_id"))
    matched_items = lookup(
        item_classes, pending_ids, ["class_id"], spread_by="item_code", how="inner"
    )
    return measured(
        aggregate_by_keys(matched_items, ["class_id", "sku"], item_count="count(*)")
    )


def build_class_rows(pending_classes: DataFrame, skus: DataFrame) -> DataFrame:
    """Build one row per pending class that has items, joining its SKUs into a space-separated, comma-free string."""
    sku_lists = collect_ordered_lists(
        skus, "class_id", order="sku", value="sku", item_count="sum"
    )
    return sku_lists.join(pending_classes, "class_id").selectExpr(
        *pending_classes.columns,
        "item_count",
        "IF(element_at(list, -1) IS NULL, NULL, replace(array_join(list, ' '), ',', ' ')) AS sku_list",
        "class_id AS class_code",
        "sha1(class_id) AS row_name",
    )


def build_sku_batches(skus: DataFrame, batch_size: int) -> DataFrame:
    """Split each class's sorted, distinct SKUs into arrays of at most ``batch_size``. Scales to any class size."""
    non_null_skus = skus.filter("sku IS NOT NULL")
    ranked_skus = with_group_positions(
        non_null_skus,
        ["class_id"],
        "sku",
        skewed_group_range_id(non_null_skus, ["class_id"], "sku"),
    )
    return collect_ordered_batches(
        ranked_skus, ["class_id"], "sku", batch_size
    ).withColumnRenamed("batch", "skus")
