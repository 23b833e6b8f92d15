"""Queries that preview the results of the jobs on the legacy, company-scoped item feed."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import legacy_items as jobs
from feedwright.operators.totals import aggregate_by_keys, union_with_source_tag
from feedwright.sinks import tables


def legacy_item_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items created from the legacy feed, with their first price, default warehouse and attribute count."""
    report = jobs.legacy_item_sync.trial(spark, data_dir)
    new_item_defaults = (
        report.changes(tables.ITEM_DEFAULT)
        .filter("NOT is_known")
        .select("item_code", "default_warehouse")
    )
    attribute_counts = aggregate_by_keys(
        report.changes(tables.ITEM_ATTRIBUTE), ["item_code"], attribute_rows="max(idx)"
    )
    return (
        report.changes(tables.ITEM)
        .join(new_item_defaults, "item_code", "left")
        .join(attribute_counts, "item_code", "left")
        .selectExpr(
            "item_code",
            "item_name",
            "item_group",
            "is_stock_item",
            "disabled",
            "stock_uom",
            "price_list",
            "first_rate",
            "default_warehouse",
            "coalesce(attribute_rows, 0) AS attribute_rows",
        )
    )


def legacy_item_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company prices upserted from the legacy feed, with their old and new rates."""
    changes = jobs.legacy_item_price_upsert.trial(spark, data_dir).changes(
        tables.ITEM_PRICE
    )
    return changes.select(
        *tables.ITEM_PRICE.key, "item_name", "old_rate", "price_list_rate", "change"
    )


def legacy_warehouse_group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item groups and company warehouses created from the legacy feed."""
    report = jobs.legacy_warehouse_group_sync.trial(spark, data_dir)
    groups = report.changes(tables.ITEM_GROUP).selectExpr(
        "item_group_name AS doc_name",
        "item_group_name AS title",
        "parent_item_group AS parent_name",
    )
    warehouses = report.changes(tables.WAREHOUSE).selectExpr(
        "warehouse_name AS doc_name",
        "title",
        "parent_warehouse AS parent_name",
        "company",
    )
    return union_with_source_tag(
        "doctype", {"Item Group": groups, "Warehouse": warehouses}
    )


def legacy_item_default_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default warehouses and price lists inserted for item-company pairs that had none."""
    defaults = jobs.legacy_item_default_insert.trial(spark, data_dir).changes(
        tables.ITEM_DEFAULT
    )
    return defaults.select(
        "item_code", "company", "row_name", "default_warehouse", "default_price_list"
    )


def legacy_item_run_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters and JSON note for each legacy feed response."""
    return (
        jobs.legacy_item_run_notes.trial(spark, data_dir)
        .inserted(tables.SYNC_NOTE)
        .drop("title")
    )


def legacy_item_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute rows of new legacy feed items, excluding companies where attributes are optional."""
    attribute_changes = jobs.legacy_item_attribute_rows.trial(spark, data_dir).changes(
        tables.ITEM_ATTRIBUTE
    )
    return attribute_changes.select(
        "item_code", "attr_name", "row_name", "attr_code", "attr_value"
    )
