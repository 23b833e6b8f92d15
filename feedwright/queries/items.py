"""Dry runs of the item jobs."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import backlog, export
from feedwright.jobs import items as jobs
from feedwright.operators.totals import (
    aggregate_by_keys,
    union_with_source_tag,
    sum_counters_by_key,
)
from feedwright.plans import attributes, items, price_lists, units
from feedwright.scratch import new_scratch_path
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sinks.target import Target
from feedwright.sources.inputs import Inputs


def item_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit, group, price list, item, conversion and price that the item sync inserts or updates."""
    report = jobs.item_sync.trial(spark, data_dir)

    def select_changes(
        table: Table, doc_name: str, detail: str = "''", change: str = "'insert'"
    ) -> DataFrame:
        return report.changes(table).selectExpr(
            f"{doc_name} AS doc_name", f"{detail} AS detail", f"{change} AS change"
        )

    return union_with_source_tag(
        "target",
        {
            "UOM": select_changes(tables.UOM, "uom_name"),
            "Item Group": select_changes(tables.ITEM_GROUP, "item_group_name"),
            "Price List": select_changes(tables.PRICE_LIST, "price_list"),
            "Item": select_changes(tables.ITEM, "item_code"),
            "UOM Conversion": select_changes(
                tables.UOM_CONVERSION, "item_code", "upper(uom)"
            ),
            "Item Price": select_changes(
                tables.ITEM_PRICE, "item_code", "price_list", "change"
            ).distinct(),
        },
    )


def nightly_item_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters logged by the scheduled item sync for each run date and active setup."""
    run_log = jobs.nightly_item_sync.trial(spark, data_dir).table(tables.ITEM_RUN_LOG)
    return run_log.drop("is_price_list_new", "is_sync", "is_complete", "sync_date")


def item_sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the backlog job, then return the item and price row counts published per run date.

    The failure is injected after the second run date (or the only one) is written but before it is published.
    """
    target = Target(spark, new_scratch_path(spark, "item_backlog"))
    failure_dates = backlog.get_pending_nights(spark, data_dir, target)[:2][-1:]

    def inject_failure(run_date: date) -> None:
        if run_date in failure_dates:
            raise InterruptedError(f"Stopped before {run_date} was published.")

    with suppress(InterruptedError):
        backlog.item_backlog(
            spark, data_dir, target.folder, before_publish=inject_failure
        )
    backlog.item_backlog(spark, data_dir, target.folder, restart=True)

    row_counts = (
        backlog.get_published_row_counts(target, table).withColumnRenamed(
            "rows", column
        )
        for table, column in (
            (tables.ITEM, "item_rows"),
            (tables.ITEM_PRICE, "price_rows"),
        )
    )
    return sum_counters_by_key(["run_date"], *row_counts)


def item_master_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items after inserting the new ones, in the ``item_master`` schema without ``modified``."""
    snapshot = jobs.item_insert.trial(spark, data_dir).snapshot
    return export.build_stored_table(
        snapshot, Inputs(spark, data_dir), "item_master"
    ).drop("modified")


def item_description_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored item's text fields after the description sync, flagging the changed items."""
    synced = jobs.item_description_sync.trial(spark, data_dir).annotated(tables.ITEM)
    return synced.selectExpr("item_code", *items.TEXT_FIELDS, "is_changed AS changed")


def item_price_group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored item's price group before and after the price group sync."""
    synced = jobs.item_price_group_sync.trial(spark, data_dir).annotated(tables.ITEM)
    old_group_expr = "IF(is_changed, old_price_group, price_group) AS old_price_group"
    return synced.selectExpr(
        "item_code", old_group_expr, "price_group", "is_changed AS changed"
    )


def attribute_code_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item attribute with its name and code after the attribute sync."""
    synced = jobs.attribute_code_sync.trial(spark, data_dir).table(
        tables.ITEM_ATTRIBUTE
    )
    return synced.select("item_code", "idx", "attr_name", "attr_value", "code_id")


def uom_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all units after inserting those from the feed, flagging the new ones."""
    synced = jobs.uom_sync.trial(spark, data_dir).annotated(tables.UOM)
    return synced.selectExpr("uom_name", "is_changed AS is_new")


def item_group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item groups inserted for the feed's warehouses."""
    return jobs.item_group_sync.trial(spark, data_dir).inserted(tables.ITEM_GROUP)


def price_list_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each required price list with its currency, whether it is new, and how many setups require it."""
    synced = jobs.price_list_sync.trial(spark, data_dir).annotated(tables.PRICE_LIST)
    required_lists = price_lists.build_required_price_lists(
        Inputs(spark, data_dir).master_setups
    )
    setup_counts = aggregate_by_keys(required_lists, ["price_list"], setups="count(*)")
    return setup_counts.join(synced, "price_list").selectExpr(
        "price_list", "currency", "is_changed AS is_new", "setups"
    )


def item_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted items, built from the first feed row of each item missing from the storefront."""
    return (
        jobs.item_insert.trial(spark, data_dir)
        .inserted(tables.ITEM)
        .drop("hub_sync_id")
    )


def item_conversion_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pack and base unit conversions inserted for new items."""
    conversions = jobs.item_insert.trial(spark, data_dir).changes(tables.UOM_CONVERSION)
    return conversions.select("item_code", "uom", "row_name", "conversion_factor")


def item_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category attributes from each new item's first feed row. The item sync does not persist them."""
    inputs = Inputs(spark, data_dir)
    source_rows = items.select_new_item_sources(
        inputs.item_feed, inputs.item_master, attributes.ATTRIBUTE_FIELDS
    )
    return attributes.attribute_rows(source_rows).select(
        "item_code", "attr_name", "row_name", "attr_code", "attr_value"
    )


def item_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price table after upserting the feed's offers, with the change type of each row."""
    synced = jobs.item_price_upsert.trial(spark, data_dir).annotated(tables.ITEM_PRICE)
    return synced.selectExpr(
        *tables.ITEM_PRICE.key,
        "item_name",
        "item_description",
        "price_list_rate",
        "valid_from",
        "coalesce(change, 'keep') AS change",
    )


def pack_factor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's pack factor before and after upserting the feed's pack sizes."""
    synced = jobs.pack_factor_upsert.trial(spark, data_dir).annotated(
        tables.UOM_CONVERSION
    )
    factors = synced.selectExpr(
        "item_code",
        "IF(is_changed, old_factor, conversion_factor) AS old_factor",
        "conversion_factor",
        "coalesce(change, 'keep') AS change",
        "uom",
        "idx",
    )
    return units.select_pack_conversions(factors).drop("uom", "idx")
