"""Integrity checks that validate the stored tables against the storefront's schema constraints."""

from pyspark.sql import DataFrame

from feedwright.functions.text import is_blank
from feedwright.operators.children import child_rows
from feedwright.operators.constraints import (
    find_foreign_key_violations,
    find_disallowed_values,
    find_duplicate_keys,
)
from feedwright.operators.totals import union_with_source_tag
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import WEEK_DAYS

YES_NO_OPTIONS = ("Yes", "No")


def find_missing_fields(inputs: Inputs) -> DataFrame:
    """Return the documents and child rows missing a required field. ``idx`` is 0 for the document itself."""
    setups = inputs.master_setups.selectExpr("*", "master_name AS doc_name", "0 AS idx")
    schedule = _read_schedule_entries(inputs)
    shipping_methods = child_rows(
        inputs.customer_master,
        ["customer_number AS doc_name"],
        "shipping_methods",
        "entry",
    )
    violations = {
        "setup_store_main": setups.filter(is_blank("store_main")),
        "schedule_day": schedule.filter(is_blank("week_day")),
        "schedule_enabled": schedule.filter("enabled IS NULL"),
        "customer_shipping_method": shipping_methods.filter(is_blank("entry")),
    }
    return union_with_source_tag(
        "rule_name",
        {name: df.select("doc_name", "idx") for name, df in violations.items()},
    )


def duplicate_keys(inputs: Inputs) -> DataFrame:
    """Return the unique and natural keys that occur more than once."""
    return find_duplicate_keys(
        {
            "item_hub_sync_id": inputs.item_master.select("hub_sync_id"),
            "item_unit": inputs.item_master.selectExpr(
                "item_code", "explode(uoms.uom) AS uom"
            ),
            "item_price": inputs.item_prices.select("item_code", "price_list"),
            "discount_level": inputs.discount_levels.select("id_level", "group_type"),
            "schedule_day": _read_schedule_entries(inputs).select(
                "doc_name", "week_day"
            ),
        }
    )


def find_invalid_options(inputs: Inputs) -> DataFrame:
    """Return the values that are not among their field's allowed options."""
    return find_disallowed_values(
        {
            "schedule_day": (
                _read_schedule_entries(inputs).select("week_day"),
                WEEK_DAYS,
            ),
            "customer_on_hold": (
                inputs.customer_feed.select("on_hold"),
                YES_NO_OPTIONS,
            ),
            "customer_inactive": (
                inputs.customer_feed.select("inactive"),
                YES_NO_OPTIONS,
            ),
        }
    )


def find_broken_links(inputs: Inputs) -> DataFrame:
    """Return the foreign keys whose target does not exist. Soft-deleted and disabled targets count as existing."""
    order_lines = inputs.order_lines
    doctypes = ("Confirm Status", "Shipping Type", "Store", "Item Group")
    return find_foreign_key_violations(
        {
            "line_status": (order_lines.select("confirm_status"), "Confirm Status"),
            "line_shipping_type": (
                order_lines.select("shipping_type"),
                "Shipping Type",
            ),
            "line_item": (order_lines.select("item_code"), "Item"),
            "line_customer": (order_lines.select("customer_number"), "Customer"),
            "customer_method": (
                inputs.customer_master.selectExpr("explode(shipping_methods)"),
                "Shipping Type",
            ),
            "setup_store": (
                inputs.master_setups.selectExpr("explode(store_secondary)"),
                "Store",
            ),
            "price_item": (inputs.item_prices.select("item_code"), "Item"),
            "item_group": (inputs.item_master.select("item_group"), "Item Group"),
        },
        targets={
            "Item": inputs.item_master.select("item_code"),
            "Customer": inputs.customer_master.select("customer_number"),
            **{
                doctype: inputs.documents(doctype).select("doc_name")
                for doctype in doctypes
            },
        },
    )


def _read_schedule_entries(inputs: Inputs) -> DataFrame:
    return child_rows(
        inputs.documents("Shipping Type"), ["doc_name"], "weekly_schedule"
    )
