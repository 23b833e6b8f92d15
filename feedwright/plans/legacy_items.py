"""Transformations for the legacy item feed, which arrives as raw responses and has company-specific prices."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import (
    add_company_suffix,
    row_name,
    strip_company_suffix,
)
from feedwright.functions.text import (
    first_non_blank,
    is_blank,
    all_non_blank,
    is_garbled_number,
    null_to_empty,
    to_number,
)
from feedwright.operators.dedupe import keep_first_per_key
from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import skewed_group_range_id, with_group_positions
from feedwright.operators.totals import aggregate_by_keys, sum_counters_by_key
from feedwright.plans import items as item_plans
from feedwright.plans.attributes import ATTRIBUTE_FIELDS
from feedwright.plans.price_lists import is_complete_setup
from feedwright.plans.prices import PRICE_KEY_COLUMNS, compute_upsert_counts
from feedwright.sources.record_lists import LEGACY_ITEMS
from feedwright.sources.responses import RECORD_ORDER, get_usable_responses

# Fallback group for items with no class or warehouse, and the root of each company's warehouse hierarchy.
DEFAULT_ITEM_GROUP = "Products"
ROOT_WAREHOUSE = "All Warehouses"
# Run note title, formatted with the run timestamp, main store and setup name.
NOTE_TITLE_TEMPLATE = "Sync auto %s %s master_setup id: %s"

SOURCE_FIELDS = (
    "description",
    "base_unit",
    "mul_cant",
    "warehouse",
    "item_class",
    "price_list",
    "rate",
    "attributes_optional",
    *ATTRIBUTE_FIELDS,
)


def extract_legacy_records(responses: DataFrame, setups: DataFrame) -> DataFrame:
    """Extract records from usable responses, using the item feed's column names and adding setup fields.

    ``is_classed`` is true if the response's first record has a class, in which case the ERP sends item groups
    as classes along with real warehouses. ``rate`` is the numeric price, with 0 replaced by 1 so no item is free.
    """
    company_setups = setups.filter(is_complete_setup()).select(
        "master_name",
        "company",
        "company_abbr",
        "attributes_optional",
        "store_main",
        add_company_suffix("price_level").alias("price_list"),
    )
    usable_responses = get_usable_responses(responses, LEGACY_ITEMS)
    enriched_responses = lookup(
        usable_responses, company_setups, ["master_name"], spread_by="response_id"
    )
    records = LEGACY_ITEMS.unwrap(
        enriched_responses.withColumn(
            "is_classed", all_non_blank(f"get({LEGACY_ITEMS.key}, 0).Clase")
        )
    )
    return records.withColumn("amount", to_number("price")).selectExpr(
        "*",
        "price_list IS NOT NULL AS has_complete_setup",
        "IF(amount = 0, 1D, amount) AS rate",
        "IF(is_classed, item_class, warehouse) AS group_name",
    )


def reject_reason() -> Column:
    """Return a record's rejection reason, or null if it is valid. A record with a bad price still creates its item."""
    return (
        F.when(~F.col("has_complete_setup"), "incomplete_setup")
        .when(is_blank("id_item"), "blank_id")
        .when(is_garbled_number("price"), "bad_price")
    )


def build_new_warehouses(records: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build a leaf warehouse under the company's root for each missing warehouse in ``is_classed`` responses."""
    candidates = records.filter(
        F.col("is_classed") & all_non_blank("warehouse")
    ).select(
        *RECORD_ORDER,
        "company",
        strip_company_suffix("warehouse").alias("title"),
        add_company_suffix(strip_company_suffix("warehouse")).alias("warehouse_name"),
        add_company_suffix(F.lit(ROOT_WAREHOUSE)).alias("parent_warehouse"),
        F.lit(False).alias("is_group"),
    )
    return keep_first_per_key(candidates, ["warehouse_name"], RECORD_ORDER).join(
        warehouses, "warehouse_name", "left_anti"
    )


def item_rows(sources: DataFrame) -> DataFrame:
    """Build new item rows. This feed uses the class as the item group and has no SKUs, price groups or text fields."""
    items = item_plans.item_rows(
        sources, first_non_blank("item_class", "warehouse", default=DEFAULT_ITEM_GROUP)
    )
    null_columns = dict.fromkeys(
        ("sku", "item_class", "price_group", *item_plans.TEXT_FIELDS), F.lit(None)
    )
    return items.withColumns(null_columns).withColumnRenamed("rate", "first_rate")


def select_winning_offers(records: DataFrame, today: date) -> DataFrame:
    """Return the first rate in the latest priced response, and the earliest name, per item and company price list."""
    offers = item_plans.select_item_rows(
        records, *RECORD_ORDER, "price_list", "rate", "description"
    )
    return aggregate_by_keys(
        offers.filter("rate IS NOT NULL"),
        PRICE_KEY_COLUMNS,
        rate="max_by(rate, struct(response_id, -position))",
        last_response="max(response_id)",
        first_name="min_by(description, struct(response_id, position))",
    ).withColumn("first_date", F.lit(today))


def aggregate_response_items(records: DataFrame, new_sources: DataFrame) -> DataFrame:
    """Aggregate records by response and item code, including blank codes, and flag items that already existed."""
    response_items = aggregate_by_keys(
        records.withColumn("item_code", null_to_empty("id_item")),
        ["response_id", "item_code", "company", "company_abbr", "price_list"],
        record_count="count(*)",
        unpriced="count_if(NOT coalesce(amount > 0, false))",
        warehouse="min_by(warehouse, position)",
        item_class="min_by(item_class, position)",
        rate="min_by(rate, position) FILTER (WHERE rate IS NOT NULL)",
    )
    new_items = new_sources.selectExpr("response_id", "item_code", "false AS is_known")
    return response_items.join(new_items, ["response_id", "item_code"], "left").fillna(
        {"is_known": True}
    )


def build_new_item_defaults(
    response_items: DataFrame, defaults: DataFrame
) -> DataFrame:
    """Build missing warehouse and price list defaults per item and company from ``aggregate_response_items`` output."""
    key_columns = ["item_code", "company"]
    is_eligible = all_non_blank("item_code", "warehouse") & (
        F.col("is_known") | all_non_blank("item_class")
    )
    candidates = response_items.filter(is_eligible).select(
        *key_columns,
        "response_id",
        "is_known",
        row_name("item_code", "warehouse", "company_abbr").alias("row_name"),
        add_company_suffix("warehouse").alias("default_warehouse"),
        F.col("price_list").alias("default_price_list"),
    )
    missing_defaults = keep_first_per_key(
        candidates, key_columns, ["response_id"]
    ).join(defaults, key_columns, "left_anti")
    return missing_defaults.selectExpr(
        "*", "NULL AS idx", "'item_defaults' AS parentfield", "'Item' AS parenttype"
    )


def compute_response_counters(
    response_items: DataFrame, added_defaults: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count each response's changes as if applied sequentially. Handles skew from items present in every response."""
    offers = response_items.filter("item_code <> '' AND rate IS NOT NULL").select(
        *PRICE_KEY_COLUMNS, "response_id", "rate", "is_known"
    )
    range_id = skewed_group_range_id(offers, PRICE_KEY_COLUMNS, "response_id")
    sequenced_offers = with_group_positions(
        offers, PRICE_KEY_COLUMNS, "response_id", range_id, carry=["rate"]
    ).drop("position", "group_size")
    upsert_counts = compute_upsert_counts(
        sequenced_offers, prices, spread_by="response_id"
    ).filter("is_known")
    return sum_counters_by_key(
        ["response_id"],
        response_items.selectExpr(
            "response_id",
            "record_count AS count_items",
            "record_count - 1 AS item_duplicate",
            "int(NOT is_known) AS item_add",
            "int(NOT is_known) AS item_price_add",
            "unpriced AS item_price_zero",
        ),
        upsert_counts.selectExpr(
            "response_id",
            "rows_updated AS item_price_update",
            "rows_added AS insert_item_price",
        ),
        added_defaults.filter("is_known").selectExpr(
            "response_id", "1 AS insert_default_item_price"
        ),
    )


def build_run_notes(
    records: DataFrame, counters: DataFrame, price_lists: DataFrame, run_at: datetime
) -> DataFrame:
    """Return each response's counters both as columns and as a JSON ``note`` with a ``title``."""
    responses = records.filter("position = 1").select(
        "response_id", "master_name", "store_main", "price_list"
    )
    new_price_list_responses = (
        aggregate_by_keys(responses, ["price_list"], response_id="min(response_id)")
        .join(price_lists, "price_list", "left_anti")
        .selectExpr("response_id", "true AS is_price_list_new")
    )
    note_fields = ", ".join(
        ["true AS is_sync", "is_price_list_new", *counters.columns[1:]]
    )
    title = F.format_string(
        NOTE_TITLE_TEMPLATE,
        F.lit(f"{run_at:%Y-%m-%d %H:%M:%S}"),
        null_to_empty("store_main"),
        "master_name",
    )
    return (
        counters.join(responses, "response_id")
        .join(new_price_list_responses, "response_id", "left")
        .fillna({"is_price_list_new": False})
        .withColumns(
            {"title": title, "note": F.expr(f"to_json(struct({note_fields}))")}
        )
    )
