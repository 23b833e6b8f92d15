"""Derive store changes and setup form options from the ERP's configuration responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import label
from feedwright.functions.text import all_non_blank
from feedwright.operators.dedupe import keep_last_per_key
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys, union_all
from feedwright.sources.record_lists import (
    CONFIG_LISTS,
    CUSTOMER_CLASSES,
    ORDER_TYPES,
    PRICE_LEVELS,
    STORES,
)
from feedwright.sources.responses import get_usable_responses

# Maps each option list of the setup form to the response record list that populates it.
OPTION_LISTS = {
    "stores": STORES,
    "prices_levels": PRICE_LEVELS,
    "orders_ids": ORDER_TYPES,
    "customers_class": CUSTOMER_CLASSES,
}


def compute_store_changes(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Return new stores and existing stores whose ``is_deleted`` flag changes. Existing names are never updated.

    Every response with a store list is a full snapshot, so a store is soft-deleted if and only if it is missing
    from the latest one. Failed responses are not snapshots and never cause deletes.
    """
    snapshots = get_usable_responses(responses, STORES).filter(
        f"{STORES.key} IS NOT NULL"
    )
    # Append a null record so that empty snapshots still produce a row, avoiding a second scan of the response bodies.
    feed_stores = measured(
        aggregate_by_keys(
            STORES.unwrap(
                snapshots.withColumn(STORES.key, F.expr(f"{STORES.key} || array(NULL)"))
            ),
            ["store_id"],
            fed_name="min_by(store_name, struct(response_id, position))",
            last_listed="max(response_id)",
        )
    )
    is_deleted = "IF(last_snapshot IS NULL, was_deleted IS TRUE, NOT last_listed <=> last_snapshot)"
    feed_label = label("store_id", "fed_name")
    is_new = F.expr("is_stored IS NULL")
    return (
        stores.selectExpr("*", "true AS is_stored", "is_deleted AS was_deleted")
        .join(feed_stores.filter(all_non_blank("store_id")), "store_id", "full")
        .withColumn("last_snapshot", feed_stores.agg(F.max("last_listed")).scalar())
        .withColumns(
            {
                "change": F.when(is_new, "insert").otherwise("update"),
                "store_name": F.when(is_new, F.col("fed_name")).otherwise(
                    F.col("store_name")
                ),
                "store_description": F.when(is_new, feed_label).otherwise(
                    F.col("store_description")
                ),
                "is_deleted": F.expr(is_deleted),
            }
        )
        .filter("NOT is_deleted <=> was_deleted")
    )


def extract_form_options(responses: DataFrame) -> DataFrame:
    """Extract the labels of the four option lists from each setup's latest usable configuration response."""
    latest = keep_last_per_key(
        get_usable_responses(responses, *CONFIG_LISTS), ["master_name"], ["response_id"]
    )
    return union_all(
        record_list.unwrap(latest).select(
            "master_name",
            F.lit(name).alias("option_list"),
            F.col("position").alias("idx"),
            label(*record_list.fields.values()).alias("label"),
        )
        for name, record_list in OPTION_LISTS.items()
    )
