"""Queries over the output of the jobs that process landed pages and responses.

The syncs run incrementally, as in production: one run processes the data landed before a cutoff, a second the rest.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank
from feedwright.jobs import landed, pages
from feedwright.jobs.job import Job
from feedwright.jobs.run import Options
from feedwright.operators.children import with_child_list
from feedwright.operators.totals import aggregate_by_keys, union_with_source_tag
from feedwright.plans import carriers, items, legacy_items, levels
from feedwright.plans.pages import with_record_numbers
from feedwright.plans.prices import PRICE_KEY_COLUMNS
from feedwright.scratch import new_scratch_path
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sinks.target import Snapshot
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import (
    CONVEYORS,
    CUSTOMERS,
    ITEMS,
    SHIPPING_METHODS,
    STORES,
    RecordList,
)
from feedwright.sources.responses import get_usable_responses
from feedwright.sources.schemas import RUN_KEY

FIRST_PAGE_CUTOFF = datetime(2025, 3, 12, 12, tzinfo=UTC)
FIRST_RESPONSE_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)


def customer_feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the parseable customer pages, numbered within each run."""
    records = _read_ingested_records(
        pages.customer_feed_file_ingest.trial(spark, data_dir).snapshot, CUSTOMERS
    )
    return records.select(*RUN_KEY, "record_no", "page_id", *CUSTOMERS.fields.values())


def shipping_feed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the parseable shipping pages, numbered across the entire feed."""
    records = _read_ingested_records(
        pages.shipping_feed_file_ingest.trial(spark, data_dir).snapshot,
        SHIPPING_METHODS,
    )
    return records.selectExpr(
        "feed_seq AS record_no", *RUN_KEY, "page_id", *SHIPPING_METHODS.fields.values()
    )


def landed_item_sync(
    spark: SparkSession, data_dir: str, first_cutoff: datetime = FIRST_PAGE_CUTOFF
) -> DataFrame:
    """Return the published name of each item in the pages, with its published rate per price list in the feed."""
    inputs, (_, snapshot) = Inputs(spark, data_dir), _run_in_two_increments(
        landed.landed_item_sync, spark, data_dir, first_cutoff
    )
    rates = aggregate_by_keys(
        snapshot.read(tables.ITEM_PRICE),
        PRICE_KEY_COLUMNS,
        price_list_rate="max(price_list_rate)",
    )
    feed_prices = snapshot.read_by_key(tables.PAGE_PRICE_SOURCE).join(
        rates, list(PRICE_KEY_COLUMNS)
    )
    inserted_items = snapshot.read_by_key(tables.PAGE_ITEM_SOURCE).selectExpr(
        "item_code", "true AS is_inserted"
    )
    feed_items = items.select_item_rows(
        snapshot.read(tables.PAGE_TABLES[ITEMS.name].records)
    ).distinct()
    enriched_items = feed_items.join(
        snapshot.read_by_key(tables.ITEM, inputs), "item_code"
    ).join(inserted_items, "item_code", "left")
    return enriched_items.join(feed_prices, "item_code", "left").selectExpr(
        "item_code",
        "coalesce(price_list, '') AS price_list",
        "item_name",
        "is_inserted IS TRUE AS item_is_new",
        "price_list_rate",
        "first_at IS NOT NULL AS price_is_new",
    )


def landed_customer_sync(
    spark: SparkSession, data_dir: str, first_cutoff: datetime = FIRST_PAGE_CUTOFF
) -> DataFrame:
    """Return all published customers with their shipping methods, flagging those inserted from the pages."""
    _, snapshot = _run_in_two_increments(
        landed.landed_customer_sync, spark, data_dir, first_cutoff
    )
    inserted_customers = snapshot.read(tables.PAGE_CUSTOMER_SOURCE).selectExpr(
        "customer_number", "true AS is_inserted"
    )
    all_customers = snapshot.read(tables.CUSTOMER).join(
        inserted_customers, "customer_number", "left"
    )
    flagged_customers = all_customers.selectExpr(
        "customer_number", "customer_name", "is_inserted IS TRUE AS is_new"
    )
    methods = snapshot.read(tables.CUSTOMER_SHIPPING_METHOD)
    return with_child_list(
        flagged_customers,
        methods,
        "customer_number",
        "shipping_methods",
        "shipping_method",
    )


def incremental_response_sync(
    spark: SparkSession, data_dir: str, first_cutoff: datetime = FIRST_RESPONSE_CUTOFF
) -> DataFrame:
    """Return the published value of each level, price, weekday, store and customer in the responses.

    The ``first_call`` column holds the number of the run in which the key first appeared.
    """
    inputs = Inputs(spark, data_dir)
    first_snapshot, final_snapshot = _run_in_two_increments(
        landed.incremental_response_sync, spark, data_dir, first_cutoff
    )

    def read_values(
        table: Table,
        name_expr: str,
        detail_expr: str,
        amount_expr: str = "NULL",
        flag_expr: str = "NULL",
    ) -> DataFrame:
        df = final_snapshot.read(table).selectExpr(
            name_expr, detail_expr, f"double({amount_expr})", f"boolean({flag_expr})"
        )
        return df.toDF("doc_name", "detail", "amount", "flag")

    values_by_target = {
        "Level": read_values(
            tables.DISCOUNT_LEVEL,
            *levels.LEVEL_KEY_COLUMNS,
            amount_expr="discount_percentage",
        ),
        "Item Price": read_values(
            tables.ITEM_PRICE, *PRICE_KEY_COLUMNS, amount_expr="price_list_rate"
        ),
        "Schedule": read_values(
            tables.WEEKLY_SCHEDULE, "shipment_method", "week_day", flag_expr="enabled"
        ),
        "Store": read_values(tables.STORE, "store_id", "''", flag_expr="is_deleted"),
        "Customer": read_values(
            tables.CUSTOMER, "customer_number", "''", flag_expr="disabled"
        ),
    }
    join_keys = ["target", "doc_name", "detail"]
    keys_per_run = union_with_source_tag(
        "call_no",
        {
            "1": _extract_feed_keys(first_snapshot, inputs),
            "2": _extract_feed_keys(final_snapshot, inputs),
        },
    )
    current_values = aggregate_by_keys(
        union_with_source_tag("target", values_by_target),
        join_keys,
        amount="max(amount)",
        flag="bool_or(flag)",
    )
    return current_values.join(
        aggregate_by_keys(keys_per_run, join_keys, first_call="min(int(call_no))"),
        join_keys,
    )


def _read_ingested_records(snapshot: Snapshot, record_list: RecordList) -> DataFrame:
    page_tables = tables.PAGE_TABLES[record_list.name]
    return with_record_numbers(
        snapshot.read(page_tables.records), snapshot.read(page_tables.log)
    )


def _run_in_two_increments(
    job: Job, spark: SparkSession, input_dir: str, first_cutoff: datetime
) -> list[Snapshot]:
    target_dir = new_scratch_path(spark, job.name)
    return [
        job(
            spark, input_dir, target_dir, options=Options(landed_before=cutoff)
        ).snapshot
        for cutoff in (first_cutoff, None)
    ]


def _extract_feed_keys(snapshot: Snapshot, inputs: Inputs) -> DataFrame:
    """Return the keys found in the responses parsed as of this snapshot."""
    responses = snapshot.read(tables.PARSED_RESPONSE)
    valid_levels = levels.extract_level_records(
        responses, snapshot.read(tables.CUSTOMER_GROUP, inputs)
    ).filter("reason IS NULL")
    feed_prices = legacy_items.extract_legacy_records(
        responses, inputs.master_setups
    ).filter("has_complete_setup AND rate IS NOT NULL")
    weekdays = carriers.aggregate_weekday_records(
        CONVEYORS.unwrap(get_usable_responses(responses, CONVEYORS))
    )
    stores = STORES.unwrap(get_usable_responses(responses, STORES)).filter(
        all_non_blank("store_id")
    )
    keys_by_target = {
        "Level": valid_levels.select(*levels.LEVEL_KEY_COLUMNS),
        "Item Price": items.select_item_rows(feed_prices, "price_list"),
        "Schedule": weekdays.select("shipment_method", "week_day"),
        "Store": stores.select("store_id", F.lit("")),
        "Customer": snapshot.read(tables.LEGACY_CUSTOMER_SOURCE).select(
            "customer_number", F.lit("")
        ),
    }
    return union_with_source_tag(
        "target",
        {name: df.toDF("doc_name", "detail") for name, df in keys_by_target.items()},
    )
