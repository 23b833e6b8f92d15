"""Queries over the target tables after a stream has processed all available data in an input directory.

Each function resumes the stream in ``target_dir`` if given, and otherwise starts from a new scratch target.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.children import collect_child_lists
from feedwright.operators.lookup import lookup
from feedwright.operators.totals import union_with_source_tag
from feedwright.plans.items import TEXT_FIELDS
from feedwright.plans.levels import LEVEL_KEY_COLUMNS, with_is_new
from feedwright.plans.prices import PRICE_KEY_COLUMNS
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs
from feedwright.streaming import customers, items, responses


def item_insert_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the items inserted by the stream, each with its source feed row and feed row count."""
    target = items.item_insert_stream(spark, data_dir, target_dir)
    inserted_items = target.read(tables.ITEM_SOURCE).join(
        target.read(tables.ITEM), "item_code"
    )
    return inserted_items.selectExpr(
        "item_code",
        "feed_seq AS first_seq",
        "item_name",
        "item_group",
        "sku",
        "item_class",
        "feed_rows",
    )


def item_price_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the full price table, with the date of the feed run that supplied each rate."""
    target = items.item_price_stream(spark, data_dir, target_dir)
    prices = target.read(tables.ITEM_PRICE, Inputs(spark, data_dir))
    prices_with_source = lookup(
        prices,
        target.read(tables.PRICE_SOURCE),
        PRICE_KEY_COLUMNS,
        spread_by="price_name",
    )
    return prices_with_source.selectExpr(
        *tables.ITEM_PRICE.key, "price_list_rate", "run_date AS synced_on"
    )


def item_description_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the text fields of every stored item, with their source feed row."""
    target = items.item_description_stream(spark, data_dir, target_dir)
    stored_items = target.read(tables.ITEM, Inputs(spark, data_dir))
    items_with_source = stored_items.join(
        target.read(tables.TEXT_SOURCE), "item_code", "left"
    )
    return items_with_source.selectExpr(
        "item_code", *TEXT_FIELDS, "feed_seq AS source_seq"
    )


def customer_insert_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the customers, addresses and contacts inserted by the stream, each with its source feed row."""
    target = customers.customer_insert_stream(spark, data_dir, target_dir)
    documents = {
        "Customer": target.read(tables.CUSTOMER).selectExpr(
            "customer_number", "customer_name AS label"
        ),
        "Address": target.read(tables.ADDRESS).selectExpr(
            "customer_number", "address_line1 AS label"
        ),
        "Contact": target.read(tables.CONTACT).selectExpr(
            "customer_number", "first_name AS label"
        ),
    }
    inserted_documents = union_with_source_tag("doctype", documents).join(
        target.read(tables.CUSTOMER_SOURCE), "customer_number"
    )
    return inserted_documents.selectExpr(
        "customer_number", "doctype", "label", "feed_seq AS source_seq"
    )


def customer_shipping_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the shipping method lists replaced by the stream, each with its first and last source feed row."""
    target = customers.customer_shipping_stream(spark, data_dir, target_dir)
    feed_methods = target.read(tables.CUSTOMER_SHIPPING_METHOD).filter(
        "feed_seq IS NOT NULL"
    )
    methods_with_seq = feed_methods.selectExpr(
        "*", "feed_seq AS first_seq", "feed_seq AS last_seq"
    )
    return collect_child_lists(
        methods_with_seq,
        "customer_number",
        "shipping_methods",
        "shipping_method",
        first_seq="min",
        last_seq="max",
    )


def level_upsert_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the discount levels upserted by the stream, each with its latest source response and record count."""
    feed_levels = responses.level_upsert_stream(spark, data_dir, target_dir).read(
        tables.LEVEL_SOURCE
    )
    return with_is_new(feed_levels, Inputs(spark, data_dir).discount_levels).selectExpr(
        *LEVEL_KEY_COLUMNS,
        "currency",
        "discount AS discount_percentage",
        "last_at.response_id AS last_response_id",
        "is_new",
        "record_count",
    )


def stock_level_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the stock table, which holds each item's quantities from its latest stock check."""
    return responses.stock_level_stream(spark, data_dir, target_dir).read(
        tables.STOCK_LEVEL
    )


def response_health_stream(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return ERP call counts per endpoint and hour, including failures by cause and late-arriving responses."""
    return responses.response_health_stream(spark, data_dir, target_dir).read(
        tables.RESPONSE_HEALTH
    )
