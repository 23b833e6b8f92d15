"""Storefront queries: catalog, stock levels, facets and order lines."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import chains, export, outputs
from feedwright.jobs.customers import customer_sync
from feedwright.jobs.discounts import class_sync
from feedwright.jobs.quotes import QUOTE_COLUMNS, quote_orders
from feedwright.operators.totals import union_with_source_tag
from feedwright.plans import attributes, items, orders, prices, stock
from feedwright.scratch import new_scratch_path
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs


def storefront_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellable catalog: every enabled item in each of its price lists, with rate, pack and stock."""
    return (
        outputs.storefront_catalog.trial(spark, data_dir)
        .table(tables.CATALOG)
        .drop("list_folder")
    )


def attribute_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by item group, attribute and attribute code for the storefront's facet filters."""
    return attributes.compute_facet_counts(Inputs(spark, data_dir).item_master)


def item_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the item group hierarchy: each group's depth, whether it is orphaned or cyclic, and its subtree's items."""
    inputs = Inputs(spark, data_dir)
    return items.compute_group_rollup(
        tables.ITEM_GROUP.seed(inputs), inputs.item_master
    )


def stock_check_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item requested in each stock check, with quantities summed from that check's response."""
    return stock.aggregate_stock_checks(Inputs(spark, data_dir).erp_responses)


def item_stock_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored item with the quantities and timestamp of its latest stock check."""
    inputs = Inputs(spark, data_dir)
    catalog = inputs.item_master.select("item_code", "item_name")
    return stock.with_stock(catalog, stock.get_latest_stock(inputs.erp_responses))


def order_line_stock_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its own stock quantities, falling back to its item's latest stock check."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.order_lines.select(
        "line_id", "order_id", "item_code", *stock.QUANTITY_COLUMNS
    )
    return stock.with_stock(
        lines, stock.get_latest_stock(inputs.erp_responses), row_id="line_id"
    ).drop("checked_at")


def order_line_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the title and color of its confirmation status."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.order_lines.select(
        "line_id", "order_id", "line_number", "confirm_status"
    )
    return orders.with_status(lines, inputs.documents("Confirm Status"))


def order_line_net_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each order line from the customer's price list, less the customer group's discount on the item class."""
    inputs = Inputs(spark, data_dir)
    priced_lines = orders.with_net_price(
        inputs.order_lines,
        inputs.customer_master,
        inputs.documents("Setting"),
        inputs.item_prices,
        inputs.item_master,
        inputs.discount_levels,
    )
    return priced_lines.select(
        "line_id", "price_list", "list_rate", "discount_percentage", "net_amount"
    )


def order_line_feed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with the ERP feed price in the customer's price list as of the order date."""
    inputs = Inputs(spark, data_dir)
    feed_prices = prices.select_run_offers(inputs.item_feed, inputs.master_setups)
    priced_lines = orders.with_feed_price(
        inputs.order_lines, inputs.customer_master, feed_prices
    )
    return priced_lines.select("line_id", "price_list", "feed_rate", "price_date")


def synced_order_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, price and stock-check each order line using the output of the item, customer, level and stock syncs."""
    inputs = Inputs(spark, data_dir)
    snapshot = chains.order_data_refresh.trial(spark, data_dir).snapshot
    return quote_orders(snapshot, inputs, inputs.order_lines).select(
        "line_id", *QUOTE_COLUMNS
    )


def master_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer and class syncs, then export and list every item, price, level, customer document and class."""
    target_dir = new_scratch_path(spark, "target")
    output_dir = new_scratch_path(spark, "export")
    customer_sync(spark, data_dir, target_dir)
    export.export_master_data(
        class_sync(spark, data_dir, target_dir).snapshot,
        Inputs(spark, data_dir),
        output_dir,
    )
    exported_inputs = Inputs(spark, export.get_latest_export_dir(spark, output_dir))

    def summarize_table(
        table_name: str,
        name_col: str,
        parent_col: str,
        content_col: str,
        *array_cols: str,
    ) -> DataFrame:
        child_count_expr = " + ".join(
            ["0L", *(f"size({array_col})" for array_col in array_cols)]
        )
        df = spark.read.parquet(exported_inputs.path_of(table_name)).selectExpr(
            name_col, parent_col, content_col, child_count_expr
        )
        return df.toDF("doc_name", "belongs_to", "content", "child_rows")

    return union_with_source_tag(
        "doctype",
        {
            "Item": summarize_table(
                "item_master",
                "item_code",
                "item_group",
                "item_name",
                "uoms",
                "item_attributes",
                "item_defaults",
            ),
            "Item Price": summarize_table(
                "item_prices", "price_name", "item_code", "price_list"
            ),
            "Level": summarize_table(
                "discount_levels", "level_key", "id_level", "group_type"
            ),
            "Customer": summarize_table(
                "customer_master",
                "customer_number",
                "customer_group",
                "customer_name",
                "shipping_methods",
            ),
            "Address": summarize_table(
                "address", "address_name", "customer_number", "address_line1"
            ),
            "Contact": summarize_table(
                "contact", "contact_name", "customer_number", "first_name"
            ),
            "Contact Email": summarize_table(
                "contact_email", "row_name", "parent_name", "email_id"
            ),
            "Link": summarize_table("link", "row_name", "parent_name", "link_name"),
            "Class Sync": summarize_table(
                "item_class", "class_id", "id_level", "sku_list"
            ),
        },
    )
