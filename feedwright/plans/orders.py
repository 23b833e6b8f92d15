"""Enrich order lines with synced master data, without dropping or duplicating rows."""

from pyspark.sql import DataFrame

from feedwright.functions.text import first_non_blank, all_non_blank
from feedwright.functions.time import utc_date
from feedwright.operators.asof import as_of_join
from feedwright.operators.lookup import lookup
from feedwright.operators.totals import aggregate_by_keys
from feedwright.plans.levels import LEVEL_KEY_COLUMNS
from feedwright.plans.price_lists import effective_price_list
from feedwright.plans.prices import PRICE_KEY_COLUMNS, get_current_rates


def with_status(lines: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the title and colour of each line's confirmation status, and an ``is_known`` flag for matched statuses."""
    status_lookup = statuses.filter(all_non_blank("doc_name")).selectExpr(
        "doc_name AS confirm_status",
        "title AS status_title",
        "color AS status_color",
        "true AS is_known",
    )
    enriched_lines = lookup(
        lines, status_lookup, ["confirm_status"], spread_by="line_id"
    ).fillna({"is_known": False})
    return enriched_lines.select(
        *lines.columns, "status_title", "status_color", "is_known"
    )


def with_net_price(
    lines: DataFrame,
    customers: DataFrame,
    settings: DataFrame,
    prices: DataFrame,
    items: DataFrame,
    levels: DataFrame,
) -> DataFrame:
    """Add the customer's ``price_list``, the item's ``list_rate`` in it, the discount and the ``net_amount``.

    ``item_known`` and ``customer_known`` flag whether the item and the customer exist in the master data.
    """
    rates = get_current_rates(
        prices.filter(all_non_blank("price_list"))
    ).withColumnRenamed("price_list_rate", "list_rate")
    item_classes = items.filter(all_non_blank("item_code")).selectExpr(
        "item_code", "item_class AS group_type", "true AS has_item"
    )
    discounts = aggregate_by_keys(
        levels.filter(all_non_blank(*LEVEL_KEY_COLUMNS)),
        LEVEL_KEY_COLUMNS,
        discount="min_by(discount_percentage, level_key)",
    )
    line_item_codes = lines.select("item_code")

    priced_lines = _with_customer_terms(lines, customers).withColumn(
        "price_list", effective_price_list(settings)
    )
    priced_lines = lookup(
        priced_lines,
        rates,
        PRICE_KEY_COLUMNS,
        spread_by="line_id",
        census=line_item_codes,
    )
    priced_lines = lookup(
        priced_lines,
        item_classes,
        ["item_code"],
        spread_by="line_id",
        census=line_item_codes,
    )
    priced_lines = lookup(
        priced_lines, discounts, LEVEL_KEY_COLUMNS, spread_by="line_id"
    )
    return priced_lines.selectExpr(
        *lines.columns,
        "has_item IS TRUE AS item_known",
        "has_customer IS TRUE AS customer_known",
        "price_list",
        "list_rate",
        "coalesce(discount, 0D) AS discount_percentage",
        "qty * list_rate * (1 - discount_percentage / 100) AS net_amount",
    )


def with_feed_price(
    lines: DataFrame, customers: DataFrame, run_offers: DataFrame
) -> DataFrame:
    """Add the item's latest ``select_run_offers`` rate in the customer's own price list as of the order date."""
    feed_prices = run_offers.selectExpr(
        *PRICE_KEY_COLUMNS,
        "master_name",
        "run_date AS day",
        "rate AS feed_rate",
        "run_date AS price_date",
    )
    dated_lines = _with_customer_terms(lines, customers).withColumns(
        {
            "price_list": first_non_blank("default_price_list"),
            "day": utc_date("ordered_at"),
        }
    )
    priced_lines = as_of_join(
        dated_lines,
        feed_prices,
        PRICE_KEY_COLUMNS,
        "day",
        tie_break="master_name",
        spread_by="line_id",
    )
    return priced_lines.select(*lines.columns, "price_list", "feed_rate", "price_date")


def _with_customer_terms(lines: DataFrame, customers: DataFrame) -> DataFrame:
    customer_terms = customers.filter(all_non_blank("customer_number")).selectExpr(
        "customer_number",
        "default_price_list",
        "customer_group AS id_level",
        "true AS has_customer",
    )
    return lookup(lines, customer_terms, ["customer_number"], spread_by="line_id")
