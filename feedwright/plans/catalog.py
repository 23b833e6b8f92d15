"""The storefront's product catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.plans.prices import get_current_rates
from feedwright.plans.stock import with_stock
from feedwright.plans.units import select_pack_conversions

MAX_READABLE_NAME_LENGTH = 64


def build_catalog(
    items: DataFrame, conversions: DataFrame, prices: DataFrame, stock: DataFrame
) -> DataFrame:
    """Build one row per enabled item and price list that prices it, with its rate, pack factor and stock quantity.

    All joins use ``item_code`` as the join key, and each side is first reduced to one row per item or per item
    and price list. ``list_folder`` is a filesystem-safe form of the price list name.
    """
    pack_conversions = select_pack_conversions(
        conversions.select("item_code", "idx", "uom", "conversion_factor")
    )
    enabled_items = (
        items.filter("disabled IS NOT TRUE")
        .join(pack_conversions, "item_code", "left")
        .selectExpr(
            "item_code",
            "item_name",
            "item_group",
            "coalesce(conversion_factor, 1D) AS pack_factor",
        )
    )
    priced_items = with_stock(enabled_items, stock).join(
        get_current_rates(prices), "item_code"
    )
    return priced_items.withColumn("list_folder", list_folder(F.col("price_list")))


def list_folder(price_list: Column) -> Column:
    """Return a price list's partition directory name: its sanitized name plus a hash to avoid collisions."""
    sanitized_name = F.substring(
        F.regexp_replace(price_list, "[^A-Za-z0-9-]", "_"), 1, MAX_READABLE_NAME_LENGTH
    )
    return F.concat(sanitized_name, F.lit("-"), F.hex(F.xxhash64(price_list)))


def read_price_list_catalog(catalog: DataFrame, price_list: str) -> DataFrame:
    """Filter the published catalog to one price list, scanning only that list's partition."""
    return catalog.filter(
        (F.col("list_folder") == list_folder(F.lit(price_list)))
        & (F.col("price_list") == price_list)
    )
