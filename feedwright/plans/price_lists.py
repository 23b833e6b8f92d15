"""Build the price lists required by setups and resolve each customer's effective price list."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import add_company_suffix
from feedwright.functions.text import first_non_blank, all_non_blank
from feedwright.operators.dedupe import keep_first_per_key


class Currency(NamedTuple):
    """An item feed currency. Its price list name is the setup's price level followed by ``list_suffix``."""

    code: str
    list_suffix: str
    feed_column: str


CURRENCIES = (
    Currency("COP", "", "price"),
    Currency("USD", " USD", "price_usd"),
    Currency("EUR", " EUR", "price_eu"),
)
# The setting whose title holds the fallback price list for customers without their own.
GLOBAL_LIST_SETTING = "selling_price_list"


def is_complete_setup() -> Column:
    """Return whether a setup has all fields required by the company-scoped feed."""
    return all_non_blank("company", "company_abbr", "price_level")


def select_setups_in_feed(feed: DataFrame, setups: DataFrame) -> DataFrame:
    """Return the setups that have rows in the feed."""
    return setups.join(feed.select("master_name").distinct(), "master_name")


def build_currency_price_lists(setups: DataFrame) -> DataFrame:
    """Build one ``price_list`` per currency for every setup that has a price level."""
    price_list_structs = ", ".join(
        f"struct(price_level || '{currency.list_suffix}' AS price_list, '{currency.code}' AS currency)"
        for currency in CURRENCIES
    )
    return setups.filter(all_non_blank("price_level")).selectExpr(
        "master_name", f"inline(array({price_list_structs}))"
    )


def build_company_price_lists(setups: DataFrame) -> DataFrame:
    """Build the company ``price_list`` for every complete setup, in the company's currency."""
    company_setups = setups.filter(is_complete_setup()).withColumn(
        "price_list", add_company_suffix("price_level")
    )
    return company_setups.selectExpr(
        "master_name", "price_list", "company_currency AS currency"
    )


def build_required_price_lists(setups: DataFrame) -> DataFrame:
    """Return the union of the currency and company price lists required by the setups."""
    return build_currency_price_lists(setups).unionByName(
        build_company_price_lists(setups)
    )


def build_new_price_lists(
    required_lists: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Build an enabled selling price list for each missing required list, using the first setup's currency."""
    missing_lists = keep_first_per_key(
        required_lists, ["price_list"], ["master_name"]
    ).join(price_lists, "price_list", "left_anti")
    return missing_lists.selectExpr(
        "price_list", "currency", "true AS selling", "true AS enabled"
    )


def effective_price_list(settings: DataFrame) -> Column:
    """The row's ``default_price_list`` or, if that is blank, the global selling list."""
    global_list = (
        settings.filter(F.col("doc_name") == GLOBAL_LIST_SETTING)
        .agg(F.max("title"))
        .scalar()
    )
    return first_non_blank("default_price_list", default=global_list)
