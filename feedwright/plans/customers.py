"""New customers and their related groups, addresses, contacts and links.

The same rules apply to both customer feeds: legacy records have the same columns and differ only in their
ordering columns (``order_by``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import row_name
from feedwright.functions.text import (
    first_non_blank,
    is_blank,
    is_email,
    all_non_blank,
    null_to_empty,
)
from feedwright.operators.dedupe import keep_first_per_key, select_rows_at_positions
from feedwright.operators.keys import find_new_keys
from feedwright.operators.lookup import lookup
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys, sum_counters_by_key
from feedwright.sources.record_lists import LEGACY_CUSTOMERS
from feedwright.sources.responses import get_usable_responses
from feedwright.sources.schemas import FEED_ORDER

# Defaults for values that the feed does not supply: customer group, territory and identity document type.
ROOT_CUSTOMER_GROUP = "All Customer Groups"
ROOT_TERRITORY = "All Territories"
IDENTITY_TYPE = "CC"


def extract_legacy_customer_records(responses: DataFrame) -> DataFrame:
    """Extract records from the legacy feed's usable responses, using the customer feed's column names."""
    return LEGACY_CUSTOMERS.unwrap(get_usable_responses(responses, LEGACY_CUSTOMERS))


def build_new_customer_groups(
    feed: DataFrame, groups: DataFrame, *, is_sync: bool
) -> DataFrame:
    """Build a group under the root for each new customer class. ``is_sync`` enables fetching its discount levels."""
    new_groups = find_new_keys(
        feed.selectExpr("customer_class AS customer_group_name"),
        groups,
        "customer_group_name",
    )
    root = F.lit(ROOT_CUSTOMER_GROUP)
    return new_groups.withColumns(
        {"parent_customer_group": root, "old_parent": root, "is_sync": F.lit(is_sync)}
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a non-blank customer number and name."""
    return feed.filter(all_non_blank("customer_number", "customer_name"))


def find_new_customer_positions(
    feed: DataFrame, customers: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return each customer that is not yet stored, with the ``order_by`` columns of their first valid row."""
    first_positions = keep_first_per_key(
        filter_valid_rows(feed).select("customer_number", *order_by),
        ["customer_number"],
        order_by,
    )
    return first_positions.join(customers, "customer_number", "left_anti")


def select_new_customer_sources(
    feed: DataFrame, customers: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the first valid row of each customer that is not yet stored. ``source_id`` identifies that row."""
    return select_rows_at_positions(
        feed, find_new_customer_positions(feed, customers, order_by), order_by
    ).withColumn("source_id", F.col(order_by[0]))


def build_customer_rows(sources: DataFrame) -> DataFrame:
    """Map source rows to the storefront's customer schema, which does not allow angle brackets in names."""
    return sources.withColumns(
        {
            "customer_name": F.expr("translate(customer_name, '<>', '')"),
            "disabled": F.expr("on_hold <=> 'Yes' OR inactive <=> 'Yes'"),
            "customer_group": first_non_blank(
                "customer_class", default=ROOT_CUSTOMER_GROUP
            ),
            "territory": F.lit(ROOT_TERRITORY),
            "type_id": F.lit(IDENTITY_TYPE),
            "default_price_list": F.lit(None),
        }
    )


def build_address_rows(sources: DataFrame, setups: DataFrame, suffix: str) -> DataFrame:
    """Build the shipping address of each new customer that has one. The country defaults to the company's."""
    countries = setups.select("master_name", "company_country")
    addresses = lookup(
        sources.filter(all_non_blank("address1")),
        countries,
        ["master_name"],
        spread_by="customer_number",
    )
    address_name = _document_name("customer_name", suffix)
    return addresses.withColumnsRenamed(
        {
            "address1": "address_line1",
            "address2": "address_line2",
            "phone1": "phone",
            "zip_code": "pincode",
        }
    ).withColumns(
        {
            "address_name": address_name,
            "address_title": address_name,
            "address_type": F.lit("Shipping"),
            "country": first_non_blank("country", default=F.col("company_country")),
            "email_id": _valid_email_or_blank(),
        }
    )


def build_contact_rows(sources: DataFrame, suffix: str) -> DataFrame:
    """Build a contact for each new customer that has a contact person."""
    return sources.filter(all_non_blank("contact_person")).select(
        "customer_number",
        _document_name("contact_person", suffix).alias("contact_name"),
        F.col("contact_person").alias("first_name"),
        _valid_email_or_blank().alias("email_id"),
    )


def build_contact_email_rows(contacts: DataFrame) -> DataFrame:
    """Build the primary email row for each contact with a valid email address."""
    return contacts.filter("email_id <> ''").selectExpr(
        "customer_number",
        "email_id || '-' || contact_name AS row_name",
        "contact_name AS parent_name",
        "'email_ids' AS parentfield",
        "'Contact' AS parenttype",
        "email_id",
        "true AS is_primary",
    )


def build_link_rows(
    sources: DataFrame, address_suffix: str, contact_suffix: str
) -> DataFrame:
    """Build the rows that link each new customer to their address and contact."""

    def build_parent_struct(
        doctype: str, required_column: str, parent_name: Column
    ) -> Column:
        return F.when(
            all_non_blank(required_column),
            F.struct(
                F.lit(doctype).alias("parenttype"), parent_name.alias("parent_name")
            ),
        )

    parent_documents = F.array(
        build_parent_struct(
            "Address", "address1", _document_name("customer_name", address_suffix)
        ),
        build_parent_struct(
            "Contact",
            "contact_person",
            _document_name("contact_person", contact_suffix),
        ),
    )
    return sources.select(
        "customer_number", F.inline(F.array_compact(parent_documents))
    ).selectExpr(
        "customer_number AS link_name",
        "parenttype",
        "customer_number || '-' || parent_name AS row_name",
        "'Customer' AS link_doctype",
        "customer_number AS link_title",
        "parent_name",
        "'links' AS parentfield",
    )


def filter_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows missing a customer number or name, with a ``reason`` of ``blank_number`` or ``blank_name``."""
    reason = F.when(is_blank("customer_number"), "blank_number").otherwise("blank_name")
    return feed.filter(
        is_blank("customer_number") | is_blank("customer_name")
    ).withColumn("reason", reason)


def find_rejected_rows(
    feed: DataFrame, customers: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the rows from ``filter_invalid_rows``, excluding stored customers, who need no name from the feed."""
    stored_keys = customers.filter(all_non_blank("customer_number")).select(
        "customer_number"
    )
    return lookup(
        filter_invalid_rows(feed),
        stored_keys,
        ["customer_number"],
        spread_by=order_by[-1],
        how="left_anti",
    )


def find_duplicate_rows(feed: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the valid rows that are skipped because an earlier row already created their customer."""
    first_positions = sources.select("customer_number", "source_id")
    matched_rows = lookup(
        filter_valid_rows(feed),
        first_positions,
        ["customer_number"],
        spread_by="feed_seq",
        how="inner",
    )
    return (
        matched_rows.filter("feed_seq > source_id")
        .drop("source_id")
        .withColumn("reason", F.lit("repeat"))
    )


def compute_run_counters(
    feed: DataFrame, customers: DataFrame, groups: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    """Compute the counters of successive runs, which are identified and ordered by the ``run_keys`` columns.

    A customer number counts as new in every run up to and including the first that supplies a name for it. The
    state of the customer table at each run can therefore be derived from one aggregate per customer number,
    without replaying the runs.
    """
    run_struct = f"struct({', '.join(run_keys)})"
    row_counts = measured(_count_rows_by_run_and_customer(feed, run_keys))
    first_valid_runs = aggregate_by_keys(
        row_counts,
        ["customer_number"],
        added_in=f"min({run_struct}) FILTER (WHERE named > 0)",
    )
    new_customers = first_valid_runs.filter("customer_number <> ''").join(
        customers, "customer_number", "left_anti"
    )
    new_customer_counts = lookup(
        row_counts,
        new_customers,
        ["customer_number"],
        spread_by=run_keys[0],
        how="inner",
    )

    classes = feed.filter(all_non_blank("customer_class")).selectExpr(
        "customer_class AS customer_group_name", *run_keys
    )
    first_class_runs = keep_first_per_key(
        classes.distinct(), ["customer_group_name"], run_keys
    )
    return sum_counters_by_key(
        run_keys,
        row_counts.selectExpr(
            *run_keys,
            "rows AS customer_total",
            "rows - 1 AS customer_repeat",
            "int(customer_number = '') AS customer_invalid",
        ),
        new_customer_counts.filter(
            f"added_in IS NULL OR {run_struct} <= added_in"
        ).selectExpr(
            *run_keys,
            "1 AS customer_new",
            "int(named > 0) AS customer_add",
            "rows - named AS customer_invalid",
        ),
        first_class_runs.join(groups, "customer_group_name", "left_anti").selectExpr(
            *run_keys, "1 AS customer_group_add"
        ),
    ).select(
        *run_keys,
        "customer_total",
        "customer_new",
        "customer_add",
        "customer_repeat",
        "customer_invalid",
        "customer_group_add",
    )


def count_rows_by_customer(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Count total ``rows`` and ``named`` rows per customer number, including blanks, and add an ``is_new`` flag."""
    stored_keys = customers.selectExpr("customer_number", "true AS is_stored")
    row_counts = _count_rows_by_run_and_customer(feed, ()).join(
        stored_keys, "customer_number", "left"
    )
    return row_counts.withColumn(
        "is_new", F.expr("customer_number <> '' AND is_stored IS NULL")
    )


def _count_rows_by_run_and_customer(
    feed: DataFrame, run_keys: Sequence[str]
) -> DataFrame:
    normalized_feed = feed.withColumn(
        "customer_number", null_to_empty("customer_number")
    )
    return aggregate_by_keys(
        normalized_feed,
        [*run_keys, "customer_number"],
        rows="count(*)",
        named="count_if(customer_name <> '')",
    )


def _document_name(title_column: str, suffix: str) -> Column:
    return F.concat(row_name("customer_number", title_column), F.lit(suffix))


def _valid_email_or_blank() -> Column:
    return F.when(is_email("email"), F.col("email")).otherwise("")
