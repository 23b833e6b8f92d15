"""Jobs for the customer feeds. They are insert-only and never update an existing customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.jobs.job import job
from feedwright.jobs.pages import read_feed_table
from feedwright.jobs.run import Run
from feedwright.operators.dedupe import select_rows_at_positions
from feedwright.operators.merge import filter_superseding_rows
from feedwright.plans import customers
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sources.responses import RECORD_ORDER
from feedwright.sources.schemas import FEED_ORDER

# Tables derived from a customer's source row. The first key column of each is the customer number.
_CUSTOMER_DETAIL_TABLES = (
    tables.ADDRESS,
    tables.CONTACT,
    tables.CONTACT_EMAIL,
    tables.LINK,
)


@job
def customer_sync(run: Run) -> None:
    """Insert the feed's new customers with their groups, addresses, contacts, contact emails and links."""
    feed_df = read_feed_table(run, "customer_feed")
    _insert_customers(run, feed_df, FEED_ORDER)
    run.quarantine(
        tables.CUSTOMER_QUARANTINE,
        customers.find_rejected_rows(feed_df, run.read(tables.CUSTOMER)),
    )
    add_customer_groups(run, feed_df, is_sync=True)


@job
def legacy_customer_sync(run: Run) -> None:
    """Insert new customers from the legacy per-company feed. Its new groups get no discount levels."""
    _insert_customers(
        run, validate_legacy_records(run, run.inputs.erp_responses), RECORD_ORDER
    )


@job
def customer_group_sync(run: Run) -> None:
    """Create a customer group, flagged for the level sync, for each customer class that lacks one."""
    add_customer_groups(run, run.inputs.customer_feed, is_sync=True)


@job
def customer_address_insert(run: Run) -> None:
    """Write the shipping addresses of the customers that the next customer sync will insert."""
    write_addresses(run, _get_new_customer_rows(run))


@job
def customer_contact_insert(run: Run) -> None:
    """Write the contacts and contact emails of the customers that the next customer sync will insert."""
    write_contacts(
        run, run.share(_get_new_customer_rows(run, "contact_person", "email"))
    )


@job
def customer_link_insert(run: Run) -> None:
    """Write the address and contact links of the customers that the next customer sync will insert."""
    write_links(run, _get_new_customer_rows(run, "address1", "contact_person"))


@job
def customer_rejects(run: Run) -> None:
    """Quarantine the feed rows that the customer sync rejects or skips as duplicates."""
    feed_df = run.inputs.customer_feed
    rejected_df = customers.find_rejected_rows(feed_df, run.read(tables.CUSTOMER))
    duplicates_df = customers.find_duplicate_rows(
        feed_df, _get_new_customer_rows(run, "master_name")
    )
    run.quarantine(tables.CUSTOMER_QUARANTINE, rejected_df.unionByName(duplicates_df))


def validate_legacy_records(run: Run, responses_df: DataFrame) -> DataFrame:
    """Return all legacy feed records, after adding their groups and quarantining those missing a number or name."""
    records_df = run.share(customers.extract_legacy_customer_records(responses_df))
    run.quarantine(
        tables.LEGACY_CUSTOMER_QUARANTINE, customers.filter_invalid_rows(records_df)
    )
    add_customer_groups(run, records_df, is_sync=False)
    return records_df


def get_customers_from_other_sources(run: Run, lineage_table: Table) -> DataFrame:
    """Return the numbers of existing customers that were not created by the feed tracked in ``lineage_table``."""
    return (
        run.read(tables.CUSTOMER)
        .select("customer_number")
        .join(run.read(lineage_table), "customer_number", "left_anti")
    )


def merge_customers(
    run: Run, feed_df: DataFrame, order_cols: Sequence[str], lineage_table: Table
) -> None:
    """Insert new customers from a feed batch, and rebuild any customer for which the batch has an earlier row.

    ``lineage_table`` stores the source row position of each customer created by this feed.
    """
    candidates_df = customers.find_new_customer_positions(
        feed_df, get_customers_from_other_sources(run, lineage_table), order_cols
    )
    earliest_df = run.share(
        filter_superseding_rows(
            candidates_df,
            run.read(lineage_table),
            ["customer_number"],
            order_cols,
            lowest_wins=True,
        )
    )
    run.upsert(
        lineage_table,
        earliest_df,
        customer_add="count_if(NOT displaces)",
        customer_remade="count_if(displaces)",
    )
    source_df = run.share(select_rows_at_positions(feed_df, earliest_df, order_cols))
    run.upsert(tables.CUSTOMER, customers.build_customer_rows(source_df))

    rebuilt_keys_df = earliest_df.filter("displaces").select("customer_number")
    if run.has(lineage_table) and not rebuilt_keys_df.isEmpty():
        for table in _CUSTOMER_DETAIL_TABLES:
            run.delete(
                table,
                run.read(table).join(
                    rebuilt_keys_df.toDF(table.key[0]), table.key[0], "left_semi"
                ),
            )
    _write_customer_details(run, source_df)


def add_customer_groups(run: Run, feed_df: DataFrame, *, is_sync: bool) -> None:
    """Insert the feed's customer groups that do not exist yet."""
    new_groups_df = customers.build_new_customer_groups(
        feed_df, run.read(tables.CUSTOMER_GROUP), is_sync=is_sync
    )
    run.insert(tables.CUSTOMER_GROUP, new_groups_df, customer_group_add="count(*)")


def write_addresses(run: Run, source_df: DataFrame) -> None:
    """Upsert the addresses derived from the source rows. A customer has at most one address, even after reruns."""
    addresses_df = customers.build_address_rows(
        source_df, run.inputs.master_setups, run.options.address_suffix
    )
    run.upsert(tables.ADDRESS, addresses_df)


def write_contacts(run: Run, source_df: DataFrame) -> None:
    """Upsert the contacts and contact emails derived from the source rows."""
    contacts_df = customers.build_contact_rows(source_df, run.options.contact_suffix)
    run.upsert(tables.CONTACT, contacts_df)
    run.upsert(tables.CONTACT_EMAIL, customers.build_contact_email_rows(contacts_df))


def write_links(run: Run, source_df: DataFrame) -> None:
    """Upsert the address and contact links derived from the source rows."""
    run.upsert(
        tables.LINK,
        customers.build_link_rows(
            source_df, run.options.address_suffix, run.options.contact_suffix
        ),
    )


def _get_new_customer_rows(run: Run, *extra_cols: str) -> DataFrame:
    """Return the source rows of new customers, pruned to the required columns plus ``extra_cols`` if any are given."""
    feed_df = run.inputs.customer_feed
    if extra_cols:
        feed_df = feed_df.select(
            "feed_seq", "customer_number", "customer_name", *extra_cols
        )
    return customers.select_new_customer_sources(feed_df, run.read(tables.CUSTOMER))


def _insert_customers(run: Run, feed_df: DataFrame, order_cols: Sequence[str]) -> None:
    existing_df = run.read(tables.CUSTOMER)
    source_df = run.share(
        customers.select_new_customer_sources(feed_df, existing_df, order_cols)
    )
    run.insert(
        tables.CUSTOMER,
        customers.build_customer_rows(source_df),
        customer_add="count(*)",
    )
    run.count(
        customers.count_rows_by_customer(feed_df, existing_df),
        customer_total="sum(rows)",
        customer_new="count_if(is_new)",
        customer_repeat="sum(rows - 1)",
        customer_invalid="sum(IF(is_new, rows - named, int(customer_number = '')))",
    )
    _write_customer_details(run, source_df)


def _write_customer_details(run: Run, source_df: DataFrame) -> None:
    write_addresses(run, source_df)
    write_contacts(run, source_df)
    write_links(run, source_df)
