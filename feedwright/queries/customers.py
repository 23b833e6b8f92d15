"""Dry runs of the customer jobs, and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.text import all_non_blank
from feedwright.jobs import customers as jobs
from feedwright.jobs.job import RunReport
from feedwright.operators.lookup import lookup
from feedwright.plans import customers, price_lists
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs
from feedwright.sources.schemas import RUN_KEY


def customer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted by the customer sync, flagging whether each has an address and a contact."""
    return _get_inserted_customers(
        jobs.customer_sync.trial(spark, data_dir)
    ).selectExpr(
        "customer_number",
        "customer_name",
        "disabled",
        "customer_group",
        "territory",
        "type_id",
        "address_line1 IS NOT NULL AS has_address",
        "first_name IS NOT NULL AS has_contact",
    )


def legacy_customer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted from the legacy feed, with their response ID, group, address and contact."""
    report = jobs.legacy_customer_sync.trial(spark, data_dir)
    new_groups = report.changes(tables.CUSTOMER_GROUP).selectExpr(
        "customer_group_name AS customer_class", "true AS is_new"
    )
    return lookup(
        _get_inserted_customers(report),
        new_groups,
        ["customer_class"],
        spread_by="customer_number",
    ).selectExpr(
        "customer_number",
        "source_id AS response_id",
        "customer_name",
        "disabled",
        "customer_group",
        "is_new IS NOT NULL AS group_is_new",
        "address_line1",
        "country AS address_country",
        "first_name AS contact_first_name",
    )


def customer_group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer groups inserted for the feed's customer classes."""
    return jobs.customer_group_sync.trial(spark, data_dir).inserted(
        tables.CUSTOMER_GROUP
    )


def customer_address_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping addresses inserted for new customers."""
    return (
        jobs.customer_address_insert.trial(spark, data_dir)
        .inserted(tables.ADDRESS)
        .drop("address_title")
    )


def customer_contact_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts inserted for new customers, with the email row name if the email is valid."""
    report = jobs.customer_contact_insert.trial(spark, data_dir)
    emails = report.table(tables.CONTACT_EMAIL).selectExpr(
        "customer_number", "row_name AS email_row_name"
    )
    return report.inserted(tables.CONTACT).join(emails, "customer_number", "left")


def customer_link_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link rows that associate each new address and contact with its customer."""
    return jobs.customer_link_insert.trial(spark, data_dir).inserted(tables.LINK)


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer feed rows that the sync rejects or skips, with the reason for each."""
    rejected = jobs.customer_rejects.trial(spark, data_dir).table(
        tables.CUSTOMER_QUARANTINE
    )
    return rejected.select(
        "feed_seq",
        "master_name",
        "run_date",
        "customer_number",
        "customer_name",
        "reason",
    )


def customer_sync_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer sync counters per run date and setup, assuming runs are applied sequentially."""
    inputs = Inputs(spark, data_dir)
    groups = tables.CUSTOMER_GROUP.seed(inputs)
    return customers.compute_run_counters(
        inputs.customer_feed, inputs.customer_master, groups, RUN_KEY
    )


def legacy_customer_sync_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer sync counters for each non-empty response of the legacy customer feed."""
    inputs = Inputs(spark, data_dir)
    records = customers.extract_legacy_customer_records(inputs.erp_responses)
    groups = tables.CUSTOMER_GROUP.seed(inputs)
    return customers.compute_run_counters(
        records, inputs.customer_master, groups, ["response_id"]
    )


def customer_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's default price list, falling back to the global selling price list."""
    inputs = Inputs(spark, data_dir)
    return inputs.customer_master.select(
        "customer_number",
        price_lists.effective_price_list(inputs.documents("Setting")).alias(
            "price_list"
        ),
        all_non_blank("default_price_list").alias("is_own"),
    )


def _get_inserted_customers(report: RunReport) -> DataFrame:
    addresses = report.table(tables.ADDRESS).select(
        "customer_number", "address_line1", "country"
    )
    contacts = report.table(tables.CONTACT).select("customer_number", "first_name")
    inserted = report.changes(tables.CUSTOMER)
    return inserted.join(addresses, "customer_number", "left").join(
        contacts, "customer_number", "left"
    )
