"""Queries that preview the results of the store, carrier and shipping method jobs, and shipping reports."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import chains
from feedwright.jobs import shipping as jobs
from feedwright.jobs.job import RunReport
from feedwright.operators.children import with_child_list
from feedwright.operators.ordering import quantile_range_id
from feedwright.plans import carriers, shipping
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import CONVEYORS
from feedwright.sources.responses import get_usable_responses


def store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stores after the store sync, with flags for deleted and newly inserted stores."""
    synced_stores = jobs.store_sync.trial(spark, data_dir).annotated(tables.STORE)
    return synced_stores.selectExpr(
        "store_id",
        "store_name",
        "store_description",
        "is_deleted",
        "change <=> 'insert' AS is_new",
    )


def conveyor_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly schedule entries of every shipping type after the carrier sync."""
    report = jobs.conveyor_sync.trial(spark, data_dir)
    entries = report.table(tables.WEEKLY_SCHEDULE).join(
        report.table(tables.SHIPPING_TYPE), "shipment_method"
    )
    return entries.select(
        "shipment_method",
        "idx",
        "conveyor",
        "week_day",
        "enabled",
        "delivery_time",
        "cut_off",
    )


def conveyor_sync_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipping types inserted and updated by each carrier response."""
    inputs = Inputs(spark, data_dir)
    usable_responses = get_usable_responses(inputs.erp_responses, CONVEYORS)
    return carriers.compute_response_counters(
        usable_responses, tables.SHIPPING_TYPE.seed(inputs)
    )


def customer_shipping_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shipping methods after the sync, and the number of times the feed replaced them."""
    report = jobs.customer_shipping_sync.trial(spark, data_dir)
    customers = _with_shipping_methods(
        report, Inputs(spark, data_dir).customer_master.select("customer_number")
    )
    return customers.selectExpr(
        "customer_number", "shipping_methods", "coalesce(streaks, 0) AS streaks"
    )


def customer_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all new and existing customers with their shipping methods after the three chained syncs."""
    report = chains.customer_onboarding.trial(spark, data_dir)
    return _with_shipping_methods(report, report.annotated(tables.CUSTOMER)).selectExpr(
        "customer_number",
        "is_changed AS is_new",
        "shipping_methods",
        "streaks IS NOT NULL AS replaced",
    )


def shipping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping feed rows rejected for an unknown customer or method, numbered in feed order."""
    errors = jobs.shipping_rejects.trial(spark, data_dir).changes(tables.SHIPPING_ERROR)
    return errors.select("feed_seq", "error_no", "reason", "error_text")


def shipping_error_messages(
    spark: SparkSession, data_dir: str, errors_per_message: int = 100
) -> DataFrame:
    """Format all rejected shipping rows as messages of the form ``customer:method, ... and customer:method``."""
    return shipping.build_error_messages(
        _build_sequenced_feed(Inputs(spark, data_dir)), errors_per_message
    )


def shipping_sync_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping method sync's totals: rows, errors, list replacements, customers and retained rows."""
    return shipping.compute_sync_counters(
        _build_sequenced_feed(Inputs(spark, data_dir))
    )


def customer_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's delivery weekdays, with the available shipping methods and cutoff time."""
    inputs = Inputs(spark, data_dir)
    return carriers.compute_delivery_days(
        inputs.customer_master, tables.WEEKLY_SCHEDULE.seed(inputs)
    )


def _build_sequenced_feed(inputs: Inputs) -> DataFrame:
    feed = inputs.shipping_feed
    validated_feed = shipping.validate_rows(
        feed, inputs.customer_master, tables.SHIPPING_TYPE.seed(inputs)
    )
    return shipping.assign_sequence_numbers(
        validated_feed, quantile_range_id(feed, "feed_seq")
    )


def _with_shipping_methods(report: RunReport, customers: DataFrame) -> DataFrame:
    methods = report.annotated(tables.CUSTOMER_SHIPPING_METHOD)
    return with_child_list(
        customers,
        methods,
        "customer_number",
        "shipping_methods",
        "shipping_method",
        streaks="max",
    )
