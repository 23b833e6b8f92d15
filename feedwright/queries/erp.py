"""Queries on ERP traffic: request manifests, response outcomes and the data derived from responses."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import chains, ingest, outputs
from feedwright.plans import requests, snapshots, stores
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs


def response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERP response with its delivery count, outcome and number of ingested records."""
    return ingest.response_ingest.trial(spark, data_dir).table(tables.RESPONSE_LOG)


def setup_options(
    spark: SparkSession, data_dir: str, setup: str | None = None
) -> DataFrame:
    """Return the store, price level, order type and customer class options for one setup or all setups."""
    return stores.extract_form_options(Inputs(spark, data_dir, setup).erp_responses)


def sync_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request bodies a client uses to fetch the feeds of every active setup."""
    return outputs.sync_request_manifest.trial(spark, data_dir).table(
        tables.SYNC_REQUEST
    )


def stock_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stock check request per order, covering its items in the main stores of all active setups."""
    return outputs.stock_request_manifest.trial(spark, data_dir).table(
        tables.STOCK_REQUEST
    )


def stock_request_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Return the stock check requests in batches, so request size stays bounded regardless of order size."""
    inputs = Inputs(spark, data_dir)
    return requests.stock_request_batches(
        inputs.order_lines, inputs.master_setups, batch_size
    )


def price_group_members(
    spark: SparkSession, data_dir: str, batch_size: int = 1_000
) -> DataFrame:
    """Return the items of each price group in each setup's latest snapshot, batched in feed order."""
    return snapshots.build_price_group_batches(
        Inputs(spark, data_dir).item_feed, batch_size
    )


def full_master_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table published by running all syncs."""
    return chains.full_master_sync.trial(spark, data_dir).table_sizes()
