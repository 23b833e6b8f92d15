"""Feed reports: data profiling, change tracking and drift between the feeds and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import outputs
from feedwright.operators.keys import count_keys_by_status
from feedwright.operators.totals import union_with_source_tag
from feedwright.plans import drift, duplicates, feed_profile, prices, snapshots, units
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs


def feed_key_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, blank, existing and new values for each of five feed keys."""
    inputs = Inputs(spark, data_dir)
    items = inputs.item_feed
    customers = inputs.customer_feed
    key_sets = {
        "item": (items.select("id_item"), inputs.item_master.select("item_code")),
        "unit": (
            units.extract_feed_units(items),
            units.normalize_stored_units(tables.UOM.seed(inputs)),
        ),
        "item_group": (
            items.select("warehouse"),
            inputs.documents("Item Group").select("doc_name"),
        ),
        "customer": (
            customers.select("customer_number"),
            inputs.customer_master.select("customer_number"),
        ),
        "customer_group": (
            customers.select("customer_class"),
            inputs.documents("Customer Group").select("doc_name"),
        ),
    }
    counters = {
        name: count_keys_by_status(
            feed_keys.toDF("value"), stored_keys.toDF("value"), "value"
        )
        for name, (feed_keys, stored_keys) in key_sets.items()
    }
    return union_with_source_tag("key_set", counters)


def approx_feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly and cumulative distinct item and customer counts, as a cheap snapshot completeness check."""
    inputs = Inputs(spark, data_dir)
    keys_by_feed = {
        "item": inputs.item_feed.selectExpr("run_date", "id_item AS feed_key"),
        "customer": inputs.customer_feed.selectExpr(
            "run_date", "customer_number AS feed_key"
        ),
    }
    return feed_profile.compute_nightly_key_counts(
        union_with_source_tag("feed_name", keys_by_feed)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per price list and run date, to detect a bad price feed before it is applied."""
    inputs = Inputs(spark, data_dir)
    return feed_profile.compute_price_distribution(
        prices.extract_offers(inputs.item_feed, inputs.master_setups)
    )


def hot_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot keys (catch-all codes) that account for at least 1% of a feed's rows."""
    inputs = Inputs(spark, data_dir)
    keys_by_feed = {
        "item": inputs.item_feed.selectExpr("id_item AS feed_key"),
        "customer": inputs.customer_feed.selectExpr("customer_number AS feed_key"),
        "shipping": inputs.shipping_feed.selectExpr("customer_number AS feed_key"),
    }
    return feed_profile.find_hot_keys(union_with_source_tag("feed_name", keys_by_feed))


def item_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item codes that differ only in case or padding, which the sync treats as separate items."""
    inputs = Inputs(spark, data_dir)
    return duplicates.find_item_code_variants(inputs.item_feed, inputs.item_master)


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate customers that are transitively linked by shared emails or phone numbers."""
    return duplicates.cluster_duplicate_customers(Inputs(spark, data_dir).customer_feed)


def item_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items duplicated within a snapshot, with the conflicting fields whose result depends on feed order."""
    return snapshots.conflicts(Inputs(spark, data_dir).item_feed)


def item_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items added, removed or changed since the same setup's previous snapshot."""
    return outputs.item_snapshot_diff.trial(spark, data_dir).table(tables.ITEM_CHANGE)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each offered price with its effective date range."""
    return outputs.item_price_history.trial(spark, data_dir).table(tables.PRICE_HISTORY)


def delisted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored items missing from every active setup's latest snapshot, as candidates for disabling."""
    inputs = Inputs(spark, data_dir)
    return snapshots.find_delisted_items(
        inputs.item_master, inputs.item_feed, inputs.master_setups, inputs.item_prices
    )


def item_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored item fields that have changed in the feed and are not updated by any sync."""
    inputs = Inputs(spark, data_dir)
    return drift.detect_item_drift(inputs.item_feed, inputs.item_master)


def customer_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored customers whose name, group or blocked status has changed in the feed."""
    inputs = Inputs(spark, data_dir)
    return drift.detect_customer_drift(inputs.customer_feed, inputs.customer_master)
