"""Dry runs of the discount level and item class jobs."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs import chains, classify
from feedwright.jobs import discounts as jobs
from feedwright.plans import classes, levels
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs


def level_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all discount levels after the level sync, with the change type of each."""
    synced = jobs.level_sync.trial(spark, data_dir).annotated(tables.DISCOUNT_LEVEL)
    change_expr = "coalesce(change, 'keep') AS change"
    return synced.selectExpr(
        *tables.DISCOUNT_LEVEL.key,
        "level_name",
        "currency",
        "discount_percentage",
        change_expr
    )


def level_group_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all level groups after inserting those from the level feed, flagging the new ones."""
    synced = jobs.level_group_sync.trial(spark, data_dir).annotated(tables.LEVEL_GROUP)
    return synced.selectExpr("group_name", "title", "is_changed AS is_new")


def level_sync_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the created, updated and invalid discount levels for each synced customer group."""
    inputs = Inputs(spark, data_dir)
    groups = tables.CUSTOMER_GROUP.seed(inputs)
    records = levels.extract_level_records(inputs.erp_responses, groups)
    return levels.compute_group_counters(
        records, groups, inputs.discount_levels, tables.LEVEL_GROUP.seed(inputs)
    )


def level_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct levels that share a name and would collide in a storefront that keys levels by name."""
    inputs = Inputs(spark, data_dir)
    records = levels.extract_level_records(
        inputs.erp_responses, tables.CUSTOMER_GROUP.seed(inputs)
    )
    return levels.find_level_key_collisions(
        levels.aggregate_feed_levels(records), inputs.discount_levels
    )


def class_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appended class rows: one per unprocessed level group, with the SKUs of its items."""
    return jobs.class_sync.trial(spark, data_dir).inserted(tables.ITEM_CLASS)


def class_sku_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Return the SKUs of pending classes in batches, for SKU lists too long to fit in a single string."""
    inputs = Inputs(spark, data_dir)
    level_groups = tables.LEVEL_GROUP.seed(inputs)
    existing_classes = tables.ITEM_CLASS.seed(inputs)
    pending = classes.find_pending_classes(
        level_groups, inputs.discount_levels, existing_classes
    )
    return classes.build_sku_batches(
        classes.aggregate_class_skus(pending, inputs.item_master), batch_size
    )


def catalog_class_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class rows appended after the item and level syncs have inserted new items and groups."""
    appended = chains.catalog_class_refresh.trial(spark, data_dir).changes(
        tables.ITEM_CLASS
    )
    return appended.select("class_id", "title", "item_count", "sku_list", "id_level")


def item_class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's class using a model trained on the text of already classified items."""
    return classify.item_class_training.trial(spark, data_dir).table(
        tables.CLASS_PREDICTION
    )
