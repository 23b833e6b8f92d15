"""Discount levels: one discount per customer group (``id_level``) and item class (``group_type``)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import is_blank, all_non_blank, to_number
from feedwright.operators.dedupe import keep_first_per_key
from feedwright.operators.keys import find_new_keys
from feedwright.operators.lookup import lookup
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys, sum_counters_by_key
from feedwright.sources.record_lists import LEVELS
from feedwright.sources.responses import RECORD_ORDER, get_usable_responses

# Composite join key for levels. ``level_key`` concatenates the two columns, so it can collide across levels.
LEVEL_KEY_COLUMNS = ("id_level", "group_type")


def select_synced_groups(customer_groups: DataFrame) -> DataFrame:
    """Return the ``customer_group`` names whose levels are synced from the ERP."""
    return customer_groups.filter("is_sync").selectExpr(
        "customer_group_name AS customer_group"
    )


def extract_level_records(
    responses: DataFrame, customer_groups: DataFrame
) -> DataFrame:
    """Extract the records requested for synced groups and parse their numeric ``discount``.

    ``reason`` holds the validation error, or null for a valid record.
    """
    usable_responses = get_usable_responses(responses, LEVELS, request="IdLevel string")
    group_responses = usable_responses.withColumn(
        "customer_group", F.col("request.IdLevel")
    ).drop("request")
    synced_groups = select_synced_groups(customer_groups).filter(
        all_non_blank("customer_group")
    )
    records = LEVELS.unwrap(
        lookup(
            group_responses,
            synced_groups,
            ["customer_group"],
            spread_by="response_id",
            how="inner",
        )
    )
    reason = (
        F.when(is_blank("id_level"), "blank_level")
        .when(is_blank("group_type"), "blank_group")
        .when(F.expr("discount IS NULL"), "bad_discount")
    )
    return records.withColumn("discount", to_number("discount_percentage")).withColumn(
        "reason", reason
    )


def aggregate_feed_levels(records: DataFrame) -> DataFrame:
    """Aggregate valid records to one row per composite key; see ``merge_levels``."""
    return merge_levels(
        records.filter("reason IS NULL").selectExpr(
            "*",
            "struct(response_id, position) AS first_at",
            "struct(response_id, position) AS last_at",
            "1 AS record_count",
        )
    )


def merge_levels(partial_aggregates: DataFrame) -> DataFrame:
    """Merge rows by composite key, keeping the earliest name and the latest currency and discount.

    The output is valid input to this function, so it can be merged incrementally with rows that arrive later.
    """
    return aggregate_by_keys(
        partial_aggregates,
        LEVEL_KEY_COLUMNS,
        level_name="min_by(level_name, first_at)",
        currency="max_by(currency, last_at)",
        discount="max_by(discount, last_at)",
        first_at="min(first_at)",
        last_at="max(last_at)",
        record_count="sum(record_count)",
    )


def compute_level_changes(feed_levels: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the level rows to upsert: an update per stored row matching the feed and an insert per new key."""
    stored_levels = levels.drop("currency", "discount_percentage").withColumnRenamed(
        "level_name", "stored_name"
    )
    return lookup(
        stored_levels,
        feed_levels,
        LEVEL_KEY_COLUMNS,
        spread_by="level_key",
        how="right",
    ).withColumns(
        {
            "change": F.expr("IF(level_key IS NULL, 'insert', 'update')"),
            "level_key": F.expr("coalesce(level_key, id_level || group_type)"),
            "level_name": F.expr("IF(level_key IS NULL, level_name, stored_name)"),
            "discount_percentage": F.col("discount"),
        }
    )


def with_is_new(feed_levels: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``is_new``, true if no stored level has the row's composite key. Expects input deduplicated by that key."""
    stored_keys = (
        levels.select(*LEVEL_KEY_COLUMNS).distinct().withColumn("is_new", F.lit(False))
    )
    return feed_levels.join(stored_keys, list(LEVEL_KEY_COLUMNS), "left").fillna(
        {"is_new": True}
    )


def build_new_level_groups(
    feed_levels: DataFrame, level_groups: DataFrame
) -> DataFrame:
    """Build a row with a null title for each level group that the feed references but does not exist yet."""
    missing_groups = find_new_keys(
        feed_levels.selectExpr("group_type AS group_name"), level_groups, "group_name"
    )
    return missing_groups.withColumn("title", F.lit(None))


def find_level_key_collisions(feed_levels: DataFrame, levels: DataFrame) -> DataFrame:
    """Find distinct composite keys, incoming or stored, that concatenate to the same ``level_key``."""
    key_counts = sum_counters_by_key(
        LEVEL_KEY_COLUMNS,
        feed_levels.selectExpr(*LEVEL_KEY_COLUMNS, "record_count AS fed_records"),
        levels.filter(all_non_blank(*LEVEL_KEY_COLUMNS)).selectExpr(
            *LEVEL_KEY_COLUMNS, "1 AS stored_rows"
        ),
    ).selectExpr("id_level || group_type AS level_key", "*")
    # A level_key has only a few possible split points, so these window partitions are tiny.
    pair_count = F.count("*").over(Window.partitionBy("level_key"))
    return key_counts.withColumn("pairs", pair_count).filter("pairs > 1")


def compute_group_counters(
    records: DataFrame,
    customer_groups: DataFrame,
    levels: DataFrame,
    level_groups: DataFrame,
) -> DataFrame:
    """Count invalid records, level inserts and level updates per synced customer group."""
    parsed_records = measured(
        records.select(*LEVEL_KEY_COLUMNS, *RECORD_ORDER, "customer_group", "reason")
    )
    first_per_level = keep_first_per_key(
        parsed_records.filter("reason IS NULL"), LEVEL_KEY_COLUMNS, RECORD_ORDER
    )
    new_levels = with_is_new(first_per_level, levels).filter("is_new")
    first_per_group = keep_first_per_key(first_per_level, ["group_type"], RECORD_ORDER)
    new_groups = first_per_group.join(
        level_groups, F.expr("group_type = group_name"), "left_anti"
    )
    return sum_counters_by_key(
        ["customer_group"],
        select_synced_groups(customer_groups),
        parsed_records.selectExpr(
            "customer_group",
            "1 AS total_records",
            "int(reason IS NOT NULL) AS count_invalid",
        ),
        new_levels.selectExpr("customer_group", "1 AS count_created"),
        new_groups.selectExpr("customer_group", "1 AS count_group_created"),
    ).selectExpr(
        "customer_group",
        "total_records",
        "count_invalid",
        "count_created",
        "total_records - count_invalid - count_created AS count_updated",
        "count_group_created",
    )
