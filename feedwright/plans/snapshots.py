"""Compare nightly item snapshots: in-snapshot conflicts, night-to-night changes and delisted items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import (
    all_non_blank,
    matching_condition_names,
    null_to_empty,
    to_number,
)
from feedwright.operators.dedupe import keep_first_per_key
from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import (
    skewed_group_range_id,
    collect_ordered_batches,
    with_group_positions,
)
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys
from feedwright.plans.items import select_item_rows
from feedwright.sources.schemas import FEED_ORDER, RUN_KEY

NUMERIC_FIELDS = ("mul_cant", "price", "price_usd", "price_eu")
CONFLICT_FIELDS = (
    "base_unit",
    "description",
    "mul_cant",
    "price",
    "price_group",
    "warehouse",
)
TRACKED_FIELDS = tuple(sorted({*CONFLICT_FIELDS, *NUMERIC_FIELDS}))


def conflicts(feed: DataFrame) -> DataFrame:
    """Return items duplicated within a snapshot, along with the fields that have conflicting values."""
    duplicates = aggregate_by_keys(
        _normalize_for_comparison(feed, CONFLICT_FIELDS),
        ["id_item", *RUN_KEY],
        row_count="count(*)",
        first_seq="min(feed_seq)",
        last_seq="max(feed_seq)",
        **{name: f"min({name}) <> max({name})" for name in CONFLICT_FIELDS},
    ).filter("row_count > 1")
    conflict_names = matching_condition_names(
        {name: F.col(name) for name in CONFLICT_FIELDS}
    )
    return duplicates.select(
        *RUN_KEY,
        "id_item",
        "row_count",
        "first_seq",
        "last_seq",
        conflict_names.alias("conflicts"),
    )


def diff_snapshots(feed: DataFrame) -> DataFrame:
    """Return the items added, removed or changed between consecutive snapshots of each setup.

    Each item is deduplicated to one row per night and compared using lag/lead over a single window. A self-join
    to the previous snapshot would shuffle every snapshot twice.
    """
    setup_window = Window.partitionBy("master_name").orderBy("run_date")
    run_calendar = (
        feed.select(*RUN_KEY)
        .distinct()
        .withColumns(
            {
                "night_before": F.lag("run_date").over(setup_window),
                "night_after": F.lead("run_date").over(setup_window),
            }
        )
    )
    items = keep_first_per_key(
        _normalize_for_comparison(feed, TRACKED_FIELDS),
        ["id_item", *RUN_KEY],
        FEED_ORDER,
    )

    item_window = Window.partitionBy("id_item", "master_name").orderBy("run_date")
    change_conditions = {
        name: F.col(name) != F.lag(name).over(item_window) for name in TRACKED_FIELDS
    }
    compared = items.select(
        *RUN_KEY,
        "id_item",
        F.lag("run_date").over(item_window).alias("listed_before"),
        F.lead("run_date").over(item_window).alias("listed_after"),
        matching_condition_names(change_conditions).alias("differing"),
    )
    # A row can emit 'added' or 'changed' for its own run, and 'removed' for the next run if the item is missing there.
    events_expr = """array_compact(array(
        CASE WHEN NOT listed_before <=> night_before
             THEN (run_date, night_before AS previous_date, 'added' AS change, array() AS changed_fields)
             WHEN size(differing) > 0
             THEN (run_date, night_before AS previous_date, 'changed' AS change, differing AS changed_fields) END,
        CASE WHEN NOT listed_after <=> night_after
             THEN (night_after AS run_date, run_date AS previous_date, 'removed' AS change, array() AS changed_fields)
        END))"""
    with_run_dates = lookup(
        compared, measured(run_calendar), RUN_KEY, spread_by="id_item", how="inner"
    )
    changes = with_run_dates.selectExpr(
        "master_name", "id_item", f"inline({events_expr})"
    )
    return changes.select(
        "master_name",
        "run_date",
        "id_item",
        "previous_date",
        "change",
        "changed_fields",
    )


def get_latest_snapshot_runs(feed: DataFrame) -> DataFrame:
    """Return the run key of each setup's latest snapshot."""
    return aggregate_by_keys(feed, ["master_name"], run_date="max(run_date)")


def build_price_group_batches(feed: DataFrame, batch_size: int) -> DataFrame:
    """Batch the item codes of each price group in each setup's latest snapshot, preserving feed order."""
    group_keys = ["master_name", "price_group"]
    item_rows = select_item_rows(
        feed, *RUN_KEY, "feed_seq", "coalesce(price_group, '') AS price_group"
    )
    latest = lookup(
        item_rows,
        measured(get_latest_snapshot_runs(feed)),
        RUN_KEY,
        spread_by="feed_seq",
        how="inner",
    )
    members = measured(
        aggregate_by_keys(latest, [*group_keys, "item_code"], feed_seq="min(feed_seq)")
    )
    ordered = with_group_positions(
        members,
        group_keys,
        "feed_seq",
        skewed_group_range_id(members, group_keys, "feed_seq"),
    )
    batches = collect_ordered_batches(
        ordered, [*group_keys, "group_size"], "item_code", batch_size
    )
    return batches.selectExpr(
        *group_keys, "batch_no", "batch AS item_codes", "group_size AS member_count"
    )


def find_delisted_items(
    items: DataFrame, feed: DataFrame, setups: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return stored items missing from every active setup's latest snapshot, with last-seen date and price count."""
    active_runs = get_latest_snapshot_runs(feed).join(
        setups.filter("is_active"), "master_name", "left_semi"
    )
    current_runs = measured(active_runs.withColumn("is_current", F.lit(True)))
    item_rows = lookup(
        select_item_rows(feed, *RUN_KEY, "feed_seq"),
        current_runs,
        RUN_KEY,
        spread_by="feed_seq",
    )
    feed_status = aggregate_by_keys(
        item_rows,
        ["item_code"],
        last_seen="max(run_date)",
        is_listed="bool_or(is_current)",
    )
    price_counts = aggregate_by_keys(
        prices.filter(all_non_blank("item_code")), ["item_code"], price_rows="count(*)"
    )
    return (
        items.join(feed_status, "item_code", "left")
        .filter("is_listed IS NULL")
        .join(price_counts, "item_code", "left")
        .selectExpr(
            "item_code",
            "disabled",
            "last_seen",
            "coalesce(price_rows, 0) AS price_rows",
        )
    )


def _normalize_for_comparison(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows with a blank item ID and normalize ``fields`` to non-null values that can be compared directly."""

    def normalize_field(name: str) -> Column:
        # No string parses to infinity, so it is a safe sentinel for non-numeric values.
        return (
            F.coalesce(to_number(name), F.lit(float("inf")))
            if name in NUMERIC_FIELDS
            else null_to_empty(name)
        )

    item_rows = feed.filter(all_non_blank("id_item"))
    return item_rows.select(
        *RUN_KEY,
        "id_item",
        "feed_seq",
        *(normalize_field(name).alias(name) for name in fields),
    )
