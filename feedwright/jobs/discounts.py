"""Jobs that maintain discount levels, level groups and the item class table."""

from pyspark.sql import DataFrame

from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.operators.merge import union_with_previous_aggregates
from feedwright.plans import classes, levels
from feedwright.sinks import tables
from feedwright.sinks.table import Table


@job
def level_sync(run: Run) -> None:
    """Upsert the discount levels fetched for each synced customer group, and add the missing level groups."""
    sync_discount_levels(run, run.inputs.erp_responses)


def sync_discount_levels(
    run: Run, responses_df: DataFrame, lineage_table: Table | None = None
) -> None:
    """Sync discount levels from the given responses. Pass ``lineage_table`` to handle out-of-order responses."""
    records_df = run.share(
        levels.extract_level_records(responses_df, run.read(tables.CUSTOMER_GROUP))
    )
    incoming_df = levels.aggregate_feed_levels(records_df)
    upsert_levels(
        run,
        (
            incoming_df
            if lineage_table is None
            else merge_with_level_history(run, incoming_df, lineage_table)
        ),
    )
    quarantine_level_records(run, records_df)
    run.count(records_df, level_total="count(*)")
    run.count(
        levels.with_is_new(incoming_df, run.read(tables.DISCOUNT_LEVEL)),
        level_created="count_if(is_new)",
        level_updated="sum(record_count - int(is_new))",
    )


@job
def level_group_sync(run: Run) -> None:
    """Insert the level groups that appear in the discount level feed but not in the storefront."""
    records_df = levels.extract_level_records(
        run.inputs.erp_responses, run.read(tables.CUSTOMER_GROUP)
    )
    _add_level_groups(run, records_df.filter("reason IS NULL"))


@job
def class_sync(run: Run) -> None:
    """Insert a class row listing the item SKUs for each discount level group that does not have one yet."""
    pending_df = classes.find_pending_classes(
        run.read(tables.LEVEL_GROUP),
        run.read(tables.DISCOUNT_LEVEL),
        run.read(tables.ITEM_CLASS),
        strict=run.options.strict_classes,
    )
    new_classes_df = classes.build_class_rows(
        pending_df, classes.aggregate_class_skus(pending_df, run.read(tables.ITEM))
    )
    run.insert(tables.ITEM_CLASS, new_classes_df, class_add="count(*)")


def merge_with_level_history(
    run: Run, incoming_df: DataFrame, lineage_table: Table
) -> DataFrame:
    """Merge incoming levels with the previous aggregates in ``lineage_table``, then upsert and return the result."""
    merged_df = run.share(
        levels.merge_levels(
            union_with_previous_aggregates(
                incoming_df, run.read(lineage_table), levels.LEVEL_KEY_COLUMNS
            )
        )
    )
    run.upsert(lineage_table, merged_df)
    return merged_df


def upsert_levels(run: Run, incoming_df: DataFrame) -> None:
    """Upsert incoming levels into the discount level table, and add their missing groups."""
    run.upsert(
        tables.DISCOUNT_LEVEL,
        levels.compute_level_changes(incoming_df, run.read(tables.DISCOUNT_LEVEL)),
    )
    _add_level_groups(run, incoming_df)


def quarantine_level_records(run: Run, records_df: DataFrame) -> None:
    """Write invalid level records to the quarantine table."""
    run.quarantine(tables.LEVEL_QUARANTINE, records_df.filter("reason IS NOT NULL"))


def _add_level_groups(run: Run, incoming_df: DataFrame) -> None:
    new_groups_df = levels.build_new_level_groups(
        incoming_df, run.read(tables.LEVEL_GROUP)
    )
    run.insert(tables.LEVEL_GROUP, new_groups_df, level_group_created="count(*)")
