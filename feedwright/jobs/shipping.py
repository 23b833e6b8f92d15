"""Jobs that sync stores, shipping types and customer shipping methods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import is_blank
from feedwright.jobs.job import job
from feedwright.jobs.pages import read_feed_table
from feedwright.jobs.run import Run
from feedwright.operators.children import find_surplus_children
from feedwright.operators.ordering import quantile_range_id
from feedwright.plans import carriers, shipping, stores
from feedwright.sinks import tables
from feedwright.sources.record_lists import CONVEYORS
from feedwright.sources.responses import get_usable_responses


@job
def store_sync(run: Run) -> None:
    """Soft-delete stores that the ERP no longer lists, restore those that it does, and insert new ones."""
    apply_stores(run, run.inputs.erp_responses)


def apply_stores(run: Run, responses: DataFrame) -> None:
    """Run the store sync on the given ERP responses."""
    run.upsert(
        tables.STORE,
        stores.compute_store_changes(responses, run.read(tables.STORE)),
        store_add="count_if(change = 'insert')",
        store_update="count_if(change = 'update')",
    )


@job
def conveyor_sync(run: Run) -> None:
    """Upsert the carriers' shipping types and merge the feed's weekday flags into their weekly schedules."""
    apply_conveyors(run, run.inputs.erp_responses)


def apply_conveyors(run: Run, responses: DataFrame) -> None:
    """Run the carrier sync on the given ERP responses."""
    usable_df = run.share(get_usable_responses(responses, CONVEYORS))
    records_df = CONVEYORS.unwrap(usable_df)
    weekdays_df = carriers.aggregate_weekday_records(records_df)
    shipping_types_df = run.read(tables.SHIPPING_TYPE)
    run.upsert(
        tables.WEEKLY_SCHEDULE,
        carriers.compute_schedule_changes(
            weekdays_df, run.read(tables.WEEKLY_SCHEDULE)
        ),
    )
    run.insert(
        tables.SHIPPING_TYPE,
        carriers.build_new_shipping_types(weekdays_df, shipping_types_df),
    )

    rejected_df = records_df.filter(is_blank("shipment_method")).withColumn(
        "reason", F.lit("blank_method")
    )
    run.quarantine(tables.CONVEYOR_QUARANTINE, rejected_df)
    run.count(
        carriers.compute_response_counters(usable_df, shipping_types_df),
        conveyor_total="sum(total_conveyor)",
        conveyor_add="sum(count_conveyor_add)",
        conveyor_update="sum(count_conveyor_update)",
    )


@job
def customer_shipping_sync(run: Run) -> None:
    """Replace each customer's shipping methods with their last contiguous group of rows in the shipping feed."""
    sequenced_df = run.share(_build_sequenced_feed(run))
    _write_errors(run, sequenced_df)
    replace_method_lists(run, shipping.build_method_rows(sequenced_df))
    run.count(
        sequenced_df,
        shipping_total="count(*)",
        shipping_errors="count_if(NOT is_valid)",
    )


@job
def shipping_rejects(run: Run) -> None:
    """Write shipping feed rows with an unknown customer or method to the error table."""
    _write_errors(run, _build_sequenced_feed(run))


def replace_method_lists(run: Run, methods_df: DataFrame) -> None:
    """Replace the full method list of each customer in ``methods_df``, the output of ``build_method_rows``."""
    methods_df = run.share(methods_df)
    table = tables.CUSTOMER_SHIPPING_METHOD
    run.upsert(table, methods_df, list_replacements="sum(IF(idx = 1, streaks, 0))")
    run.delete(
        table, find_surplus_children(run.read(table), methods_df, "customer_number")
    )


def _build_sequenced_feed(run: Run) -> DataFrame:
    feed_df = read_feed_table(run, "shipping_feed")
    validated_df = shipping.validate_rows(
        feed_df, run.read(tables.CUSTOMER), run.read(tables.SHIPPING_TYPE)
    )
    return shipping.assign_sequence_numbers(
        validated_df, quantile_range_id(feed_df, "feed_seq")
    )


def _write_errors(run: Run, sequenced_df: DataFrame) -> None:
    run.quarantine(tables.SHIPPING_ERROR, shipping.build_numbered_errors(sequenced_df))
