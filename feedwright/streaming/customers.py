"""Streaming jobs for the customer and shipping feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.jobs import customers as steps
from feedwright.jobs.run import Run
from feedwright.jobs.shipping import replace_method_lists
from feedwright.operators.ordering import quantile_range_id, select_adjacent_streaks
from feedwright.operators.sizing import measured
from feedwright.operators.totals import union_all
from feedwright.plans import customers, shipping
from feedwright.sinks import tables
from feedwright.sources.schemas import FEED_ORDER
from feedwright.streaming.stream import stream

# Key in the snapshot's marks that stores the min and max feed_seq of the shipping ledger.
_LEDGER_SEQ_RANGE_KEY = "shipping_ledger.ends"


@stream("customer_feed")
def customer_insert_stream(run: Run, batch: DataFrame) -> None:
    """Insert customers, addresses and contacts as feed pages arrive, using each customer's earliest row."""
    run.focus_on(
        batch.select("customer_number"), tables.CUSTOMER_SOURCE, tables.CUSTOMER
    )
    steps.merge_customers(run, batch, FEED_ORDER, tables.CUSTOMER_SOURCE)
    rejected_df = customers.find_rejected_rows(
        batch, steps.get_customers_from_other_sources(run, tables.CUSTOMER_SOURCE)
    )
    run.quarantine(tables.CUSTOMER_QUARANTINE, rejected_df)
    steps.add_customer_groups(run, batch, is_sync=True)


@stream("shipping_feed", "feed_seq", "customer_number", "shipping_method")
def customer_shipping_stream(run: Run, batch: DataFrame) -> None:
    """Replace customers' shipping methods incrementally, handling late rows that extend or split a streak."""
    run.focus_on(batch.select("customer_number"), tables.CUSTOMER)
    validated_df = run.share(
        shipping.validate_rows(
            batch, run.read(tables.CUSTOMER), run.read(tables.SHIPPING_TYPE)
        )
    )
    new_df = validated_df.filter("is_valid").withColumn("is_fresh", F.lit(True))
    run.insert(tables.SHIPPING_LEDGER, new_df.sortWithinPartitions("feed_seq"))
    run.quarantine(tables.SHIPPING_ERROR, shipping.build_error_rows(validated_df))

    affected_df = new_df
    ledger_seq_range = run.draft.base.marks.get(
        _LEDGER_SEQ_RANGE_KEY
    ) or _get_feed_seq_range(run.read(tables.SHIPPING_LEDGER))
    if ledger_seq_range:
        adjacent_df = select_adjacent_streaks(
            run.read(tables.SHIPPING_LEDGER),
            new_df,
            "customer_number",
            "feed_seq",
            ledger_seq_range,
        )
        affected_df = union_all(
            [
                new_df,
                measured(adjacent_df).selectExpr(
                    "*", "true AS is_valid", "false AS is_fresh"
                ),
            ]
        )
    seq_bounds = [*ledger_seq_range, *_get_feed_seq_range(new_df)]
    run.draft.marks[_LEDGER_SEQ_RANGE_KEY] = seq_bounds and [
        min(seq_bounds),
        max(seq_bounds),
    ]

    run.focus_on(affected_df.select("customer_number"), tables.CUSTOMER_SHIPPING_METHOD)
    sequenced_df = run.share(
        shipping.assign_sequence_numbers(
            affected_df, quantile_range_id(affected_df, "feed_seq"), "is_fresh"
        )
    )
    streaks_df = run.share(
        shipping.build_method_rows(
            sequenced_df, "is_fresh OR previous_is_fresh AS is_touched"
        )
    )
    replace_method_lists(
        run,
        shipping.select_superseding_streaks(
            streaks_df, run.read(tables.CUSTOMER_SHIPPING_METHOD)
        ),
    )


def _get_feed_seq_range(df: DataFrame) -> list[int]:
    return [
        bound
        for bound in df.agg(F.min("feed_seq"), F.max("feed_seq")).first()
        if bound is not None
    ]
