"""Streaming jobs for raw ERP responses, which may arrive late or be delivered more than once."""

from pyspark.sql import DataFrame

from feedwright.jobs import discounts
from feedwright.jobs.run import Run
from feedwright.operators.merge import (
    filter_superseding_rows,
    union_with_previous_aggregates,
)
from feedwright.operators.sizing import measured
from feedwright.operators.totals import sum_counters_by_key
from feedwright.plans import feed_profile, levels, stock
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sources.record_lists import LEVELS, STOCK
from feedwright.sources.responses import with_failure_reason
from feedwright.streaming.stream import stream


@stream("erp_responses", where=f"endpoint = '{LEVELS.endpoint}'")
def level_upsert_stream(run: Run, batch: DataFrame) -> None:
    """Upsert discount levels as responses arrive, using the latest record in source order."""
    responses_df = _deduplicate_responses(run, batch, tables.LEVEL_RESPONSE_LEDGER)
    records_df = run.share(
        levels.extract_level_records(responses_df, run.read(tables.CUSTOMER_GROUP))
    )
    run.focus_on(
        records_df.select("id_level"), tables.LEVEL_SOURCE, tables.DISCOUNT_LEVEL
    )
    discounts.upsert_levels(
        run,
        discounts.merge_with_level_history(
            run, levels.aggregate_feed_levels(records_df), tables.LEVEL_SOURCE
        ),
    )

    discounts.quarantine_level_records(run, records_df)
    failed_df = with_failure_reason(responses_df).filter("failure IS NOT NULL")
    run.quarantine(
        tables.RESPONSE_QUARANTINE, failed_df.withColumnRenamed("failure", "outcome")
    )


@stream("erp_responses", where=f"endpoint = '{STOCK.endpoint}'")
def stock_level_stream(run: Run, batch: DataFrame) -> None:
    """Upsert stock levels from stock check responses, keeping the latest check for each item."""
    latest_stock_df = measured(stock.get_latest_stock(batch))
    run.focus_on(latest_stock_df.select("item_code"), tables.STOCK_LEVEL)
    run.upsert(
        tables.STOCK_LEVEL,
        filter_superseding_rows(
            latest_stock_df,
            run.read(tables.STOCK_LEVEL),
            ["item_code"],
            ["response_id"],
        ),
    )


@stream(
    "erp_responses",
    "response_id",
    "endpoint",
    "requested_at",
    "landed_at",
    "status_code",
    "response_body",
)
def response_health_stream(run: Run, batch: DataFrame) -> None:
    """Monitor the ERP connection: count calls, failures by reason and late arrivals per endpoint and hour."""
    validated_df = with_failure_reason(batch).drop("response_body", "body")
    counts_df = feed_profile.response_health(
        _deduplicate_responses(run, validated_df, tables.HEALTH_RESPONSE_LEDGER)
    )
    partial_counts_df = union_with_previous_aggregates(
        run.share(counts_df), run.read(tables.RESPONSE_HEALTH), feed_profile.HEALTH_KEY
    )
    run.upsert(
        tables.RESPONSE_HEALTH,
        sum_counters_by_key(feed_profile.HEALTH_KEY, partial_counts_df),
    )


def _deduplicate_responses(run: Run, batch: DataFrame, ledger: Table) -> DataFrame:
    """Return the distinct responses not seen in earlier batches and record their IDs in ``ledger``.

    A redelivery can arrive at any time, so IDs can never expire. They are stored in a table, at eight bytes
    of disk each, rather than in executor state.
    """
    run.focus_on(batch.select("response_id"), ledger)
    unseen_df = run.share(
        batch.dropDuplicates(["response_id"]).join(
            run.read(ledger), "response_id", "left_anti"
        )
    )
    run.insert(ledger, unseen_df)
    return unseen_df
