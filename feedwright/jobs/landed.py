"""Nightly end-to-end jobs that turn landed data into published master data.

Each run ingests and syncs new data, then publishes both results atomically. Late-arriving data is applied according
to its position in the source order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.jobs import customers, discounts, items, legacy_items, pages, shipping
from feedwright.jobs.job import Job
from feedwright.jobs.run import Run
from feedwright.operators.lookup import lookup
from feedwright.operators.ordering import quantile_range_id
from feedwright.operators.sizing import measured
from feedwright.plans.customers import find_rejected_rows
from feedwright.plans.pages import with_record_numbers
from feedwright.plans.shipping import (
    build_method_rows,
    assign_sequence_numbers_by_run,
    validate_rows,
)
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sources.record_lists import (
    CONVEYORS,
    CUSTOMERS,
    ITEMS,
    MASTER_DATA_LISTS,
    SHIPPING_METHODS,
    STORES,
)
from feedwright.sources.responses import RECORD_ORDER, with_outcome
from feedwright.sources.schemas import PAGE_ORDER, RUN_KEY


def _consume_unsynced_rows(run: Run, table: Table) -> DataFrame:
    """Return the rows ingested since the last sync, and advance the watermark to the current batch."""
    watermark_key = f"{table.name}.synced"
    unsynced_rows = run.read(table).filter(
        F.col("batch_no") > run.draft.base.marks.get(watermark_key, 0)
    )
    run.draft.marks[watermark_key] = run.batch_no
    return unsynced_rows


def _with_page_position(records: DataFrame) -> DataFrame:
    """Set ``feed_seq`` to a struct of the ``PAGE_ORDER`` columns, so it stays stable when pages arrive late."""
    return records.withColumn("feed_seq", F.struct(*PAGE_ORDER))


def _sync_items(run: Run) -> None:
    landing_tables = tables.PAGE_TABLES[ITEMS.name]
    lineage = items.LineageTables(tables.PAGE_ITEM_SOURCE, tables.PAGE_PRICE_SOURCE)
    items.apply_item_feed(
        run,
        _with_page_position(_consume_unsynced_rows(run, landing_tables.records)),
        lineage,
        landing_tables.rejected,
    )


def _sync_customers(run: Run) -> None:
    landing_tables = tables.PAGE_TABLES[CUSTOMERS.name]
    lineage_table = tables.PAGE_CUSTOMER_SOURCE
    records = _consume_unsynced_rows(run, landing_tables.records)
    customers.merge_customers(run, records, PAGE_ORDER, lineage_table)
    run.quarantine(
        landing_tables.rejected,
        find_rejected_rows(
            records,
            customers.get_customers_from_other_sources(run, lineage_table),
            PAGE_ORDER,
        ),
    )
    customers.add_customer_groups(run, records, is_sync=True)


def _sync_shipping_methods(run: Run) -> None:
    """Sync shipping methods from the feed runs that have a new page or a quarantined record that is now valid.

    A customer's sequence of consecutive rows never spans runs, so the other runs need no reprocessing.
    """
    landing_tables = tables.PAGE_TABLES[SHIPPING_METHODS.name]

    def validate(records: DataFrame) -> DataFrame:
        return validate_rows(
            records,
            run.read(tables.CUSTOMER),
            run.read(tables.SHIPPING_TYPE),
            *PAGE_ORDER,
        )

    newly_valid_rows = run.share(
        validate(_with_page_position(run.read(landing_tables.rejected))).filter(
            "is_valid"
        )
    )
    affected_runs = measured(
        _consume_unsynced_rows(run, landing_tables.log)
        .select(*RUN_KEY)
        .union(newly_valid_rows.select(*RUN_KEY))
        .distinct()
    )
    affected_pages = run.read(landing_tables.log).join(
        affected_runs, list(RUN_KEY), "left_semi"
    )
    min_run_date = affected_runs.agg(F.min("run_date")).first()[0]
    records = with_record_numbers(
        run.read(landing_tables.records).filter(
            F.col("run_date") >= F.lit(min_run_date)
        ),
        affected_pages,
    )
    validated_rows = run.share(validate(records))
    run.delete(landing_tables.rejected, newly_valid_rows)
    run.quarantine(landing_tables.rejected, validated_rows.filter("NOT is_valid"))

    sequenced_rows = run.share(
        assign_sequence_numbers_by_run(
            validated_rows.filter("is_valid"),
            quantile_range_id(validated_rows, "feed_seq"),
        )
    )
    applied_runs = run.read(tables.PAGE_METHOD_SOURCE).select(
        "customer_number", F.struct(*RUN_KEY).alias("applied_run")
    )
    method_rows = lookup(
        build_method_rows(sequenced_rows, *RUN_KEY),
        applied_runs,
        ["customer_number"],
        spread_by="idx",
    )
    current_methods = run.share(
        method_rows.filter(
            F.col("applied_run").isNull() | (F.struct(*RUN_KEY) >= F.col("applied_run"))
        )
    )
    run.upsert(tables.PAGE_METHOD_SOURCE, current_methods.filter("idx = 1"))
    # feed_seq is numbered over the affected runs only, so it is not stored.
    shipping.replace_method_lists(
        run, current_methods.withColumn("feed_seq", F.lit(None).cast("bigint"))
    )


def _ingest_responses(run: Run) -> None:
    master_data_responses = run.inputs.erp_responses.filter(
        F.col("endpoint").isin(
            [record_list.endpoint for record_list in MASTER_DATA_LISTS]
        )
    )
    new_responses = master_data_responses.join(
        run.read(tables.PARSED_RESPONSE), "response_id", "left_anti"
    ).dropDuplicates(["response_id"])
    column_exprs = {
        "batch_no": F.lit(run.batch_no),
        "response_body": F.expr("IF(outcome = 'ok', NULL, response_body)"),
    }
    parsed_responses = run.share(with_outcome(new_responses).withColumns(column_exprs))
    run.insert(
        tables.PARSED_RESPONSE,
        parsed_responses,
        responses_added="count(*)",
        records_added="sum(record_count)",
    )
    run.quarantine(
        tables.RESPONSE_QUARANTINE, parsed_responses.filter("outcome <> 'ok'")
    )


def _sync_responses(run: Run) -> None:
    """Apply only new responses, since discount levels, items, prices and customers track their source response."""
    new_responses = _consume_unsynced_rows(run, tables.PARSED_RESPONSE)
    min_id_by_endpoint = dict(
        new_responses.groupBy("endpoint").min("response_id").collect()
    )
    if not min_id_by_endpoint:
        return
    discounts.sync_discount_levels(run, new_responses, tables.RESPONSE_LEVEL_SOURCE)
    legacy_items.apply_legacy_items(
        run,
        new_responses,
        items.LineageTables(tables.LEGACY_ITEM_SOURCE, tables.LEGACY_PRICE_SOURCE),
    )
    records = customers.validate_legacy_records(run, new_responses)
    customers.merge_customers(run, records, RECORD_ORDER, tables.LEGACY_CUSTOMER_SOURCE)

    # Carriers and stores are small settings lists, so replay an endpoint's newer responses after a late one.
    for record_list, apply_fn in (
        (CONVEYORS, shipping.apply_conveyors),
        (STORES, shipping.apply_stores),
    ):
        apply_fn(
            run,
            run.read(tables.PARSED_RESPONSE).filter(
                F.col("response_id")
                >= F.lit(min_id_by_endpoint.get(record_list.endpoint))
            ),
        )


landed_item_sync = Job(
    "landed_item_sync",
    "Ingest the new item pages, and sync units, groups, price lists, items, conversions and prices from them.",
    (*pages.item_page_ingest.stages, _sync_items),
)

landed_customer_sync = Job(
    "landed_customer_sync",
    "Ingest the new customer and shipping pages, insert the new customers and replace their shipping methods.",
    (
        *pages.customer_feed_file_ingest.stages,
        *pages.shipping_feed_file_ingest.stages,
        _sync_customers,
        _sync_shipping_methods,
    ),
)

incremental_response_sync = Job(
    "incremental_response_sync",
    "Parse the new ERP responses, and apply them to levels, carriers, stores and the older item and customer syncs.",
    (_ingest_responses, _sync_responses),
)
