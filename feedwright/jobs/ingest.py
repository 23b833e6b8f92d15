"""Jobs that ingest raw ERP JSON into typed, ordered tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.functions.text import to_number
from feedwright.jobs.job import job
from feedwright.jobs.run import Options, Run
from feedwright.plans import prices, snapshots
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sources import pages, responses
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import ITEMS, PAGED_FEEDS, RESPONSE_LISTS


@job
def item_feed_file_ingest(run: Run) -> None:
    """Ingest pages of JSON item envelopes from the input directory into a typed feed table and a quarantine table."""
    # Re-parse the pages for each write. This is no slower than caching the whole feed and uses no storage memory.
    reject_reason = prices.reject_reason()
    filter_result = pages.filter_pages(run.inputs, ITEMS, reject_reason.isNotNull())
    valid_df = pages.read_pages(run.inputs, ITEMS, filter_result.offsets).filter(
        reject_reason.isNull()
    )
    rejected_df = filter_result.records.withColumn("reason", reject_reason)
    numeric_cols = {name: to_number(name) for name in snapshots.NUMERIC_FIELDS}
    _upsert_sequenced_records(
        run, tables.ITEM_RECORD, valid_df.withColumns(numeric_cols), "records_added"
    )
    _upsert_sequenced_records(
        run, tables.ITEM_RECORD_QUARANTINE, rejected_df, "rows_quarantined"
    )


@job
def response_ingest(run: Run) -> None:
    """Flatten new ERP responses into one table per record list, and quarantine failed responses."""
    responses_df = responses.count_deliveries(run.inputs.erp_responses)
    if run.has(tables.RESPONSE_LOG):
        logged_df = run.read(tables.RESPONSE_LOG).withColumnRenamed(
            "deliveries", "logged_deliveries"
        )
        delivery_counts_df = logged_df.join(
            responses_df.select("response_id", "deliveries"), "response_id"
        )
        run.upsert(
            tables.RESPONSE_LOG,
            delivery_counts_df.filter("deliveries > logged_deliveries"),
        )
        responses_df = responses_df.join(logged_df, "response_id", "left_anti")

    # Only failed responses need their raw bodies, so null out the rest to avoid caching the payload twice.
    raw_body_cols = {
        name: F.expr(f"IF(outcome = 'ok', NULL, {name})")
        for name in ("request_body", "response_body")
    }
    parsed_df = run.share(
        responses.with_outcome(responses_df).withColumns(raw_body_cols)
    )
    run.insert(
        tables.RESPONSE_LOG,
        parsed_df,
        responses_added="count(*)",
        records_added="sum(record_count)",
    )
    run.quarantine(tables.RESPONSE_QUARANTINE, parsed_df.filter("outcome <> 'ok'"))
    for record_list in RESPONSE_LISTS:
        envelopes_df = parsed_df.selectExpr(
            "response_id", "master_name", record_list.key
        )
        run.insert(
            tables.RESPONSE_RECORDS[record_list.name], record_list.unwrap(envelopes_df)
        )


def convert_pages(
    spark: SparkSession,
    feed_name: str,
    pages_dir: str,
    input_dir: str,
    options: Options = Options(),
) -> None:
    """Convert the JSON pages of one of the ``PAGED_FEEDS`` to a table in ``input_dir``. The table must not exist yet."""
    records_df = pages.read_pages(
        options.inputs(spark, pages_dir), PAGED_FEEDS[feed_name]
    )
    columns = StructType.fromDDL(Inputs.schema_of(feed_name)).names
    records_df.select(*columns).write.parquet(
        Inputs(spark, input_dir).path_of(feed_name)
    )


def _upsert_sequenced_records(
    run: Run, table: Table, records_df: DataFrame, counter_name: str
) -> None:
    """Upsert new records and those whose ``record_no`` was shifted by a late-arriving page."""
    existing_df = run.read(table).selectExpr(*table.key, "record_no AS stored_no")
    changed_df = records_df.join(existing_df, list(table.key), "left").filter(
        "NOT record_no <=> stored_no"
    )
    run.upsert(table, changed_df, **{counter_name: "count_if(stored_no IS NULL)"})
