"""Ingest the landed pages of the item, customer and shipping feeds. Each page is parsed by exactly one job run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.operators.totals import union_all
from feedwright.plans.pages import with_record_numbers, find_page_gaps
from feedwright.sinks import tables
from feedwright.sources.json_objects import with_json_object
from feedwright.sources.pages import read_page_files
from feedwright.sources.record_lists import (
    CUSTOMERS,
    ITEMS,
    PAGED_FEEDS,
    SHIPPING_METHODS,
    RecordList,
)


@job
def item_page_ingest(run: Run) -> None:
    """Parse new item pages into records, quarantine malformed pages and report page gaps."""
    _ingest_pages(run, ITEMS)


@job
def customer_feed_file_ingest(run: Run) -> None:
    """Parse new customer pages into records, quarantine malformed pages and report page gaps."""
    _ingest_pages(run, CUSTOMERS)


@job
def shipping_feed_file_ingest(run: Run) -> None:
    """Parse new shipping pages into records, quarantine malformed pages and report page gaps."""
    _ingest_pages(run, SHIPPING_METHODS)


def read_feed_table(run: Run, feed_name: str) -> DataFrame:
    """Read one of the ``PAGED_FEEDS`` from the input directory, or from the ingested pages if ``from_pages`` is set."""
    if not run.options.from_pages:
        return getattr(run.inputs, feed_name)
    landing_tables = tables.PAGE_TABLES[PAGED_FEEDS[feed_name].name]
    return run.inputs.narrow(
        with_record_numbers(
            run.read(landing_tables.records), run.read(landing_tables.log)
        )
    )


def _ingest_pages(run: Run, record_list: RecordList) -> None:
    landing_tables = tables.PAGE_TABLES[record_list.name]
    if run.options.pages_dir:
        raw_pages = read_page_files(
            run.inputs, f"{run.options.pages_dir}/{record_list.endpoint}", record_list
        )
    else:
        raw_pages = run.inputs.feed_pages.filter(F.col("feed") == record_list.endpoint)
    new_pages = raw_pages.join(
        run.read(landing_tables.log), "page_id", "left_anti"
    ).dropDuplicates(["page_id"])

    # Keep the raw body only for malformed pages, to avoid storing valid pages twice.
    parsed_pages = with_json_object(
        new_pages, "body", record_list.json_schema, "envelope"
    ).selectExpr(
        *(col_name for col_name in new_pages.columns if col_name != "body"),
        "IF(envelope_is_object, NULL, body) AS body",
        "IF(envelope_is_object, NULL, 'malformed') AS reason",
        f"envelope.{record_list.key}",
        f"coalesce(array_size(envelope.{record_list.key}), 0) AS record_count",
        f"{run.batch_no}L AS batch_no",
    )
    pages = run.share(parsed_pages)
    run.insert(landing_tables.log, pages, pages_added="count(*)")
    run.insert(
        landing_tables.records, record_list.unwrap(pages), records_added="count(*)"
    )
    run.insert(
        landing_tables.unreadable,
        pages.filter("reason IS NOT NULL"),
        pages_quarantined="count(*)",
    )
    run.replace(
        landing_tables.gaps,
        find_page_gaps(union_all([run.read(landing_tables.log), pages])),
        page_gaps="count(*)",
    )
