"""Ordering of ingested pages. Window functions run over one row per page or run, never over individual records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys
from feedwright.sources.schemas import RUN_KEY


def with_record_numbers(records: DataFrame, page_log: DataFrame) -> DataFrame:
    """Add ``landed_at`` and the 1-based positions ``record_no`` (within the run) and ``feed_seq`` (within the feed).

    Late-arriving pages shift these numbers, so they are computed from ``page_log`` at read time and never stored.
    """
    run_counts = aggregate_by_keys(page_log, RUN_KEY, records="sum(record_count)")
    run_offsets = run_counts.select(
        *RUN_KEY,
        (F.sum("records").over(Window.orderBy(*RUN_KEY)) - F.col("records")).alias(
            "run_start"
        )
    )
    page_start = F.sum("record_count").over(_run_window()) - F.col("record_count")
    page_offsets = page_log.withColumn("page_start", page_start).join(
        run_offsets, list(RUN_KEY)
    )
    records_with_offsets = records.join(
        measured(
            page_offsets.select("page_id", "landed_at", "run_start", "page_start")
        ),
        "page_id",
    )
    return records_with_offsets.selectExpr(
        *records.columns,
        "landed_at",
        "page_start + position AS record_no",
        "run_start + record_no AS feed_seq"
    )


def find_page_gaps(page_log: DataFrame) -> DataFrame:
    """Return each range of missing page numbers between two pages of a run."""
    adjacent_pages = page_log.withColumn(
        "previous_no", F.lag("page_no").over(_run_window())
    ).filter("previous_no < page_no")
    gaps = adjacent_pages.selectExpr(
        *RUN_KEY, "previous_no + 1 AS first_missing", "page_no - 1 AS last_missing"
    )
    return gaps.filter("first_missing <= last_missing")


def _run_window() -> Window:
    return Window.partitionBy(*RUN_KEY).orderBy("page_no", "page_id")
