"""Read the paginated snapshots landed by the ERP client, stored as one JSON envelope per numbered page.

    <folder>/run_date=2025-03-03/master_name=MS-001/page=1/<any name>.json

Page numbers may start at any value and have gaps, and a page may hold any number of records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import null_to_empty
from feedwright.operators.sizing import measured
from feedwright.operators.totals import aggregate_by_keys
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import RecordList
from feedwright.sources.schemas import RUN_KEY

# feed_seq is offset by the run date's epoch day times this stride, so that dates can be read independently.
NIGHTLY_SEQUENCE_STRIDE = 10**14
_DUPLICATE_PAGE_ERROR_SQL = "raise_error(concat_ws(' ', 'More than one file holds page', page, 'of', master_name, run_date))"
_PAGE_KEY_COLUMNS = [*RUN_KEY, "page"]


class FilteredPages(NamedTuple):
    """A subset of the rows of ``read_pages``, plus the page ``offsets`` needed to number all records."""

    records: DataFrame
    offsets: DataFrame


def read_pages(
    inputs: Inputs, records: RecordList, offsets: DataFrame | None = None
) -> DataFrame:
    """Read the folder's pages as one row per record, with its run key and its page's ``landed_at`` time.

    ``record_no`` is the record's 1-based position within its run, and ``feed_seq`` orders records across runs.
    Both are computed over all landed pages, so they increase if an earlier page arrives late; ``page`` and
    ``position`` never change. Window functions run only over the page sizes. A malformed page fails the read.
    Computing page sizes takes an extra scan, unless the ``offsets`` from ``filter_pages`` are passed in.
    """
    if offsets is None:
        pruned_df = _read_envelopes(
            inputs, f"{records.key} array<struct<{next(iter(records.fields))} string>>"
        )
        offsets = _compute_page_offsets(_with_page_size(pruned_df, records))
    return _assign_record_numbers(
        records.unwrap(
            _read_envelopes(inputs, records.json_schema).join(
                offsets, _PAGE_KEY_COLUMNS
            )
        ),
        records,
    )


def filter_pages(
    inputs: Inputs, records: RecordList, condition: Column
) -> FilteredPages:
    """Return the records matching a selective ``condition``, computing the page offsets in the same scan."""
    pages_df = _with_page_size(_read_envelopes(inputs, records.json_schema), records)
    # Offsets are computed from each page's first row, so pad empty pages with a placeholder row.
    padded_df = pages_df.withColumn(
        records.key, F.expr(f"IF(size = 0, array(NULL), {records.key})")
    )
    flagged_df = records.unwrap(padded_df).withColumn(
        "is_wanted", condition & F.expr("size > 0")
    )
    filtered_df = measured(flagged_df.filter("position = 1 OR is_wanted"))
    offsets = _compute_page_offsets(filtered_df.filter("position = 1"))
    return FilteredPages(
        _assign_record_numbers(
            filtered_df.filter("is_wanted").join(offsets, _PAGE_KEY_COLUMNS), records
        ),
        offsets,
    )


def read_page_files(inputs: Inputs, folder: str, records: RecordList) -> DataFrame:
    """Read one feed's files as unparsed ``feed_pages`` rows. ``page_id`` hashes the partition values and file name."""
    schema = "value string, run_date date, master_name string, page bigint"
    files_df = inputs.spark.read.schema(schema).text(folder, wholetext=True)
    pages_df = files_df.select(
        F.xxhash64(*RUN_KEY, "page", "_metadata.file_name").alias("page_id"),
        F.lit(records.endpoint).alias("feed"),
        null_to_empty("master_name").alias("master_name"),
        "run_date",
        F.col("page").alias("page_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
    return inputs.narrow(pages_df)


def _with_page_size(envelopes_df: DataFrame, records: RecordList) -> DataFrame:
    return envelopes_df.withColumn(
        "size", F.expr(f"coalesce(array_size({records.key}), 0)")
    )


def _compute_page_offsets(page_sizes_df: DataFrame) -> DataFrame:
    run_window = Window.partitionBy(*RUN_KEY).orderBy("page")
    date_window = Window.partitionBy("run_date").orderBy("master_name", "page")
    return measured(
        aggregate_by_keys(
            page_sizes_df,
            _PAGE_KEY_COLUMNS,
            size=f"IF(count(*) = 1, sum(size), {_DUPLICATE_PAGE_ERROR_SQL})",
        )
        .withColumn("before_in_run", F.sum("size").over(run_window) - F.col("size"))
        .withColumn("before_in_night", F.sum("size").over(date_window) - F.col("size"))
        .drop("size")
    )


def _assign_record_numbers(df: DataFrame, records: RecordList) -> DataFrame:
    return df.selectExpr(
        f"unix_date(run_date) * {NIGHTLY_SEQUENCE_STRIDE} + before_in_night + position AS feed_seq",
        *_PAGE_KEY_COLUMNS,
        "position",
        "landed_at",
        "before_in_run + position AS record_no",
        *records.fields.values(),
    )


def _read_envelopes(inputs: Inputs, envelope_schema: str) -> DataFrame:
    reader = inputs.spark.read.schema(
        f"{envelope_schema}, run_date date, master_name string, page bigint"
    )
    pages_df = reader.json(inputs.folder, multiLine=True, mode="FAILFAST")
    # Partition folder names cannot distinguish an empty string from null.
    metadata_columns = {
        "master_name": null_to_empty("master_name"),
        "landed_at": F.col("_metadata.file_modification_time"),
    }
    return inputs.narrow(pages_df.withColumns(metadata_columns))
