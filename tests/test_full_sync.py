"""Test the full sync end to end: dependencies between stages, idempotent reruns and export of the result."""

import pytest
from pyspark.sql.types import ArrayType, StructField, StructType

from feedwright.jobs import chains, export
from feedwright.jobs.job import RunReport
from feedwright.queries.expected import load_expected_sql
from feedwright.sinks import tables
from feedwright.sinks.target import Target
from feedwright.sources.inputs import Inputs
from tests.compare import assert_same_rows, run_reference_sql
from tests.inputs import NOON, collect_sorted_rows


@pytest.fixture(scope="module")
def synced(spark, odd_dir, tmp_path_factory) -> RunReport:
    return chains.full_master_sync(
        spark, odd_dir, str(tmp_path_factory.mktemp("full")), NOON
    )


def test_publishes_single_version_with_rows_from_current_and_legacy_feeds(
    synced, odd_dir, odd_rows
):
    def get_expected_keys(
        key_column: str, stored_table: str, *queries: str
    ) -> list[tuple]:
        inserted_keys = (
            value
            for query in queries
            for value in run_reference_sql(load_expected_sql(query), odd_dir)[
                key_column
            ].to_pylist()
        )
        return sorted(
            (value,)
            for value in {
                *inserted_keys,
                *(row[key_column] for row in odd_rows[stored_table]),
            }
        )

    assert synced.snapshot.version == 1
    expected_items = get_expected_keys(
        "item_code", "item_master", "item_insert", "legacy_item_sync"
    )
    assert collect_sorted_rows(synced.table(tables.ITEM), "item_code") == expected_items
    expected_customers = get_expected_keys(
        "customer_number", "customer_master", "customer_sync", "legacy_customer_sync"
    )
    assert (
        collect_sorted_rows(synced.table(tables.CUSTOMER), "customer_number")
        == expected_customers
    )


def test_downstream_stages_read_rows_inserted_upstream(synced, odd_rows):
    latest_rows = {
        row["id_item"]: row
        for row in sorted(odd_rows["item_feed"], key=lambda row: row["feed_seq"])
    }
    new_items = collect_sorted_rows(
        synced.table(tables.ITEM).filter("creation IS NOT NULL"),
        "item_code",
        "full_description",
    )
    assert new_items and all(
        description == latest_rows.get(code, {}).get("full_description")
        for code, description in new_items
    )

    new_attributes_df = synced.table(tables.ITEM_ATTRIBUTE).filter(
        "creation IS NOT NULL"
    )
    assert set(collect_sorted_rows(new_attributes_df, "length(code_id)")) == {(25,)}

    new_customers_df = synced.changes(tables.CUSTOMER)
    assert (
        not synced.table(tables.CUSTOMER_SHIPPING_METHOD)
        .join(new_customers_df, "customer_number")
        .isEmpty()
    )


def test_summary_reports_row_count_for_every_published_table(synced):
    expected = [
        (name, synced.table(tables.TABLES_BY_NAME[name]).count())
        for name in sorted(synced.snapshot.tables)
    ]
    assert (
        collect_sorted_rows(synced.table_sizes(), "table_name", "table_rows")
        == expected
    )


def test_rerun_is_idempotent(spark, synced, odd_dir):
    rerun_report = chains.full_master_sync(
        spark, odd_dir, synced.snapshot.target.folder
    )
    for table in map(tables.TABLES_BY_NAME.get, rerun_report.snapshot.tables):
        assert_same_rows(rerun_report.table(table), synced.table(table))


def test_export_seeds_new_target_with_same_master_data(
    spark, synced, odd_dir, tmp_path
):
    export.export_master_data(
        synced.snapshot.target.snapshot(0), Inputs(spark, odd_dir), str(tmp_path)
    )
    export.export_master_data(synced.snapshot, Inputs(spark, odd_dir), str(tmp_path))
    # These columns have no counterpart in the stored table schemas.
    excluded_columns = {
        tables.PRICE_LIST: {"selling", "enabled"},
        tables.UOM_CONVERSION: {"created_in"},
        tables.ITEM_ATTRIBUTE: {"row_name"},
        tables.ITEM_DEFAULT: {"row_name", "idx"},
        tables.ITEM_CLASS: {"sku_list", "id_level"},
        tables.WEEKLY_SCHEDULE: {"created_by"},
        tables.CUSTOMER_SHIPPING_METHOD: {"feed_seq"},
    }
    exported_inputs = Inputs(spark, export.get_latest_export_dir(spark, str(tmp_path)))
    for table in export.ADDITIONAL_TABLES:
        assert_same_rows(
            spark.read.parquet(exported_inputs.path_of(table.name)), synced.table(table)
        )
    for table in (table for table in tables.TABLES_BY_NAME.values() if table.seed):
        columns = [
            name
            for name in table.column_names
            if name not in excluded_columns.get(table, ())
        ]
        assert_same_rows(
            table.seed(exported_inputs).select(*columns),
            synced.table(table).select(*columns),
        )


def test_export_of_unmodified_target_matches_stored_data(spark, odd_dir, target_dir):
    inputs = Inputs(spark, odd_dir)
    for name in export.STORED_TABLES:
        exported_df, stored_df = export.build_stored_table(
            Target(spark, target_dir).snapshot(), inputs, name
        ), inputs.read(name)
        assert exported_df.dtypes == stored_df.dtypes
        columns = [
            column
            for field in stored_df.schema
            for column in get_field_expressions(field)
        ]
        assert_same_rows(
            exported_df.selectExpr(*columns), stored_df.selectExpr(*columns)
        )


def get_field_expressions(field: StructField) -> list[str]:
    """Return select expressions for a column, splitting an array of structs into one array per field."""
    if not isinstance(field.dataType, ArrayType):
        return [field.name]
    element_type = field.dataType.elementType
    paths = (
        [f"{field.name}.{name}" for name in element_type.names]
        if isinstance(element_type, StructType)
        else [field.name]
    )
    return [f"coalesce({path}, array())" for path in paths]
