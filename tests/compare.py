"""Compare a DataFrame with the result of a DuckDB query over the same input directory."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

JSON_COLUMNS = {"request_body", "note"}
SIGNIFICANT_DIGITS = 11


def run_reference_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run the query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_row_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with JSON strings normalised and floats rounded."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(_normalise_value(value, name) for name, value in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    unexpected = sorted(actual_rows - expected_rows, key=str)
    missing = sorted(expected_rows - actual_rows, key=str)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the reference query's result."""
    actual_table = actual.toArrow()
    expected_table = run_reference_sql(sql, data_dir)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} instead of {_get_column_types(expected_table)}"
    assert_same_rows(actual_table, expected_table)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        if pa.types.is_struct(data_type):
            return str({field.name: format_type(field.type) for field in data_type})
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalise_value(value: object, column: str = "") -> object:
    match value:
        case float():
            return float(f"{value:.{SIGNIFICANT_DIGITS}g}")
        case datetime():
            return value.astimezone(UTC)
        case list():
            return tuple(map(_normalise_value, value))
        case dict():
            return tuple(map(_normalise_value, value.values()))
        case str() if (
            column in JSON_COLUMNS and value.startswith("{") and value.endswith("}")
        ):
            return json.dumps(json.loads(value), sort_keys=True)
    return value
