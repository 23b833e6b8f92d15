"""Build small input directories from rows given as dictionaries. Omitted columns are null."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import RecordList

RUN_DATE = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
INPUT_TABLES = (
    "item_feed",
    "customer_feed",
    "shipping_feed",
    "erp_responses",
    "feed_pages",
    "item_master",
    "item_prices",
    "customer_master",
    "order_lines",
    "sync_logs",
    "master_setups",
    "discount_levels",
    "lookup_docs",
)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables, empty unless rows are provided, and return the directory path."""
    for name in INPUT_TABLES:
        append_input_file(folder, name, tables.pop(name, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def append_input_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Missing positions, setups and times default to a single ordered run."""
    schema = to_arrow_schema(StructType.fromDDL(Inputs.schema_of(table_name)))
    defaults = {
        "master_name": "S1",
        "run_date": RUN_DATE,
        "landed_at": NOON,
        "requested_at": NOON,
    }
    rows_with_defaults = [
        defaults
        | {"feed_seq": position, "response_id": position, "page_id": position}
        | row
        for position, row in enumerate(rows, 1)
    ]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, schema),
        table_dir / f"part-{file_index}.parquet",
    )


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_response(
    endpoint: str, body: dict, request: dict | None = None, **columns: object
) -> dict:
    """Build an erp_responses row for a successful call."""
    bodies = {
        "response_body": json.dumps(body),
        "request_body": request and json.dumps(request),
    }
    return {"endpoint": endpoint, "status_code": 200} | bodies | columns


def page(
    record_list: RecordList, page_no: int, *records: dict, **columns: object
) -> dict:
    """Build a feed_pages row for a well-formed page."""
    return {
        "feed": record_list.endpoint,
        "page_no": page_no,
        "body": json.dumps({record_list.key: records}),
    } | columns


def make_lookup_doc(doctype: str, doc_name: str, **fields: object) -> dict:
    """Build a lookup_docs row."""
    return {"doctype": doctype, "doc_name": doc_name} | fields


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = (tuple(row.values()) for row in selected_df.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
