"""Test raw JSON ingestion of paginated feeds and single responses. The malformed JSON is synthetic."""

import json
from itertools import groupby
from pathlib import Path

import pytest

from feedwright.jobs.ingest import convert_pages, item_feed_file_ingest, response_ingest
from feedwright.queries.erp import setup_options
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs
from feedwright.sources.json_objects import with_json_object
from feedwright.sources.record_lists import PAGED_FEEDS
from tests.inputs import (
    RUN_DATE,
    append_input_file,
    make_response,
    collect_sorted_rows,
    write_inputs,
)
from tests.scans import recorded_scans


def write_page(
    pages_dir: Path,
    page_no: int,
    text: str,
    run_key: tuple = (RUN_DATE, "S1"),
    name: str = "page.json",
) -> None:
    partition_dir = (
        pages_dir
        / f"run_date={run_key[0]}"
        / f"master_name={run_key[1]}"
        / f"page={page_no}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text(text, encoding="utf-8")


def make_item_page(*records: dict | None) -> str:
    return json.dumps({"ItemsInfo": records}, indent=1, ensure_ascii=False)


def test_only_a_single_complete_json_object_is_valid(spark):
    valid = [
        "{}",
        ' {"a":\n[1]} ',
        '{"a": "no list"}',
        '{"a": [1], "a": [2]}',
        '{"other": {"deep": [null]}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "5",
        '"{}"',
        "[{}]",
        "{} x",
        "{}}",
        "{},{}",
        '{"a":[1]',
        '{"a":[1,]}',
        "{'a':1}",
    ]
    invalid += [
        '{"b":NaN}',
        '{"b":01}',
        '{"b":"line\nbreak"}',
        r'{"b":"\q"}',
        "{a:1}",
        "<html></html>",
    ]
    invalid += [
        '{"a":[7]}],"x":[1',
        '{"a":[7]}],"closed":true} junk',
        '{"a":[7]},{"_seal":"0"}]} junk',
        "{},",
        " ",
    ]
    df = spark.createDataFrame([(text,) for text in valid + invalid], "text string")
    is_object_by_text = dict(
        collect_sorted_rows(
            with_json_object(df, "text", "a array<int>", "body"),
            "text",
            "body_is_object",
        )
    )
    assert is_object_by_text == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )


@pytest.mark.parametrize("feed", PAGED_FEEDS)
def test_page_round_trip_preserves_values_and_order(spark, odd_rows, tmp_path, feed):
    feed_spec = PAGED_FEEDS[feed]

    def get_run_key(row: dict) -> tuple:
        return row.get("run_date", RUN_DATE), row.get("master_name", "S1")

    rows = sorted(odd_rows[feed], key=get_run_key)
    for run_key, run_rows in groupby(rows, get_run_key):
        records = [
            {field: row[column] for field, column in feed_spec.fields.items()}
            for row in run_rows
        ]
        for page_no, start in enumerate(range(0, len(records), 12), 1):
            write_page(
                tmp_path / "pages",
                page_no,
                json.dumps({feed_spec.key: records[start : start + 12]}),
                run_key,
            )

    convert_pages(spark, feed, str(tmp_path / "pages"), str(tmp_path / "in"))
    converted = collect_sorted_rows(
        Inputs(spark, str(tmp_path / "in")).read(feed),
        "feed_seq",
        *feed_spec.fields.values(),
    )
    assert [row[1:] for row in converted] == [
        tuple(row[column] for column in feed_spec.fields.values()) for row in rows
    ]
    assert len({row[0] for row in converted}) == len(rows)


@pytest.mark.parametrize("numbers", [(0, 1, 2), (1, 3, 4), (0, 2, 10**12)])
def test_ingests_all_pages_regardless_of_start_number_or_gaps(spark, tmp_path, numbers):
    for page_no in numbers:
        write_page(tmp_path, page_no, make_item_page({"IdItem": str(page_no)}))
    records_df = item_feed_file_ingest.trial(spark, str(tmp_path)).table(
        tables.ITEM_RECORD
    )
    assert collect_sorted_rows(records_df, "record_no", "bigint(id_item)") == list(
        enumerate(numbers, 1)
    )


def test_backfilled_page_renumbers_later_records_without_duplicates(
    spark, tmp_path, target_dir
):
    pages_dir = tmp_path / "pages"
    write_page(
        pages_dir,
        1,
        make_item_page(
            {"IdItem": "a", "Price": 2.5, "Sku": "花"},
            None,
            {"IdItem": "b", "PriceEU": "1,5"},
        ),
    )
    write_page(pages_dir, 3, make_item_page({"IdItem": "d"}))
    assert item_feed_file_ingest(spark, str(pages_dir), target_dir).counters == {
        "records_added": 2,
        "rows_quarantined": 2,
    }

    write_page(pages_dir, 2, make_item_page({"IdItem": "c", "Price": " 7 "}))
    report = item_feed_file_ingest(spark, str(pages_dir), target_dir)
    assert report.counters == {"records_added": 1, "rows_quarantined": 0}
    assert collect_sorted_rows(
        report.table(tables.ITEM_RECORD), "record_no", "id_item", "price", "sku"
    ) == [
        (1, "a", 2.5, "花"),
        (4, "c", 7.0, None),
        (5, "d", None, None),
    ]
    quarantined = collect_sorted_rows(
        report.table(tables.ITEM_RECORD_QUARANTINE), "record_no", "price_eu", "reason"
    )
    assert quarantined == [(2, None, "blank_id"), (3, "1,5", "bad_price")]
    assert list(
        Path(target_dir).glob(f"tables/item_record/*/run_date={RUN_DATE}/*.parquet")
    )


@pytest.mark.parametrize(
    ("page", "text", "complaint"),
    [
        (2, '{"ItemsInfo": [{"IdItem": "cut', "FAILED_READ_FILE"),
        (1, make_item_page(), "More than one file"),
    ],
)
def test_malformed_or_duplicate_page_fails_the_run(
    spark, tmp_path, target_dir, page, text, complaint
):
    write_page(tmp_path / "pages", 1, make_item_page({"IdItem": "a"}))
    write_page(tmp_path / "pages", page, text, name="second.json")
    with pytest.raises(Exception, match=complaint):
        item_feed_file_ingest(spark, str(tmp_path / "pages"), target_dir)


def test_numbers_records_in_two_scans_despite_empty_and_fully_rejected_pages(
    spark, tmp_path, target_dir, as_if_large
):
    pages_dir = tmp_path / "pages"
    duplicate_record = {"IdItem": "a", "Price": "1"}
    payloads = [
        make_item_page(),
        make_item_page(None, {"IdItem": ""}),
        "{}",
        '{"ItemsInfo": null}',
        make_item_page(None),
    ]
    payloads += [
        make_item_page(
            duplicate_record, duplicate_record, {"IdItem": "b", "Price": "NaN"}
        )
    ]
    for page_no, payload in enumerate(payloads):
        write_page(pages_dir, page_no, payload)
    with recorded_scans() as scans:
        report = item_feed_file_ingest(spark, str(pages_dir), target_dir)

    assert collect_sorted_rows(
        report.table(tables.ITEM_RECORD), "record_no", "id_item", "price"
    ) == [(4, "a", 1), (5, "a", 1)]
    assert collect_sorted_rows(
        report.table(tables.ITEM_RECORD_QUARANTINE),
        "record_no",
        "id_item",
        "price",
        "reason",
    ) == [
        (1, None, None, "blank_id"),
        (2, "", None, "blank_id"),
        (3, None, None, "blank_id"),
        (6, "b", "NaN", "bad_price"),
    ]
    assert item_feed_file_ingest(spark, str(pages_dir), target_dir).counters == {
        "records_added": 0,
        "rows_quarantined": 0,
    }
    assert sum(str(pages_dir) in scan.paths for scan in scans) == 2


def test_response_ingest_deduplicates_across_redeliveries_and_reruns(
    spark, tmp_path, target_dir
):
    stock = make_response(
        "stock", {"Items": [{"IdItem": "a", "Quantity": 3}, None]}, response_id=1
    )
    unauthorized = make_response(
        "stock", {"Items": [{"IdItem": "secret"}]}, response_id=2, status_code=401
    )
    config = make_response(
        "config",
        {"Warehouses": [{"IdWarehouse": "W1"}], "Orders": "none"},
        response_id=3,
    )
    data_dir = write_inputs(tmp_path / "in", erp_responses=[stock, stock, unauthorized])
    response_ingest(spark, data_dir, target_dir)
    append_input_file(data_dir, "erp_responses", [stock, unauthorized, config])
    report = response_ingest(spark, data_dir, target_dir)

    assert report.counters == {
        "responses_added": 1,
        "records_added": 1,
        "rows_quarantined": 0,
    }
    assert collect_sorted_rows(report.table(tables.RESPONSE_LOG)) == [
        (1, "stock", 3, "ok", 2),
        (2, "stock", 2, "bad_credentials", 0),
        (3, "config", 1, "ok", 1),
    ]
    stock_rows = collect_sorted_rows(
        report.table(tables.RESPONSE_RECORDS["stock"]),
        "response_id",
        "position",
        "item_code",
        "quantity",
    )
    assert stock_rows == [(1, 1, "a", "3"), (1, 2, None, None)]
    assert collect_sorted_rows(
        report.table(tables.RESPONSE_RECORDS["store"]), "response_id", "store_id"
    ) == [(3, "W1")]
    quarantined = collect_sorted_rows(
        report.table(tables.RESPONSE_QUARANTINE), "outcome", "response_body"
    )
    assert quarantined == [("bad_credentials", unauthorized["response_body"])]


def test_setup_options_filters_by_setup(spark, tmp_path):
    responses = [
        make_response("config", {"Orders": [{"IdOrder": name}]}, master_name=name)
        for name in ("S1", "S2")
    ]
    options_df = setup_options(
        spark, write_inputs(tmp_path, erp_responses=responses), setup="S2"
    )
    assert collect_sorted_rows(options_df) == [("S2", "orders_ids", 1, "S2|")]
