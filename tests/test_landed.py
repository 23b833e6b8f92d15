"""Test incremental syncs end to end, from landed pages and responses to order quotes. The malformed JSON is synthetic."""

import json
from datetime import timedelta

import pytest

from feedwright.jobs import landed, pages
from feedwright.jobs.customers import customer_sync
from feedwright.jobs.quotes import quote_orders
from feedwright.jobs.run import Options
from feedwright.jobs.shipping import customer_shipping_sync
from feedwright.plans.attributes import ATTRIBUTE_FIELDS
from feedwright.queries.expected import load_expected_sql
from feedwright.queries.landed import FIRST_RESPONSE_CUTOFF, incremental_response_sync
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import (
    CUSTOMERS,
    ITEMS,
    LEGACY_ITEMS,
    SHIPPING_METHODS,
)
from tests.compare import assert_matches_sql
from tests.inputs import (
    RUN_DATE,
    make_lookup_doc,
    append_input_file,
    page,
    make_response,
    collect_sorted_rows,
    write_inputs,
)
from tests.scans import recorded_scans
from tests.test_ingest import write_page

NEXT_RUN_DATE = RUN_DATE + timedelta(days=1)
EXISTING_TABLES = {
    "master_setups": [{"master_name": "S1", "price_level": "L"}],
    "lookup_docs": [
        make_lookup_doc("Setting", "selling_price_list", title="L"),
        *(make_lookup_doc("Shipping Type", method) for method in ("AIR", "SEA")),
    ],
}


def level(response_id: int, percentage: int) -> dict:
    record = {"IdLevel": "GOLD", "Group": "K", "DiscountPercentage": percentage}
    return make_response(
        "levels", {"Levels": [record]}, {"IdLevel": "GOLD"}, response_id=response_id
    )


def legacy_item(response_id: int, **columns: str) -> dict:
    record = {
        field: columns[column]
        for field, column in LEGACY_ITEMS.fields.items()
        if column in columns
    }
    return make_response(
        LEGACY_ITEMS.endpoint,
        {LEGACY_ITEMS.key: [record]},
        response_id=response_id,
        master_name="S1",
    )


def make_shipping_records(*entries: str) -> list[dict]:
    return [
        dict(zip(SHIPPING_METHODS.fields, entry.split(), strict=True))
        for entry in entries
    ]


def test_quotes_order_across_two_nightly_syncs(spark, tmp_path, target_dir):
    order_line = {"line_id": 1, "customer_number": "C", "item_code": "a", "qty": 2.0}
    data_dir = write_inputs(
        tmp_path / "in", order_lines=[order_line], **EXISTING_TABLES
    )

    def sync_and_quote(
        new_pages: list[dict], responses: list[dict]
    ) -> tuple[list[int], list[tuple]]:
        append_input_file(data_dir, "feed_pages", new_pages)
        append_input_file(data_dir, "erp_responses", responses)
        jobs = (
            landed.landed_item_sync,
            landed.landed_customer_sync,
            landed.incremental_response_sync,
        )
        reports = [job(spark, data_dir, target_dir) for job in jobs]
        inputs = Inputs(spark, data_dir)
        quotes_df = quote_orders(reports[-1].snapshot, inputs, inputs.order_lines)
        return [
            report.counters["records_added"] for report in reports
        ], collect_sorted_rows(quotes_df, "list_rate", "net_amount")

    first_page = page(ITEMS, 0, {"IdItem": "a", "Class": "K", "Price": 100}, page_id=1)
    customer_page = page(
        CUSTOMERS,
        5,
        {"CustomerNumber": "C", "CustomerName": "Cy", "CustomerClass": "GOLD"},
        page_id=2,
    )
    assert sync_and_quote([first_page, customer_page], [level(5, 10)]) == (
        [1, 1, 1],
        [(100, 180)],
    )

    # Redeliveries are not parsed again, and late-arriving pages and responses do not overwrite newer data.
    newer_page = page(
        ITEMS, 0, {"IdItem": "a", "Price": 200}, page_id=3, run_date=NEXT_RUN_DATE
    )
    late_page = page(ITEMS, 1, {"IdItem": "a", "Price": 1}, page_id=4)
    assert sync_and_quote(
        [first_page, newer_page, late_page], [level(5, 10), level(3, 50)]
    ) == ([2, 0, 1], [(200, 360)])


def test_late_response_rebuilds_item_without_reapplying_other_responses(
    spark, tmp_path, target_dir
):
    setup = {
        "master_name": "S1",
        "price_level": "L",
        "company": "Acme",
        "company_abbr": "AC",
        "store_main": "W",
    }
    existing_tables = {
        "master_setups": [setup],
        "lookup_docs": [make_lookup_doc("Customer Group", "GOLD", is_sync=True)],
    }
    attributes = dict.fromkeys(ATTRIBUTE_FIELDS, "x")
    newer_response = legacy_item(
        8, id_item="a", description="second", base_unit="KG", price="200", **attributes
    )
    data_dir = write_inputs(
        tmp_path / "in", erp_responses=[newer_response, level(9, 10)], **existing_tables
    )
    assert (
        landed.incremental_response_sync(spark, data_dir, target_dir)
        .table(tables.ITEM_ATTRIBUTE)
        .count()
        == 2
    )

    late_response = legacy_item(
        2, id_item="a", description="first", base_unit="BOX", price="100"
    )
    append_input_file(data_dir, "erp_responses", [late_response, level(3, 50)])
    report = landed.incremental_response_sync(spark, data_dir, target_dir)
    assert collect_sorted_rows(report.table(tables.ITEM), "item_name", "stock_uom") == [
        ("first", "BOX")
    ]
    assert report.table(tables.UOM_CONVERSION).filter("uom = 'KG'").isEmpty()
    assert report.table(tables.ITEM_ATTRIBUTE).isEmpty()
    assert collect_sorted_rows(report.table(tables.ITEM_PRICE), "price_list_rate") == [
        (200,)
    ]
    assert collect_sorted_rows(
        report.table(tables.DISCOUNT_LEVEL), "discount_percentage"
    ) == [(10,)]
    assert (report.counters["item_add"], report.counters["level_total"]) == (0, 1)


def test_late_pages_rebuild_item_with_one_scan_per_item_table(
    spark, tmp_path, target_dir
):
    data_dir = write_inputs(
        tmp_path / "in",
        item_master=[{"item_code": "stored", "item_name": "kept"}],
        **EXISTING_TABLES,
    )
    for page_no, name, unit in (
        (3, "third", "KG"),
        (2, "second", "BOX"),
        (1, None, None),
    ):
        records = [
            {"IdItem": item, "Description": name, "BaseUnit": unit}
            for item in ("a", "a", "stored", "", None)
        ]
        append_input_file(
            data_dir, "feed_pages", [page(ITEMS, page_no, *records, page_id=page_no)]
        )
        with recorded_scans() as scans:
            report = landed.landed_item_sync(spark, data_dir, target_dir)

    assert collect_sorted_rows(report.table(tables.ITEM), "item_code", "item_name") == [
        ("a", None),
        ("stored", "kept"),
    ]
    assert collect_sorted_rows(
        report.table(tables.UOM_CONVERSION), "item_code", "uom"
    ) == [("a", "INQT")]
    assert report.counters["item_add"] == 0
    for table in (tables.ITEM, tables.PAGE_ITEM_SOURCE, tables.UOM_CONVERSION):
        assert sum(f"/tables/{table.name}/" in scan.paths for scan in scans) == 1


def test_sync_is_idempotent_across_restart_and_rerun(spark, tmp_path, target_dir):
    def interrupt(_: str) -> None:
        raise InterruptedError

    landed_pages = [
        page(ITEMS, 0, {"IdItem": "a", "Price": 1}, {"Price": 2}),
        page(ITEMS, 4, body='{"ItemsInfo":['),
    ]
    data_dir = write_inputs(tmp_path / "in", feed_pages=landed_pages, **EXISTING_TABLES)
    with pytest.raises(InterruptedError):
        landed.landed_item_sync(spark, data_dir, target_dir, after_stage=interrupt)
    restart_report = landed.landed_item_sync(spark, data_dir, target_dir, restart=True)
    rerun_report = landed.landed_item_sync(spark, data_dir, target_dir)

    page_tables = tables.PAGE_TABLES[ITEMS.name]
    assert collect_sorted_rows(rerun_report.table(tables.ITEM_PRICE), "price_name") == [
        ("a:L",)
    ]
    assert collect_sorted_rows(
        rerun_report.table(page_tables.unreadable), "body", "reason"
    ) == [('{"ItemsInfo":[', "malformed")]
    assert collect_sorted_rows(
        rerun_report.table(page_tables.rejected), "position", "reason"
    ) == [(2, "blank_id")]
    assert collect_sorted_rows(rerun_report.table(page_tables.gaps)) == [
        (RUN_DATE, "S1", 1, 3)
    ]
    assert collect_sorted_rows(rerun_report.table_sizes()) == collect_sorted_rows(
        restart_report.table_sizes()
    )


def test_late_arriving_customer_splits_another_customers_shipping_streak(
    spark, tmp_path, target_dir
):
    shipping_pages = [
        page(SHIPPING_METHODS, 1, *make_shipping_records("A AIR", "B AIR", "A SEA"))
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        customer_master=[{"customer_number": "A"}],
        feed_pages=shipping_pages,
        **EXISTING_TABLES,
    )

    def run_sync() -> tuple[list[tuple], int]:
        report = landed.landed_customer_sync(spark, data_dir, target_dir)
        shipping_rows = collect_sorted_rows(
            report.table(tables.CUSTOMER_SHIPPING_METHOD),
            "customer_number",
            "idx",
            "shipping_method",
        )
        return (
            shipping_rows,
            report.table(tables.PAGE_TABLES[SHIPPING_METHODS.name].rejected).count(),
        )

    assert run_sync() == ([("A", 1, "AIR"), ("A", 2, "SEA")], 1)
    append_input_file(
        data_dir,
        "feed_pages",
        [page(CUSTOMERS, 1, {"CustomerNumber": "B", "CustomerName": "Bo"}, page_id=2)],
    )
    assert run_sync() == ([("A", 1, "SEA"), ("B", 1, "AIR")], 0)


def test_standard_syncs_read_pages_ingested_from_files(spark, tmp_path, target_dir):
    for page_no, name in ((10, "second"), (9, "first")):
        envelope = {CUSTOMERS.key: [{"CustomerNumber": "C", "CustomerName": name}]}
        write_page(
            tmp_path / "pages" / "customers", page_no, json.dumps(envelope, indent=1)
        )
    write_page(
        tmp_path / "pages" / "shipping",
        0,
        json.dumps({SHIPPING_METHODS.key: make_shipping_records("C SEA", "C AIR")}),
    )
    data_dir = write_inputs(tmp_path / "in", **EXISTING_TABLES)
    options = Options(pages_dir=str(tmp_path / "pages"), from_pages=True)

    ingest_jobs = (
        pages.customer_feed_file_ingest,
        pages.customer_feed_file_ingest,
        pages.shipping_feed_file_ingest,
    )
    assert [
        job(spark, data_dir, target_dir, options=options).counters["pages_added"]
        for job in ingest_jobs
    ] == [2, 0, 1]
    customer_sync(spark, data_dir, target_dir, options=options)
    report = customer_shipping_sync(spark, data_dir, target_dir, options=options)
    assert collect_sorted_rows(report.table(tables.CUSTOMER), "customer_name") == [
        ("first",)
    ]
    assert collect_sorted_rows(
        report.table(tables.CUSTOMER_SHIPPING_METHOD), "idx", "shipping_method"
    ) == [(1, "SEA"), (2, "AIR")]


def test_results_are_independent_of_response_arrival_order(spark, odd_rows, tmp_path):
    late_arrival = {"landed_at": FIRST_RESPONSE_CUTOFF}
    responses = [
        row | late_arrival if row["response_id"] % 3 else row
        for row in odd_rows["erp_responses"]
    ]
    data_dir = write_inputs(tmp_path, **odd_rows | {"erp_responses": responses})
    assert_matches_sql(
        incremental_response_sync(spark, data_dir),
        load_expected_sql("incremental_response_sync"),
        data_dir,
    )
