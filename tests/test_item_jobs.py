"""Test the item jobs' output tables, quarantined rows and counters against hand-computed results."""

import json
from datetime import timedelta

import pytest

from feedwright.jobs import items, legacy_items
from feedwright.jobs.job import RunReport
from feedwright.jobs.maintenance import compact_tables
from feedwright.jobs.run import Options
from feedwright.sinks import tables
from feedwright.sinks.run_log import read_run_log
from tests.inputs import (
    RUN_DATE,
    NOON,
    make_lookup_doc,
    append_input_file,
    make_response,
    collect_sorted_rows,
    write_inputs,
)

AUDIT_COLUMNS = ("creation", "modified", "modified_by", "owner")
AUDIT_VALUES = (NOON, NOON, "Administrator", "Administrator")
SETUPS = [
    {
        "master_name": "S1",
        "price_level": "L",
        "is_active": True,
        "company": "X Ltd",
        "company_abbr": "X",
        "company_currency": "PEN",
        "store_main": "W1|Main",
    },
    {"master_name": "S2", "price_level": "M", "is_active": False},
]
EXISTING_TABLES = {
    "master_setups": SETUPS,
    "item_master": [
        {
            "item_code": "old",
            "sku": "kept",
            "uoms": [{"uom": "Box", "conversion_factor": 1}],
        }
    ],
    "item_prices": [
        {
            "price_name": "by hand",
            "item_code": "old",
            "price_list": "L",
            "price_list_rate": 5,
        }
    ],
    "lookup_docs": [
        make_lookup_doc("UOM", "Box"),
        make_lookup_doc("Price List", "L", currency="COP"),
    ],
}
FEED = [
    {
        "id_item": "new",
        "description": "it's [red]",
        "base_unit": "box",
        "mul_cant": "12",
        "price": "N/A",
    },
    {
        "id_item": "new",
        "description": "later",
        "base_unit": "kg",
        "warehouse": "North",
        "price": "7",
    },
    {"id_item": "old", "price": "6", "price_usd": "0", "mul_cant": "3"}
    | {"full_description": "fresh", "price_group": "P"},
    {"id_item": "", "price": "1"},
    {"id_item": "other", "master_name": "S2"},
]


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("items"), item_feed=FEED, **EXISTING_TABLES
    )


@pytest.fixture(scope="module")
def synced(spark, input_dir, tmp_path_factory) -> RunReport:
    return items.item_sync(
        spark,
        input_dir,
        str(tmp_path_factory.mktemp("target")),
        NOON,
        Options(setup="S1"),
    )


def test_inserts_new_item_from_first_row_of_selected_setup(synced):
    columns = ("item_code", "item_name", "item_group", "stock_uom", "disabled")
    assert collect_sorted_rows(synced.changes(tables.ITEM), *columns) == [
        ("new", "it's [red]", "Productos", "Box", True)
    ]
    conversions_df = synced.table(tables.UOM_CONVERSION)
    assert collect_sorted_rows(conversions_df, "row_name", "conversion_factor") == [
        ("new:Box", 1),
        ("new:INQT", 12),
        ("old:Box", 1),
    ]
    assert set(collect_sorted_rows(conversions_df, "parentfield", "parenttype")) == {
        ("uoms", "Item")
    }


def test_creates_missing_uoms_item_groups_and_price_lists(synced):
    assert collect_sorted_rows(synced.table(tables.UOM), "uom_name") == [
        ("Box",),
        ("INQT",),
        ("KG",),
    ]
    assert collect_sorted_rows(synced.inserted(tables.ITEM_GROUP)) == [
        ("North", False, "All Item Groups")
    ]
    assert collect_sorted_rows(synced.inserted(tables.PRICE_LIST)) == [
        ("L EUR", "EUR", True, True),
        ("L USD", "USD", True, True),
    ]


def test_only_inserted_rows_get_audit_columns(synced):
    for table in (
        tables.UOM,
        tables.ITEM_GROUP,
        tables.PRICE_LIST,
        tables.ITEM,
        tables.UOM_CONVERSION,
    ):
        assert set(collect_sorted_rows(synced.changes(table), *AUDIT_COLUMNS)) == {
            AUDIT_VALUES
        }
    assert collect_sorted_rows(
        synced.table(tables.ITEM_PRICE), "price_name", "price_list_rate", *AUDIT_COLUMNS
    ) == [
        ("by hand", 6, None, None, None, None),
        ("new:L", 7, *AUDIT_VALUES),
        ("old:L USD", 0, *AUDIT_VALUES),
    ]


def test_quarantines_raw_rows_with_blank_ids_or_invalid_prices(synced):
    quarantined = collect_sorted_rows(
        synced.table(tables.ITEM_QUARANTINE), "feed_seq", "price", "reason"
    )
    assert quarantined == [(1, "N/A", "bad_price"), (4, "1", "blank_id")]


def test_run_log_records_counters(synced):
    ((sync_date, counters),) = collect_sorted_rows(
        read_run_log(synced.snapshot.target), "sync_date", "counters"
    )
    assert sync_date == NOON
    assert dict(counters) == synced.counters
    assert synced.counters == {
        "count_items": 4,
        "item_duplicate": 1,
        "item_add": 1,
        "item_price_add": 1,
        "price_rows_added": 2,
        "item_price_update": 1,
        "price_lists_created": 2,
        "uom_add": 2,
        "item_group_add": 1,
        "rows_quarantined": 2,
    }


def test_compaction_preserves_rows_and_leaves_one_directory(spark, synced, input_dir):
    compacted = compact_tables(spark, input_dir, synced.snapshot.target.folder)
    for table in (tables.ITEM_PRICE, tables.UOM_CONVERSION):
        assert collect_sorted_rows(compacted.table(table)) == collect_sorted_rows(
            synced.table(table)
        )
        assert len(compacted.snapshot.tables[table.name]) == 1
    assert (
        compacted.snapshot.tables[tables.ITEM.name]
        == synced.snapshot.tables[tables.ITEM.name]
    )


def test_nightly_sync_skips_already_logged_runs(spark, tmp_path, target_dir):
    data_dir = write_inputs(tmp_path / "in", item_feed=FEED, **EXISTING_TABLES)
    assert items.nightly_item_sync(spark, data_dir, target_dir).counters["runs"] == 1

    next_run_date = RUN_DATE + timedelta(days=1)
    append_input_file(
        data_dir,
        "item_feed",
        [{"feed_seq": 9, "run_date": next_run_date, "id_item": "new", "price": "8"}],
    )
    report = items.nightly_item_sync(spark, data_dir, target_dir)
    assert (report.counters["runs"], report.counters["count_items"]) == (1, 1)
    run_log = collect_sorted_rows(
        report.table(tables.ITEM_RUN_LOG),
        "run_date",
        "item_add",
        "item_price_update",
        "is_price_list_new",
    )
    assert run_log == [(RUN_DATE, 1, 1, True), (next_run_date, 0, 1, False)]
    assert collect_sorted_rows(report.table(tables.ITEM), "item_code") == [
        ("new",),
        ("old",),
    ]


def test_late_arriving_run_keeps_latest_price_and_applies_earliest_name(
    spark, tmp_path, target_dir
):
    newer_row = {
        "feed_seq": 9,
        "run_date": RUN_DATE + timedelta(days=1),
        "id_item": "x",
        "description": "new",
        "price": "200",
    }
    data_dir = write_inputs(tmp_path / "in", item_feed=[newer_row], **EXISTING_TABLES)
    items.nightly_item_sync(spark, data_dir, target_dir)
    append_input_file(
        data_dir, "item_feed", [{"id_item": "x", "description": "old", "price": "100"}]
    )
    report = items.nightly_item_sync(spark, data_dir, target_dir)

    prices_df = report.table(tables.ITEM_PRICE).filter("item_code = 'x'")
    assert collect_sorted_rows(
        prices_df, "price_list_rate", "item_name", "valid_from"
    ) == [(200, "old", RUN_DATE)]
    assert collect_sorted_rows(
        report.table(tables.ITEM).filter("item_code = 'x'"), "item_name"
    ) == [("old",)]
    assert report.counters["item_add"] == 0


def test_description_and_price_group_syncs_preserve_other_columns(
    spark, input_dir, target_dir
):
    items.item_description_sync(spark, input_dir, target_dir)
    report = items.item_price_group_sync(spark, input_dir, target_dir)
    item_rows = collect_sorted_rows(
        report.table(tables.ITEM),
        "item_code",
        "full_description",
        "price_group",
        "sku",
        "modified",
    )
    assert item_rows == [("old", "fresh", "P", "kept", None)]
    assert collect_sorted_rows(report.table(tables.UOM), "uom_name") == [
        ("Box",),
        ("INQT",),
        ("KG",),
    ]


def test_pack_factor_upserted_before_item_insert_is_not_duplicated(
    spark, input_dir, target_dir
):
    items.pack_factor_upsert(spark, input_dir, target_dir)
    pack_factors_df = (
        items.item_insert(spark, input_dir, target_dir)
        .table(tables.UOM_CONVERSION)
        .filter("uom = 'INQT'")
    )
    assert collect_sorted_rows(
        pack_factors_df, "row_name", "idx", "conversion_factor"
    ) == [
        ("new:INQT", 1, 12),
        ("old:INQT", 2, 3),
        ("other:INQT", 1, 1),
    ]


def test_pack_factor_upsert_is_idempotent_and_applies_later_runs(
    spark, tmp_path, target_dir
):
    data_dir = write_inputs(
        tmp_path / "in",
        item_feed=[{"id_item": "a", "mul_cant": size} for size in ("6", "1")],
    )

    def upsert_and_collect_factors() -> list[tuple]:
        report = items.pack_factor_upsert(spark, data_dir, target_dir)
        return collect_sorted_rows(
            report.table(tables.UOM_CONVERSION), "conversion_factor"
        )

    assert upsert_and_collect_factors() == [(6,)]
    assert upsert_and_collect_factors() == [(6,)]
    append_input_file(
        data_dir,
        "item_feed",
        [{"feed_seq": 3, "master_name": "S2", "id_item": "a", "mul_cant": "0.5"}],
    )
    assert upsert_and_collect_factors() == [(0.5,)]


def test_legacy_sync_creates_related_records_for_company_items(
    spark, tmp_path, target_dir
):
    records = [
        {
            "IdArticulo": "new",
            "Clase": "Roses",
            "Bodega": "North",
            "Precio": 0,
            "MulCant": 6,
            "UndBase": "kg",
        }
        | {"Categoria": "R", "DescCat": "Red"},
        {"IdArticulo": "old", "Bodega": "North", "Precio": "N/A"},
        {"Precio": "1"},
    ]
    responses = [
        make_response("legacy_items", {"Articulos": records}),
        make_response(
            "legacy_items", {"Articulos": [{"IdArticulo": "lost"}]}, master_name="S2"
        ),
    ]
    data_dir = write_inputs(tmp_path / "in", erp_responses=responses, **EXISTING_TABLES)
    report = legacy_items.legacy_item_sync(spark, data_dir, target_dir, NOON)

    def collect_changes(table, *columns):
        return collect_sorted_rows(report.changes(table), *columns)

    assert collect_changes(tables.PRICE_LIST, "price_list", "currency") == [
        ("L - X", "PEN")
    ]
    assert collect_changes(
        tables.ITEM_PRICE, "price_name", "price_list_rate", "valid_from"
    ) == [("new:L - X", 1, RUN_DATE)]
    assert collect_changes(tables.UOM_CONVERSION, "row_name", "conversion_factor") == [
        ("new:INQT", 6),
        ("new:KG", 1),
    ]
    assert collect_changes(
        tables.ITEM_ATTRIBUTE, "row_name", "attr_value", *AUDIT_COLUMNS
    ) == [("new:Categoria", "Red", *AUDIT_VALUES)]
    assert collect_changes(tables.WAREHOUSE, "warehouse_name", "is_group") == [
        ("North - X", False)
    ]
    assert collect_changes(tables.ITEM_DEFAULT, "row_name") == [
        ("new:North:X",),
        ("old:North:X",),
    ]
    assert collect_changes(
        tables.LEGACY_ITEM_QUARANTINE, "response_id", "position", "reason"
    ) == [
        (1, 2, "bad_price"),
        (1, 3, "blank_id"),
        (2, 1, "incomplete_setup"),
    ]
    ((title, note),) = collect_changes(tables.SYNC_NOTE, "title", "note")
    assert title == "Sync auto 2025-03-03 12:00:00 W1|Main master_setup id: S1"
    assert json.loads(note) == {
        "is_sync": True,
        "is_price_list_new": True,
        "count_items": 3,
        "item_duplicate": 0,
        "item_add": 1,
        "item_price_add": 1,
        "item_price_zero": 2,
        "item_price_update": 0,
        "insert_item_price": 0,
        "insert_default_item_price": 1,
    }
