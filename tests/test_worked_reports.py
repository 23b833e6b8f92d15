"""Test validation, sync log, drift and feed report queries on small inputs with hand-computed expected rows."""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

import pytest

from feedwright.registry import QUERIES
from tests.inputs import (
    RUN_DATE,
    NOON,
    make_lookup_doc,
    make_response,
    collect_sorted_rows,
    table,
    write_inputs,
)

SECOND, THIRD, FIFTH = (RUN_DATE + timedelta(days=days) for days in (1, 2, 4))
MINUTE = timedelta(minutes=1)


@pytest.fixture
def given(spark, tmp_path) -> Callable[..., Callable[[str], list[tuple]]]:
    """Return a factory that writes the input tables and returns a query runner.

    The runner takes a query name and returns that query's sorted rows.
    """

    def make_query_runner(**tables: list[dict]) -> Callable[[str], list[tuple]]:
        input_dir = write_inputs(tmp_path, **tables)
        return lambda query_name: collect_sorted_rows(
            QUERIES[query_name](spark, input_dir)
        )

    return make_query_runner


def test_sync_log_reports(given):
    run_query = given(
        sync_logs=table(
            "log_id job_kind is_sync is_complete sync_date sync_finish count_items",
            (1, "item", None, None, None, None, 100),
            (3, "item", True, False, NOON, NOON + 9 * MINUTE, 5),
            (2, "item", False, False, NOON, None, None),
            (4, "item", True, True, NOON, NOON + MINUTE, 7),
            (5, "item", False, True, NOON, NOON - MINUTE, 0),
            (6, "Item", True, None, NOON, None, None),
        )
    )
    assert run_query("sync_pending_gate") == [
        ("description", False, 0, None, None),
        ("item", True, 3, 2, NOON + MINUTE),
        ("price_group", False, 0, None, None),
    ]
    assert run_query("sync_log_daily_summary") == [
        ("Item", RUN_DATE, 1, 0, 0, 0, 0, 0, None),
        ("item", RUN_DATE, 4, 2, 1, 12, 0, 0, 60),
    ]
    first_row, *_, last_row = run_query("sync_log_defaults")
    defaulted_cols = ["is_complete", "is_price_list_new", "is_sync", "sync_date"]
    assert first_row == (
        1,
        "item",
        False,
        False,
        False,
        datetime(2025, 3, 11, tzinfo=UTC),
        None,
        defaulted_cols,
    )
    assert last_row == (6, "Item", None, True, False, NOON, None, ["is_complete"])


def test_data_quality_checks_and_delivery_days(given):
    columns = "week_day enabled delivery_time"
    air_schedule = table(
        columns,
        ("Monday", True, "09:00:00"),
        ("Monday", True, None),
        ("", None, None),
        ("friday", True, "10:00:00"),
    )
    sea_schedule = table(
        columns, ("Monday", True, "08:00:00"), ("Sunday", False, "11:00:00")
    )
    run_query = given(
        master_setups=table(
            "master_name store_main store_secondary",
            ("S1", "", ["W9", None]),
            ("S2", " ", None),
        ),
        lookup_docs=[
            make_lookup_doc("Shipping Type", "AIR", weekly_schedule=air_schedule),
            make_lookup_doc("Shipping Type", "SEA", weekly_schedule=sea_schedule),
        ],
        customer_master=[
            {
                "customer_number": "C",
                "shipping_methods": ["SEA", None, "AIR", "air", "air", "SEA"],
            }
        ],
        customer_feed=table(
            "on_hold inactive", ("yes", "No"), ("yes", ""), ("Yes", "1")
        ),
        item_master=table(
            "item_code hub_sync_id", ("a", "h"), ("b", "h"), ("c", ""), ("d", "")
        ),
        discount_levels=table(
            "level_key id_level group_type", ("1", "A", "BC"), ("2", "AB", "C")
        ),
        order_lines=table(
            "line_id item_code customer_number", (1, "A", "C"), (2, "A", "")
        ),
    )
    assert run_query("required_field_check") == [
        ("customer_shipping_method", "C", 2),
        ("schedule_day", "AIR", 3),
        ("schedule_enabled", "AIR", 3),
        ("setup_store_main", "S1", 0),
    ]
    assert run_query("unique_key_check") == [
        ("item_hub_sync_id", "h", "", 2),
        ("schedule_day", "AIR", "Monday", 2),
    ]
    assert run_query("level_key_collisions") == [
        ("ABC", "A", "BC", 0, 1, 2),
        ("ABC", "AB", "C", 0, 1, 2),
    ]
    assert run_query("allowed_value_check") == [
        ("customer_inactive", "1", 1),
        ("customer_on_hold", "yes", 2),
        ("schedule_day", "friday", 1),
    ]
    assert run_query("foreign_key_check") == [
        ("customer_method", "air", 2),
        ("line_item", "A", 2),
        ("setup_store", "W9", 1),
    ]
    assert run_query("customer_delivery_days") == [
        ("C", "Monday", ["AIR", "SEA"], "09:00:00")
    ]


def test_drift_uses_latest_valid_feed_row(given):
    run_query = given(
        item_master=table(
            "item_code item_name stock_uom sku item_class",
            ("a", "Rose", "Kg", None, "K"),
        ),
        item_feed=table(
            "id_item description base_unit sku item_class",
            ("a", "old", "box", None, "J"),
            ("a", "rose", "kG", "s", ""),
        ),
        customer_master=table(
            "customer_number customer_name customer_group",
            ("C", "Ann", "T"),
            ("D", "Bo", "T"),
        ),
        customer_feed=table(
            "customer_number customer_name customer_class on_hold",
            ("C", "<Ann>", "", "Yes"),
            ("C", "", "T", "No"),
            ("D", "Bo", "T", "yes"),
        ),
    )
    assert run_query("item_master_drift") == [
        ("a", "item_name", "Rose", "rose"),
        ("a", "sku", None, "s"),
    ]
    assert run_query("customer_master_drift") == [
        ("C", "Ann", "All Customer Groups", True, False, True, True)
    ]


def test_nightly_snapshot_reports(given):
    run_query = given(
        master_setups=table(
            "master_name price_level is_active", ("S1", "L", True), ("S2", None, False)
        ),
        item_master=table(
            "item_code disabled", ("a", False), ("b", None), ("never", True)
        ),
        item_prices=[{"price_name": "p", "item_code": "b", "price_list": "L"}],
        item_feed=table(
            "master_name run_date id_item price description price_group",
            ("S1", RUN_DATE, "a", "1", None, "P"),
            ("S1", RUN_DATE, "a", "9", "", "Q"),
            ("S1", RUN_DATE, "b", "x", None, "P"),
            ("S1", SECOND, "a", "1.0", "", "P"),
            ("S1", THIRD, "a", "2", "new", "P"),
            ("S1", FIFTH, " A", None, None, None),
            ("S1", FIFTH, "a", "1", "new", ""),
            ("S2", THIRD, "b", "5", None, "P"),
        ),
    )
    assert run_query("item_snapshot_diff") == [
        ("S1", SECOND, "b", RUN_DATE, "removed", []),
        ("S1", THIRD, "a", SECOND, "changed", ["description", "price"]),
        ("S1", FIFTH, " A", THIRD, "added", []),
        ("S1", FIFTH, "a", THIRD, "changed", ["price", "price_group"]),
    ]
    assert run_query("item_price_history") == [
        ("a", "L", RUN_DATE, THIRD, 1, None, 1),
        ("a", "L", THIRD, FIFTH, 2, 1, 2),
        ("a", "L", FIFTH, None, 1, 2, 3),
    ]
    assert run_query("item_feed_conflicts") == [
        (RUN_DATE, "S1", "a", 2, 1, 2, ["price", "price_group"])
    ]
    assert run_query("item_key_variants") == [
        (" A", "A", 2, 1, False),
        ("a", "A", 2, 5, True),
    ]
    assert run_query("delisted_items") == [
        ("b", None, THIRD, 1),
        ("never", True, None, 0),
    ]
    assert run_query("price_group_members") == [
        ("S1", "", 1, [" A", "a"], 2),
        ("S2", "P", 1, ["b"], 1),
    ]


def test_request_manifest_lists_requests_for_active_setup(given):
    active_setup = {
        "master_name": "S1",
        "is_active": True,
        "store_main": "W1|x",
        "store_secondary": ["W2", "", "W1"],
        "company": "Co",
    }
    run_query = given(
        master_setups=[active_setup, {"master_name": "S2"}],
        lookup_docs=[
            make_lookup_doc("Customer Group", "T", is_sync=True),
            make_lookup_doc("Customer Group", "U"),
        ],
    )
    stores = [{"Id": "W1"}, {"Id": "W2"}, {"Id": "W1"}]
    assert [
        (*row[:-1], json.loads(row[-1])) for row in run_query("sync_request_manifest")
    ] == [
        ("S1", "items", "", ["W1"], {"PriceLevel": None, "Warehouses": stores[:1]}),
        ("S1", "legacy_customers", "", [], {"compania": "Co"}),
        (
            "S1",
            "legacy_items",
            "",
            ["W1", "W2", "W1"],
            {"Lista_Precio": None, "Bodegas": stores, "compania": "Co"},
        ),
        ("S1", "levels", "T", [], {"IdLevel": "T"}),
    ]


def test_level_is_attributed_to_first_requesting_group(given):
    def make_levels_response(group: str, *records: tuple) -> dict:
        return make_response(
            "levels",
            {"Levels": table("IdLevel Group DiscountPercentage", *records)},
            {"IdLevel": group},
        )

    run_query = given(
        lookup_docs=[
            *(make_lookup_doc("Customer Group", name, is_sync=True) for name in "TUV"),
            make_lookup_doc("Level Group", "K"),
        ],
        discount_levels=[{"level_key": "TK", "id_level": "T", "group_type": "K"}],
        item_master=table(
            "item_code item_class sku",
            ("a", "K", "s2"),
            ("b", "K", "s1"),
            ("c", "K", "s2"),
            ("d", "K", None),
        ),
        erp_responses=[
            make_levels_response("U", ("T", "J", 1)),
            make_levels_response(
                "T", ("T", "J", 2), ("T", "K", 3), ("T", "", 1), ("U", "K", "4")
            ),
            make_levels_response("W", ("W", "X", 1)),
        ],
    )
    assert run_query("level_sync_counters") == [
        ("T", 4, 1, 1, 2, 0),
        ("U", 1, 0, 1, 0, 1),
        ("V", 0, 0, 0, 0, 0),
    ]
    assert [row[:3] for row in run_query("class_sku_batches")] == [
        ("K", 1, ["s1", "s2"])
    ]


def test_shipping_counters_and_errors(given):
    feed_rows = [
        ("A", "AIR"),
        ("A", "AIR"),
        ("B", "AIR"),
        ("A", "AIR"),
        ("X", "AIR"),
        (None, "air"),
        ("B", None),
        ("A", "AIR"),
    ]
    run_query = given(
        customer_master=[{"customer_number": number} for number in "ABC"],
        lookup_docs=[make_lookup_doc("Shipping Type", "AIR")],
        shipping_feed=table("customer_number shipping_method", *feed_rows),
    )
    assert run_query("shipping_sync_counters") == [(8, 3, 3, 2, 3)]
    assert run_query("shipping_error_messages") == [(1, 3, "X:AIR, :air and B:")]
