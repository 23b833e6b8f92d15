"""Test the customer, discount level, carrier and shipping jobs on small inputs with hand-computed results."""

import pytest

from feedwright.jobs import customers, discounts, shipping
from feedwright.jobs.run import Options
from feedwright.sinks import tables
from feedwright.sources.record_lists import LEGACY_CUSTOMERS
from tests.inputs import (
    NOON,
    make_lookup_doc,
    make_response,
    collect_sorted_rows,
    write_inputs,
)

# All names and addresses are synthetic.
CUSTOMER_FEED = [
    {"customer_number": "C1", "customer_name": "", "customer_class": "Gold"},
    {
        "customer_number": "C1",
        "customer_name": "<Ann>",
        "on_hold": "Yes",
        "address1": "1 Main St",
    }
    | {"contact_person": "Bo", "email": "bo@shop.example"},
    {"customer_number": "C1", "customer_name": "Ann again"},
    {"customer_number": "C2"},
    {"customer_number": "", "customer_name": "Nobody"},
    {"customer_number": "stored"},
]


@pytest.mark.parametrize("is_legacy", [False, True])
def test_creates_customer_and_related_records_from_single_feed_row(
    spark, tmp_path, target_dir, is_legacy
):
    records = [
        {field: row.get(column) for field, column in LEGACY_CUSTOMERS.fields.items()}
        for row in CUSTOMER_FEED
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        customer_feed=[] if is_legacy else CUSTOMER_FEED,
        erp_responses=(
            [make_response("legacy_customers", {"Customers": records})]
            if is_legacy
            else []
        ),
        customer_master=[{"customer_number": "stored", "customer_name": "Kept"}],
        master_setups=[{"company_country": "Peru"}],
    )
    job = customers.legacy_customer_sync if is_legacy else customers.customer_sync
    report = job(
        spark,
        input_dir,
        target_dir,
        NOON,
        Options(user="sync", address_suffix="'s home", contact_suffix="!"),
    )

    assert collect_sorted_rows(
        report.table(tables.CUSTOMER), "customer_name", "disabled", "creation", "owner"
    ) == [
        ("Ann", True, NOON, "sync"),
        ("Kept", None, None, None),
    ]
    assert collect_sorted_rows(
        report.table(tables.CUSTOMER_GROUP), "customer_group_name", "is_sync"
    ) == [("Gold", not is_legacy)]
    addresses = collect_sorted_rows(
        report.table(tables.ADDRESS), "address_title", "country", "creation"
    )
    assert addresses == [("C1:<Ann>'s home", "Peru", NOON)]
    assert collect_sorted_rows(report.inserted(tables.CONTACT_EMAIL)) == [
        (
            "C1",
            "bo@shop.example-C1:Bo!",
            "C1:Bo!",
            "email_ids",
            "Contact",
            "bo@shop.example",
            True,
        )
    ]
    assert collect_sorted_rows(report.table(tables.LINK), "row_name") == [
        ("C1-C1:<Ann>'s home",),
        ("C1-C1:Bo!",),
    ]
    quarantine_table = (
        tables.LEGACY_CUSTOMER_QUARANTINE if is_legacy else tables.CUSTOMER_QUARANTINE
    )
    assert collect_sorted_rows(
        report.table(quarantine_table), "customer_number", "reason"
    ) == [
        ("", "blank_number"),
        ("C1", "blank_name"),
        ("C2", "blank_name"),
        # Only the legacy sync also quarantines blank-name rows for existing customers.
        *([("stored", "blank_name")] if is_legacy else []),
    ]
    assert report.counters == {
        "customer_total": 6,
        "customer_new": 2,
        "customer_add": 1,
        "customer_repeat": 2,
        "customer_invalid": 3,
        "customer_group_add": 1,
        "rows_quarantined": 4 if is_legacy else 3,
    }


def test_matches_levels_on_composite_key_not_concatenated_name(
    spark, tmp_path, target_dir
):
    levels = [
        {"IdLevel": "T", "Group": "1K", "DiscountPercentage": 5},
        {"IdLevel": "T1", "Group": "K", "Level": "first", "DiscountPercentage": "6"},
        {"IdLevel": "T1", "Group": "K", "Level": "second", "DiscountPercentage": "7"},
        {"IdLevel": "T1", "Group": "K", "DiscountPercentage": "much"},
        {"IdLevel": "T1", "DiscountPercentage": "8"},
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        erp_responses=[
            make_response("levels", {"Levels": levels}, {"IdLevel": tier})
            for tier in ("T", "not synced")
        ],
        lookup_docs=[
            make_lookup_doc("Customer Group", "T", is_sync=True),
            make_lookup_doc("Level Group", "1K"),
        ],
        discount_levels=[
            {
                "level_key": "T1K",
                "id_level": "T",
                "group_type": "1K",
                "level_name": "stored",
            }
        ],
    )
    report = discounts.level_sync(spark, input_dir, target_dir, NOON)
    levels_df = report.table(tables.DISCOUNT_LEVEL)
    assert collect_sorted_rows(
        levels_df, "level_key", "level_name", "discount_percentage", "creation"
    ) == [
        ("T1K", "first", 7, NOON),
        ("T1K", "stored", 5, None),
    ]
    quarantined_rows = collect_sorted_rows(
        report.table(tables.LEVEL_QUARANTINE), "position", "reason"
    )
    assert quarantined_rows == [(4, "bad_discount"), (5, "blank_group")]
    assert report.counters == {
        "level_total": 5,
        "level_created": 1,
        "level_updated": 2,
        "level_group_created": 1,
        "rows_quarantined": 2,
    }


def test_class_row_without_group_blocks_class_sync_only_in_strict_mode(
    spark, tmp_path, target_dir
):
    input_dir = write_inputs(
        tmp_path / "in",
        lookup_docs=[
            make_lookup_doc("Level Group", "K"),
            make_lookup_doc("Class Sync", "orphan"),
        ],
        discount_levels=[{"level_key": "TK", "id_level": "T", "group_type": "K"}],
        item_master=[
            {"item_code": str(index), "item_class": "K", "sku": sku}
            for index, sku in enumerate(["b", "a,z", "b", None])
        ],
    )
    strict_report = discounts.class_sync(
        spark, input_dir, target_dir, options=Options(strict_classes=True)
    )
    assert strict_report.counters == {"class_add": 0}
    appended_df = discounts.class_sync(spark, input_dir, target_dir).changes(
        tables.ITEM_CLASS
    )
    assert collect_sorted_rows(appended_df, "sku_list") == [("a z b",)]
    assert discounts.class_sync(spark, input_dir, target_dir).counters == {
        "class_add": 0
    }


def test_reenabling_weekday_does_not_restore_its_times(spark, tmp_path, target_dir):
    monday = {
        "week_day": "Monday",
        "enabled": True,
        "delivery_time": "09:00:00",
        "cut_off": 4,
    }
    records = [
        {"ShipmentMethod": method, "Monday": flag}
        for method in ("AIR", "NEW", "")
        for flag in "01"
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        erp_responses=[make_response("conveyors", {"Conveyors": records})],
        lookup_docs=[make_lookup_doc("Shipping Type", "AIR", weekly_schedule=[monday])],
    )
    report = shipping.conveyor_sync(spark, input_dir, target_dir)
    assert collect_sorted_rows(
        report.table(tables.WEEKLY_SCHEDULE).filter("week_day = 'Monday'")
    ) == [
        ("AIR", 1, "Monday", True, "23:59:59", 0, None),
        ("NEW", 1, "Monday", True, "23:59:59", None, {"response_id": 1, "position": 3}),
    ]
    assert report.counters == {
        "conveyor_total": 6,
        "conveyor_add": 1,
        "conveyor_update": 3,
        "rows_quarantined": 2,
    }


def test_last_consecutive_valid_rows_replace_longer_shipping_list(
    spark, tmp_path, target_dir
):
    feed = [
        ("A", "AIR"),
        ("A", "SEA"),
        ("B", "AIR"),
        ("A", "SEA"),
        ("ghost", "AIR"),
        ("B", "UFO"),
        ("A", "SEA"),
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        shipping_feed=[
            {"customer_number": customer, "shipping_method": method}
            for customer, method in feed
        ],
        customer_master=[
            {"customer_number": number, "shipping_methods": ["VAN"] * 3}
            for number in "AB"
        ],
        lookup_docs=[
            make_lookup_doc("Shipping Type", "AIR"),
            make_lookup_doc("Shipping Type", "SEA"),
        ],
    )
    report = shipping.customer_shipping_sync(spark, input_dir, target_dir)
    methods = collect_sorted_rows(
        report.table(tables.CUSTOMER_SHIPPING_METHOD),
        "customer_number",
        "idx",
        "shipping_method",
    )
    assert methods == [("A", 1, "SEA"), ("A", 2, "SEA"), ("B", 1, "AIR")]
    assert collect_sorted_rows(report.table(tables.SHIPPING_ERROR), "error_text") == [
        ("B:UFO",),
        ("ghost:AIR",),
    ]
    assert report.counters == {
        "shipping_total": 7,
        "list_replacements": 3,
        "shipping_errors": 2,
        "rows_quarantined": 2,
    }


@pytest.mark.parametrize(
    ("status_code", "body", "is_deleted"),
    [(401, [], False), (200, None, False), (200, [], True)],
)
def test_only_valid_snapshot_soft_deletes_stores(
    spark, tmp_path, target_dir, status_code, body, is_deleted
):
    input_dir = write_inputs(
        tmp_path / "in",
        erp_responses=[
            make_response("config", {"Warehouses": body}, status_code=status_code)
        ],
        lookup_docs=[make_lookup_doc("Store", "W1")],
    )
    stores_df = shipping.store_sync(spark, input_dir, target_dir).table(tables.STORE)
    assert collect_sorted_rows(stores_df, "store_id", "is_deleted") == [
        ("W1", is_deleted)
    ]
