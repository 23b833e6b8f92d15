"""Order, stock and catalog query tests on a small shop dataset, with hand-computed expected rows."""

import hashlib
import json
from datetime import UTC, date, datetime, timedelta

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

NEXT_RUN_DATE = RUN_DATE + timedelta(days=1)
EVENING = NOON + timedelta(hours=6)


def make_stock_response(
    response_id: int, requested_ids: list, *records: tuple, **columns: object
) -> dict:
    body = {"Items": table("IdItem Quantity QuantityDis", *records)}
    request = {"Items": [{"Id": id_} for id_ in requested_ids]}
    return make_response("stock", body, request, response_id=response_id, **columns)


def attributes(*entries: tuple) -> list[dict]:
    return table(
        "parentfield attr_name attr_value",
        *(("item_attributes", *entry) for entry in entries)
    )


LATEST_STOCK_RESPONSE = make_stock_response(
    2,
    ["a", "a", ""],
    ("a", 5, "x"),
    ("a", " -1.5 ", 2),
    ("b", 99, 9),
    ("", 1, 1),
    requested_at=EVENING,
)
INPUT_DATA = {
    "master_setups": table(
        "master_name is_active store_main price_level",
        ("S2", True, "W2", "L"),
        ("S1", True, "W1|a|b", "L"),
        ("S3", None, "W3", None),
        ("S4", True, "|x", None),
    ),
    "lookup_docs": [
        make_lookup_doc("Setting", "selling_price_list", title="G"),
        make_lookup_doc("Confirm Status", "OK", title="Confirmed", color="green"),
        make_lookup_doc("Confirm Status", "NEW"),
        make_lookup_doc("Confirm Status", "", title="never"),
    ],
    "item_master": table(
        "item_code item_name item_class item_group disabled uoms item_attributes",
        (
            "a",
            "Rose",
            "K",
            "G",
            None,
            table("uom conversion_factor", ("kg", 1.0), ("INQT", 6.0), ("INQT", 8.0)),
            attributes(("color", "red"), ("SubCategoria", "RED")),
        ),
        ("b", "Vase", "J", "G", False, None, attributes(("type", None))),
        ("c", "Gone", None, "G", True, None, attributes(("color", "Red"))),
    ),
    "item_prices": table(
        "price_name item_code price_list price_list_rate valid_from",
        ("p1", "a", "L", 1.0, None),
        ("p3", "a", "L", 30.0, RUN_DATE),
        ("p2", "a", "L", 20.0, RUN_DATE),
        ("p4", "a", "L", None, NEXT_RUN_DATE),
        ("p5", "b", "G", 7.0, None),
        ("p6", "c", "G", 9.0, None),
    ),
    "customer_master": table(
        "customer_number customer_group default_price_list",
        ("C1", "T", "L"),
        ("C2", "T", ""),
        ("C3", None, " "),
    ),
    "discount_levels": table(
        "level_key id_level group_type discount_percentage",
        ("z", "T", "K", 50.0),
        ("TK", "T", "K", 25.0),
        ("TJ", "T", "J", None),
    ),
    "order_lines": table(
        "line_id order_id customer_number item_code qty confirm_status quantity ordered_at",
        (1, 10, "C1", "a", 2.0, "OK", None, datetime(2025, 3, 3, 23, 59, tzinfo=UTC)),
        (2, 10, "C1", "a", None, "OK ", 0.0, datetime(2025, 3, 4, tzinfo=UTC)),
        (3, 11, "C2", "b", -1.0, "NEW", None, NOON),
        (4, 11, "c1", "a", 1.0, "", None, NOON),
        (5, 12, "C3", "", 1.0, None, None, NOON),
    ),
    "item_feed": table(
        "id_item master_name run_date price",
        ("a", "S2", RUN_DATE, "N/A"),
        ("a", "S2", RUN_DATE, "12"),
        ("a", "S2", RUN_DATE, "13"),
        ("a", "S1", RUN_DATE, "11"),
        ("a", "S1", NEXT_RUN_DATE, "14"),
        ("a", "S1", date(2025, 3, 9), "15"),
    ),
    "erp_responses": [
        make_stock_response(1, ["a", "b"], ("a", 100, 100), ("b", 4, None)),
        LATEST_STOCK_RESPONSE,
        LATEST_STOCK_RESPONSE,
        make_stock_response(3, ["a"], ("a", 0, 0), status_code=401),
    ],
}

EXPECTED = {
    "customer_price_list": [("C1", "L", True), ("C2", "G", False), ("C3", " ", True)],
    # The price_name tie-breaker selects p2 over p3, and discount level TK takes precedence over z.
    "order_line_net_price": [
        (1, "L", 20, 25, 30),
        (2, "L", 20, 25, None),
        (3, "G", 7, 0, -7),
        (4, "G", None, 0, None),
        (5, " ", None, 0, None),
    ],
    "order_line_feed_price": [
        (1, "L", 12, RUN_DATE),
        (2, "L", 14, NEXT_RUN_DATE),
        (3, None, None, None),
        (4, None, None, None),
        (5, " ", None, None),
    ],
    "order_line_status_lookup": [
        (1, 10, None, "OK", "Confirmed", "green", True),
        (2, 10, None, "OK ", None, None, False),
        (3, 11, None, "NEW", None, None, True),
        (4, 11, None, "", None, None, False),
        (5, 12, None, None, None, None, False),
    ],
    # The second stock check did not request item b, so its record with quantity 99 is ignored.
    "stock_check_answers": [
        (1, 1, "a", 1, 100, 100),
        (1, 2, "b", 1, 4, 0),
        (2, 1, "a", 2, 3.5, 2),
        (2, 2, "a", 2, 3.5, 2),
        (2, 3, "", 0, 0, 0),
    ],
    "item_stock_enrich": [
        ("a", "Rose", 3.5, 2, EVENING),
        ("b", "Vase", 4, 0, NOON),
        ("c", "Gone", 0, 0, None),
    ],
    "order_line_stock_enrich": [
        (1, 10, "a", 3.5, 2),
        (2, 10, "a", 0, 2),
        (3, 11, "b", 4, 0),
        (4, 11, "a", 3.5, 2),
        (5, 12, "", 0, 0),
    ],
    "storefront_catalog": [
        ("a", "L", "Rose", "G", 20, 6, 3.5),
        ("b", "G", "Vase", "G", 7, 1, 4),
    ],
    "attribute_facet_counts": [
        ("G", "SubCategoria", hashlib.sha1(b"gred").hexdigest()[15:], "RED", 2, 1)
    ],
    # The sync updates every rate for item a in price list L to 15, the price on the latest run date.
    "synced_order_quote": [
        (1, True, True, "L", 15, 25, 22.5, 3.5, 2),
        (2, True, True, "L", 15, 25, None, 0, 2),
        (3, True, True, "G", 7, 0, -7, 4, 0),
        (4, True, False, "G", None, 0, None, 3.5, 2),
        (5, False, True, " ", None, 0, None, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("shop"), **INPUT_DATA)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert collect_sorted_rows(QUERIES[name](spark, shop)) == EXPECTED[name]


@pytest.mark.parametrize("name", ["stock_request_manifest", "stock_request_batches"])
def test_stock_requests_preserve_line_order_and_duplicates(spark, shop, name):
    warehouses = [{"Id": "W1"}, {"Id": "W2"}]
    requests = collect_sorted_rows(
        QUERIES[name](spark, shop), "order_id", "request_body"
    )
    assert [(order_id, json.loads(body)) for order_id, body in requests] == [
        (10, {"Items": [{"Id": "a"}, {"Id": "a"}], "Warehouses": warehouses}),
        (11, {"Items": [{"Id": "b"}, {"Id": "a"}], "Warehouses": warehouses}),
    ]


def test_item_export_nests_units_of_measure(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, item_feed=[{"id_item": "a", "base_unit": "kg", "mul_cant": "6"}]
    )
    expected_uoms = table("uom conversion_factor", ("INQT", 6), ("KG", 1))
    assert collect_sorted_rows(
        QUERIES["item_master_export"](spark, input_dir),
        "item_code",
        "uoms",
        "item_defaults",
    ) == [("a", expected_uoms, [])]
