"""Check the single-pass Spark plans against pure-Python reference implementations that apply the runs
sequentially to plain dictionaries."""

import math
import re
from collections import defaultdict
from itertools import groupby
from operator import itemgetter

from feedwright.queries import customers, items
from tests.inputs import collect_sorted_rows

get_run_key = itemgetter("run_date", "master_name")


def group_by_run(feed_rows: list[dict]) -> list[tuple[tuple, list[dict]]]:
    sorted_rows = sorted(feed_rows, key=lambda row: (get_run_key(row), row["feed_seq"]))
    return [
        (run_key, list(rows)) for run_key, rows in groupby(sorted_rows, get_run_key)
    ]


def number(text: str | None) -> float | None:
    is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def get_document_names(input_rows: dict, doctype: str) -> set[str]:
    return {
        row["doc_name"]
        for row in input_rows["lookup_docs"]
        if row["doctype"] == doctype
    }


def test_nightly_counters_match_reference(spark, odd_dir, odd_rows):
    price_levels = {
        setup["master_name"]: setup["price_level"]
        for setup in odd_rows["master_setups"]
        if setup["is_active"]
    }
    known_items = {item["item_code"] for item in odd_rows["item_master"]}
    known_price_lists = get_document_names(odd_rows, "Price List")
    rates = defaultdict(list)
    for price in odd_rows["item_prices"]:
        rates[price["item_code"], price["price_list"]].append(price["price_list_rate"])

    expected = []
    for run_key, rows in group_by_run(
        [row for row in odd_rows["item_feed"] if row["master_name"] in price_levels]
    ):
        level = price_levels[run_key[1]]
        price_columns = (
            {level: "price", f"{level} USD": "price_usd", f"{level} EUR": "price_eu"}
            if level
            else {}
        )
        offers = {
            (row["id_item"], price_list): number(row[column])
            for row in reversed(rows)
            for price_list, column in price_columns.items()
            if row["id_item"] and number(row[column]) is not None
        }
        item_ids = {row["id_item"] or "" for row in rows}
        new_item_count = len(item_ids - known_items - {""})
        added_count = sum(not rates[key] for key in offers)
        updated_count = sum(
            rate != offer for key, offer in offers.items() for rate in rates[key]
        )
        row_counts = (len(rows), len(rows) - len(item_ids))
        expected.append(
            (
                *run_key,
                *row_counts,
                new_item_count,
                new_item_count,
                len(price_columns.keys() - known_price_lists),
                added_count,
                updated_count,
            )
        )

        known_items |= item_ids
        known_price_lists |= price_columns.keys()
        rates |= {
            key: [offer] * max(len(rates[key]), 1) for key, offer in offers.items()
        }
    assert collect_sorted_rows(items.nightly_item_sync(spark, odd_dir)) == expected


def test_pack_factors_match_reference(spark, odd_dir, odd_rows):
    factors = {
        item["item_code"]: unit["conversion_factor"]
        for item in odd_rows["item_master"]
        for unit in reversed(item["uoms"] or [])
        if unit and unit["uom"] == "INQT"
    }
    for _, rows in group_by_run(odd_rows["item_feed"]):
        pack_sizes = [
            (row["id_item"], number(row["mul_cant"])) for row in rows if row["id_item"]
        ]
        factors |= {
            item: size
            for item, size in pack_sizes
            if size is not None and (item in factors or size > 1)
        }
    upserted_df = items.pack_factor_upsert(spark, odd_dir)
    assert collect_sorted_rows(upserted_df, "item_code", "conversion_factor") == sorted(
        factors.items()
    )


def test_price_groups_match_reference(spark, odd_dir, odd_rows):
    group_by_item = {
        item["item_code"]: item["price_group"] for item in odd_rows["item_master"]
    }
    for _, rows in group_by_run(odd_rows["item_feed"]):
        for group in dict.fromkeys(row["price_group"] or "" for row in rows):
            item_ids = {
                row["id_item"]
                for row in rows
                if row["id_item"] and (row["price_group"] or "") == group
            }
            group_by_item |= dict.fromkeys(item_ids & group_by_item.keys(), group)
    assert collect_sorted_rows(
        items.item_price_group_sync(spark, odd_dir), "item_code", "price_group"
    ) == sorted(group_by_item.items())


def test_customer_counters_match_reference(spark, odd_dir, odd_rows):
    known_customers = {
        customer["customer_number"] for customer in odd_rows["customer_master"]
    }
    known_groups = get_document_names(odd_rows, "Customer Group")
    expected = []
    for run_key, rows in group_by_run(odd_rows["customer_feed"]):
        customer_numbers = {row["customer_number"] or "" for row in rows}
        new_customers = customer_numbers - known_customers - {""}
        added_customers = new_customers & {
            row["customer_number"] for row in rows if row["customer_name"]
        }
        invalid_count = sum(
            row["customer_number"] in new_customers and not row["customer_name"]
            for row in rows
        ) + ("" in customer_numbers)
        new_groups = {
            row["customer_class"] for row in rows if row["customer_class"]
        } - known_groups
        expected.append(
            (
                *run_key,
                len(rows),
                len(new_customers),
                len(added_customers),
                len(rows) - len(customer_numbers),
                invalid_count,
                len(new_groups),
            )
        )
        known_customers |= added_customers
        known_groups |= new_groups
    assert (
        collect_sorted_rows(customers.customer_sync_counters(spark, odd_dir))
        == expected
    )
