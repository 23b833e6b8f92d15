"""Generate small random input tables that cover the edge cases the schemas allow.

All names, emails and phone numbers are synthetic, and the malformed JSON is intentional.
Values are drawn from small pools, so keys repeat and collide; source order is independent of run order;
and nulls and empty strings appear wherever allowed, including in the keys of stored rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from feedwright.sources import record_lists
from feedwright.sources.record_lists import WEEK_DAYS, RecordList

BLANKS = [None, ""]
FLAGS = [True, False, None]
ITEMS = ["HOT"] * 8 + [
    *"ABCDEFGHIJKLM",
    "a",
    " A",
    "A ",
    " ",
    "  ",
    "ñ",
    "Ñ",
    "A:L",
    *BLANKS,
]
CUSTOMERS = (
    ["WALK-IN"] * 6 + [f"C{number}" for number in range(16)] + ["c1", "C1 ", *BLANKS]
)
TEXTS = [
    "Rose",
    "rose",
    "it's [red]",
    'a "b"\nc\\',
    "<Ann> & co",
    "<>",
    " ",
    "花🌹",
    "ｚ",
    *BLANKS,
]
NUMBERS = [
    "1",
    "1.0",
    "2",
    " 12 ",
    "-3.5",
    "0",
    "-0",
    ".5",
    "+4.",
    "1e2",
    "1e999",
    "NaN",
    "1,5",
    "2d",
    "3\n",
    *BLANKS,
]
UNITS = ["box", "BOX", "Box", "kg", "INQT", "inqt", "puñado", "box ", *BLANKS]
GROUPS = [
    "All Item Groups",
    "G1",
    "G2",
    "G3",
    "G4",
    "G5",
    "g1",
    "G1 - north",
    " - x",
    "G9",
    *BLANKS,
]
CLASSES = ["K", "1K", "K1", "K2", "K3", "k", *BLANKS]
TIERS = ["T", "T1", "T2", "T3", "All Customer Groups", "t1", *BLANKS]
PRICE_LISTS = ["L", "L USD", "L EUR", "L USD USD", "M", "L - X", "M - Y", ""]
SHIPPING_METHOD_VALUES = ["AIR", "AIR", "SEA", "SEA", "VAN", "NEW", "air", *BLANKS]
STORES = ["W1", "W2", "W3", "W4", "w1", *BLANKS]
SKUS = ["s1", "s2", "s,3", "S1", "ｚ", "🌹", *BLANKS]
SETUPS = ["S1", "S2", "S3", "S4", "S5", "S6", "gone"]
RUN_DATES = [date(2025, 3, 3), date(2025, 3, 4), date(2025, 3, 7)]
EMAILS = [
    "ann@shop.example",
    "ANN@shop.example",
    "bo@x.example",
    "none@unknown.example",
    "bo@x.example\n",
    "a@b",
    None,
]
PHONES = [
    "555-0100 1",
    "(555) 01001",
    "5550199",
    "0000000",
    "123456",
    "٥٥٥٠١٠٠١",
    *BLANKS,
]
COUNTS = [0, 5, 2**31 - 1, None]
ENDPOINTS = [
    "stock",
    "levels",
    "levels",
    "conveyors",
    "config",
    *["legacy_items"] * 2,
    "legacy_customers",
    "?",
]
RATES = [1.0, 2.0, 12.0, 0.0, -3.5, None]

# Candidate values for each column and record field. Unlisted names fall back to TEXTS.
VALUE_POOLS = {
    **dict.fromkeys(["id_item", "item_code"], ITEMS),
    **dict.fromkeys(["mul_cant", "price", "price_usd", "price_eu"], NUMBERS),
    **dict.fromkeys(
        ["quantity", "quantity_dis", "discount_percentage"], [*NUMBERS, 7, 2.25, 1e21]
    ),
    **dict.fromkeys(["base_unit", "stock_uom", "uom"], UNITS),
    **dict.fromkeys(["warehouse", "item_group"], GROUPS),
    **dict.fromkeys(["item_class", "group_type"], CLASSES),
    **dict.fromkeys(["customer_class", "customer_group", "id_level"], TIERS),
    **dict.fromkeys(
        ["shipping_method", "shipment_method", "shipping_type"], SHIPPING_METHOD_VALUES
    ),
    **dict.fromkeys(["on_hold", "inactive"], ["Yes", "No", "No", "yes", "1", *BLANKS]),
    **dict.fromkeys([day.lower() for day in WEEK_DAYS], ["1"] * 8 + ["0", "x", None]),
    **dict.fromkeys(
        ["disabled", "is_stock_item", "is_sync", "is_complete", "is_price_list_new"],
        FLAGS,
    ),
    **dict.fromkeys(["is_deleted", "is_group", "attributes_optional"], FLAGS),
    **dict.fromkeys(["price_list_rate", "conversion_factor", "qty"], RATES),
    **dict.fromkeys(
        ["count_items", "item_add", "item_price_update", "line_number", "cut_off"],
        COUNTS,
    ),
    "enabled": [True, True, *FLAGS],
    "customer_number": CUSTOMERS,
    "master_name": SETUPS,
    "run_date": RUN_DATES,
    "valid_from": [*RUN_DATES, None],
    "sku": SKUS,
    "email": EMAILS + [None] * 30,
    "phone1": PHONES + [None] * 30,
    "price_group": ["P1", "P2", "P3", *BLANKS],
    "price_list": PRICE_LISTS,
    "default_price_list": ["L", "L", *PRICE_LISTS, " ", None],
    "store_id": STORES,
    "store_main": ["W1|Main", "W2", "W3|a|b", "|x", *BLANKS],
    "week_day": [*WEEK_DAYS, "Monday", "monday", "Holiday", *BLANKS],
    "delivery_time": ["09:00:00", "17:30:00", None],
    "confirm_status": ["OK", "OK ", "NO", *BLANKS],
    "job_kind": ["item", "description", "Item"],
    "parentfield": ["item_attributes", "item_attributes", "other", None],
    "attr_name": ["color", "type", "Categoria", "Color", *BLANKS],
}
LEGACY_ONLY_KEYS = {
    "legacy_item": [*"UVWXYZ"],
    "legacy_customer": ["C90", "C91", "C92"],
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>down</html>",
    '{"Items":[{"IdItem":"A"}',
    "{} trailing",
    "{'a':1}",
]


class _RandomDataGenerator(random.Random):
    def row(self, columns: str, **overrides: object) -> dict:
        return {
            name: self.choice(VALUE_POOLS.get(name, TEXTS)) for name in columns.split()
        } | overrides

    def entries(self, columns: str, most: int = 4) -> list[dict | None] | None:
        rows = [
            self.row(columns) if self.random() < 0.9 else None
            for _ in range(self.randint(0, most))
        ]
        return rows if self.random() < 0.9 else None

    def values(self, pool: list) -> list | None:
        return self.choices(pool, k=self.randint(0, 4)) if self.random() < 0.8 else None

    def moment(self) -> datetime:
        return datetime(2025, 3, 2, 23, tzinfo=UTC) + timedelta(
            days=self.randint(0, 5), seconds=self.uniform(0, 9000)
        )

    def positions(self, count: int) -> list[int]:
        """Return shuffled distinct integers: a dense cluster around zero plus the int64 minimum and maximum."""
        numbers = [*self.sample(range(-count, count), count - 2), -(2**63), 2**63 - 1]
        return self.sample(numbers, count)

    def records(self, record_list: RecordList) -> object:
        def generate_record() -> dict | None:
            fields = {
                field: self.choice(VALUE_POOLS.get(column, TEXTS))
                for field, column in record_list.fields.items()
            }
            if record_list.name in LEGACY_ONLY_KEYS and self.random() < 0.2:
                fields[next(iter(fields))] = self.choice(
                    LEGACY_ONLY_KEYS[record_list.name]
                )
            present_fields = {
                field: value for field, value in fields.items() if self.random() < 0.95
            }
            return present_fields | {"Extra": [1, {}]} if self.random() < 0.97 else None

        if self.random() >= 0.85:
            return self.choice([None, "none", {}])
        return [generate_record() for _ in range(self.randint(0, 9))]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def generate_feed(record_list: RecordList, count: int) -> list[dict]:
        columns = " ".join(["master_name", "run_date", *record_list.fields.values()])
        return [
            rng.row(columns, feed_seq=seq, landed_at=rng.moment())
            for seq in rng.positions(count)
        ]

    return {
        "item_feed": generate_feed(record_lists.ITEMS, 300),
        "customer_feed": generate_feed(record_lists.CUSTOMERS, 120),
        "shipping_feed": _generate_shipping_feed(rng),
        "erp_responses": _generate_responses(rng),
        "item_master": [
            _generate_item(rng, code) for code in ["HOT", *"ABCDEFG", "unfed", "Ñ", ""]
        ],
        "item_prices": [
            rng.row(
                "item_name item_description price_list price_list_rate valid_from",
                price_name=name,
                item_code=rng.choice(ITEMS) or "",
            )
            for name in [
                "H:L",
                "I:L",
                "J:M",
                *(f"by hand {number}" for number in range(70)),
            ]
        ],
        "customer_master": [
            rng.row(
                "customer_name disabled customer_group territory type_id default_price_list",
                customer_number=number,
                shipping_methods=rng.values(SHIPPING_METHOD_VALUES),
            )
            for number in [
                "WALK-IN",
                *(f"C{number}" for number in range(8)),
                "unfed",
                "",
            ]
        ],
        "order_lines": [
            rng.row(
                "line_number customer_number shipping_type item_code qty confirm_status",
                line_id=line_id,
                order_id=rng.choice([1, 1, 1, *range(12)]),
                ordered_at=rng.moment(),
                quantity=rng.choice([None, None, 0.0, 4.0]),
                quantity_dis=rng.choice([None, None, 0.0, 4.0]),
            )
            for line_id in rng.positions(500)
        ],
        "sync_logs": [
            rng.row(
                "job_kind count_items item_add item_price_update is_price_list_new is_sync is_complete",
                log_id=log_id,
                sync_date=rng.choice([rng.moment(), rng.moment(), None]),
                sync_finish=rng.choice([rng.moment(), rng.moment(), None]),
            )
            for log_id in rng.positions(60)
        ],
        "master_setups": _generate_setups(rng),
        "discount_levels": [
            rng.row(
                "id_level level_name currency group_type",
                level_key=key,
                discount_percentage=rng.choice(RATES),
            )
            for key in ["T1K", "T2K2", *(f"by hand {number}" for number in range(20))]
        ]
        + [
            {"level_key": "one way", "id_level": "T", "group_type": "1K"},
            {"level_key": "the other way", "id_level": "T1", "group_type": "K"},
        ],
        "lookup_docs": _documents(rng),
        "feed_pages": _generate_pages(rng),
    }


def _generate_item(rng: _RandomDataGenerator, item_code: str) -> dict:
    return rng.row(
        "item_name is_stock_item disabled item_group stock_uom sku item_class price_group full_description "
        "short_description hub_sync_id",
        item_code=item_code,
        uoms=rng.entries("uom conversion_factor", most=9),
        item_attributes=rng.entries(
            "parentfield attr_name attr_code attr_value code_id", most=9
        ),
        item_defaults=[
            {"company": company}
            for company in rng.values(["X Ltd", "Z Ltd", None]) or []
        ],
    )


def _generate_shipping_feed(rng: _RandomDataGenerator) -> list[dict]:
    rows, customer = [], "C1"
    for seq in sorted(rng.positions(260)):
        customer = customer if rng.random() < 0.7 else rng.choice(CUSTOMERS)
        rows.append(rng.row("shipping_method", feed_seq=seq, customer_number=customer))
    return rng.sample(rows, len(rows))


def _generate_setups(rng: _RandomDataGenerator) -> list[dict]:
    # The price list of level "L USD" collides by name with the USD price list of level "L".
    base_setups = [
        ("S1", "L", "X Ltd", "X", True),
        ("S2", "L", "X Ltd", "X", True),
        ("S3", "L USD", "Y Ltd", "X", True),
        ("S4", "M", "Y Ltd", "Y", False),
        ("S5", "", "Y Ltd", "Y", True),
        ("S6", "M", None, "Y", None),
    ]
    return [
        rng.row(
            "company_country company_currency attributes_optional store_main",
            store_secondary=rng.values(STORES),
        )
        | dict(
            zip(
                ("master_name", "price_level", "company", "company_abbr", "is_active"),
                setup,
                strict=True,
            )
        )
        for setup in base_setups
    ]


def _documents(rng: _RandomDataGenerator) -> list[dict]:
    names_by_doctype = {
        "UOM": ["Box", "box", "Kg", ""],
        "Item Group": ["All Item Groups", "G1", "G2", "G3", "G4", "G5", ""],
        "Customer Group": ["T", "T1", "T2", "quiet", ""],
        "Price List": ["L", "M EUR", "M - Y"],
        "Level Group": ["K", "K1", "K2", "k", ""],
        "Class Sync": ["done", "orphan"],
        "Store": ["W1", "W2", "closed", ""],
        "Warehouse": ["G2 - X"],
        "Shipping Type": ["AIR", "SEA", "VAN", "unfed", ""],
        "Confirm Status": ["OK", ""],
        "Setting": ["selling_price_list"],
    }
    overrides = {
        "done": {"parent_name": "K2"},
        "orphan": {"parent_name": None},
        "selling_price_list": {"title": "L USD"},
        **{tier: {"is_sync": True} for tier in ("T", "T1", "quiet")},
    }
    return [
        rng.row(
            "title description currency company color conveyor is_group is_sync is_deleted",
            doctype=doctype,
            doc_name=name,
            parent_name=rng.choice([*names_by_doctype["Item Group"], "G9"]),
            weekly_schedule=rng.entries(
                "week_day enabled delivery_time cut_off", most=9
            ),
        )
        | overrides.get(name, {})
        for doctype, doc_names in names_by_doctype.items()
        for name in doc_names
    ]


def _generate_responses(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for response_id in rng.positions(160):
        endpoint = rng.choice(ENDPOINTS)
        list_specs = [
            spec
            for spec in record_lists.RESPONSE_LISTS
            if spec.endpoint == endpoint or rng.random() < 0.1
        ]
        response_body = json.dumps(
            {spec.key: rng.records(spec) for spec in list_specs},
            indent=rng.choice([None, 2]),
        )
        requested_items = [
            {"Id": item} if rng.random() < 0.9 else None
            for item in rng.values(ITEMS) or []
        ]
        request_body = json.dumps(
            {
                "Items": requested_items,
                "IdLevel": rng.choice(["T", "T1", "T", "T1", *TIERS]),
            }
        )
        requested_at = rng.moment()
        row = rng.row(
            "master_name",
            response_id=response_id,
            endpoint=endpoint,
            requested_at=requested_at,
            landed_at=requested_at
            + timedelta(hours=1, microseconds=rng.randint(-1, 1)),
            status_code=rng.choice([200] * 12 + [500, 401, 405, None]),
            request_body=(
                request_body if rng.random() < 0.9 else rng.choice(MALFORMED_BODIES)
            ),
            response_body=(
                response_body if rng.random() < 0.9 else rng.choice(MALFORMED_BODIES)
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rng.sample(rows, len(rows))


def _generate_pages(rng: _RandomDataGenerator) -> list[dict]:
    """Generate pages for all feeds, about half landing before noon on 12 March. Some are duplicates or share a page number."""
    pages = []
    for page_id, record_list in enumerate([*record_lists.PAGED_FEEDS.values()] * 30):
        records = []
        for _ in range(rng.randint(0, 8)):
            record = {
                field: rng.choice(VALUE_POOLS.get(column, TEXTS))
                for field, column in record_list.fields.items()
            }
            records += [record] * rng.choice([1, 1, 2])
        pages.append(
            {
                "page_id": page_id,
                "feed": record_list.endpoint,
                "master_name": rng.choice(SETUPS[:3]),
                "run_date": rng.choice(RUN_DATES[:2]),
                "page_no": rng.choice([0, 1, 2, 7, 10**15]),
                "landed_at": datetime(2025, 3, 12, rng.randrange(24), tzinfo=UTC),
                "body": (
                    json.dumps({record_list.key: records})
                    if rng.random() < 0.9
                    else rng.choice(MALFORMED_BODIES)
                ),
            }
        )
    return pages + rng.sample(pages, 9)
