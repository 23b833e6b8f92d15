"""Definitions of all output tables.

The storefront's master data is normalised into one table per document type or child row type, so that a sync
writes only the rows it changes. The first run that changes such a table seeds it from the stored input tables.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import row_name
from feedwright.operators.children import child_rows
from feedwright.sinks.table import DocumentSeed, Table
from feedwright.sources import record_lists, schemas
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import RecordList
from feedwright.sources.responses import RECORD_ORDER
from feedwright.sources.schemas import PAGE_ORDER, RUN_KEY

_ITEM_CHILD_DDL = (
    "row_name string, item_code string, idx int, parentfield string, parenttype string"
)
_RUN_DDL = "run_date date, master_name string"
_FILE_POSITION_DDL = f"{_RUN_DDL}, page bigint, position int, record_no bigint"
_PAGE_POSITION_DDL = f"{_RUN_DDL}, page_no bigint, page_id bigint, position int"
_RECORD_POSITION_TYPE = "struct<response_id bigint, position int>"


def _make_item_child_seed(
    array_column: str, *extra_columns: str, named_by: str
) -> Callable[[Inputs], DataFrame]:
    def build_seed(inputs: Inputs) -> DataFrame:
        child_df = child_rows(
            inputs.item_master,
            ["item_code", "'Item' AS parenttype", *extra_columns],
            array_column,
        )
        if "parentfield" not in child_df.columns:
            child_df = child_df.withColumn("parentfield", F.lit(array_column))
        return child_df.withColumn("row_name", row_name("item_code", named_by))

    return build_seed


def _build_record_ddl(records: RecordList) -> str:
    return f"response_id bigint, position int, master_name string, {records.schema}"


def _make_quarantine_table(records: RecordList) -> Table:
    return Table(
        f"{records.name}_quarantine",
        f"{_build_record_ddl(records)}, reason string",
        RECORD_ORDER,
    )


def _make_price_source_table(name: str, position_type: str) -> Table:
    position_ddl = f"{_RUN_DDL}, feed_seq {position_type}"
    schema = f"item_code string, price_list string, rate double, {position_ddl}, first_at struct<{position_ddl}>"
    return Table(name, schema, ("item_code", "price_list"))


class PageTables(NamedTuple):
    """Landing tables for one paged feed. ``batch_no`` increases with every call that ingests pages."""

    log: Table
    records: Table
    gaps: Table
    unreadable: Table
    rejected: Table

    @classmethod
    def of(cls, feed: RecordList) -> "PageTables":
        """Build the landing table definitions for the given feed."""
        page_ddl = f"{_RUN_DDL}, page_no bigint, page_id bigint, landed_at timestamp, record_count int, batch_no bigint"
        record_ddl = f"{_PAGE_POSITION_DDL}, {feed.schema}"
        record_key = ("page_id", "position")
        return cls(
            Table(f"{feed.name}_page", page_ddl, ("page_id",)),
            Table(
                f"{feed.name}_page_record",
                f"{record_ddl}, batch_no bigint",
                PAGE_ORDER,
                partition_by=("run_date",),
            ),
            Table(
                f"{feed.name}_page_gap",
                f"{_RUN_DDL}, first_missing bigint, last_missing bigint",
                (*RUN_KEY, "first_missing"),
            ),
            Table(
                f"{feed.name}_page_quarantine",
                f"{schemas.FEED_PAGES}, reason string",
                ("page_id",),
            ),
            Table(
                f"{feed.name}_page_record_quarantine",
                f"{record_ddl}, reason string",
                record_key,
            ),
        )


# Product catalogue.

UOM = Table(
    "uom",
    "uom_name string",
    ("uom_name",),
    DocumentSeed("UOM", uom_name="doc_name"),
    audited=True,
)
ITEM_GROUP = Table(
    "item_group",
    "item_group_name string, is_group boolean, parent_item_group string",
    key=("item_group_name",),
    seed=DocumentSeed(
        "Item Group",
        item_group_name="doc_name",
        is_group="is_group",
        parent_item_group="parent_name",
    ),
    audited=True,
)
WAREHOUSE = Table(
    "warehouse",
    "warehouse_name string, title string, company string, is_group boolean, parent_warehouse string",
    key=("warehouse_name",),
    seed=DocumentSeed(
        "Warehouse",
        warehouse_name="doc_name",
        title="title",
        company="company",
        is_group="is_group",
        parent_warehouse="parent_name",
    ),
    audited=True,
)
PRICE_LIST = Table(
    "price_list",
    "price_list string, currency string, selling boolean, enabled boolean",
    key=("price_list",),
    seed=DocumentSeed(
        "Price List",
        price_list="doc_name",
        currency="currency",
        selling=None,
        enabled=None,
    ),
    audited=True,
)
ITEM = Table(
    "item",
    """item_code string, item_name string, is_stock_item boolean, disabled boolean, item_group string,
       stock_uom string, sku string, item_class string, price_group string, full_description string,
       short_description string, hub_sync_id string""",
    key=("item_code",),
    seed=lambda inputs: inputs.item_master,
    audited=True,
    notes="old_price_group string, price_list string, first_rate double",
)
UOM_CONVERSION = Table(
    "uom_conversion",
    f"{_ITEM_CHILD_DDL}, uom string, conversion_factor double, created_in struct<{_RUN_DDL}>",
    key=("item_code", "idx"),
    seed=_make_item_child_seed("uoms", "NULL AS created_in", named_by="uom"),
    audited=True,
    notes="change string, old_factor double",
)
ITEM_ATTRIBUTE = Table(
    "item_attribute",
    f"{_ITEM_CHILD_DDL}, attr_name string, attr_code string, attr_value string, code_id string",
    key=("item_code", "idx"),
    seed=_make_item_child_seed("item_attributes", named_by="attr_name"),
    audited=True,
)
ITEM_DEFAULT = Table(
    "item_default",
    f"{_ITEM_CHILD_DDL}, company string, default_warehouse string, default_price_list string",
    key=("item_code", "company"),
    seed=_make_item_child_seed("item_defaults", named_by="company"),
    audited=True,
    notes="is_known boolean",
)
ITEM_PRICE = Table(
    "item_price",
    schemas.ITEM_PRICES,
    key=("price_name", "item_code", "price_list"),
    seed=lambda inputs: inputs.item_prices,
    audited=True,
    notes="change string, old_rate double",
)
STOCK_LEVEL = Table(
    "stock_level",
    "item_code string, response_id bigint, checked_at timestamp, quantity double, quantity_dis double",
    key=("item_code",),
)

# Customers.

CUSTOMER_GROUP = Table(
    "customer_group",
    "customer_group_name string, parent_customer_group string, old_parent string, is_sync boolean",
    key=("customer_group_name",),
    seed=DocumentSeed(
        "Customer Group",
        customer_group_name="doc_name",
        parent_customer_group="parent_name",
        old_parent="parent_name",
        is_sync="is_sync",
    ),
    audited=True,
)
CUSTOMER = Table(
    "customer",
    """customer_number string, customer_name string, disabled boolean, customer_group string, territory string,
       type_id string, default_price_list string""",
    key=("customer_number",),
    seed=lambda inputs: inputs.customer_master,
    audited=True,
    notes="source_id bigint, customer_class string",
)
ADDRESS = Table(
    "address",
    """customer_number string, address_name string, address_title string, address_type string,
       address_line1 string, address_line2 string, fax string, phone string, pincode string, city string,
       state_name string, country string, email_id string""",
    key=("customer_number",),
    audited=True,
)
CONTACT = Table(
    "contact",
    "customer_number string, contact_name string, first_name string, email_id string",
    key=("customer_number",),
    audited=True,
)
CONTACT_EMAIL = Table(
    "contact_email",
    """customer_number string, row_name string, parent_name string, parentfield string, parenttype string,
       email_id string, is_primary boolean""",
    key=("customer_number",),
    audited=True,
)
LINK = Table(
    "link",
    """link_name string, parenttype string, row_name string, link_doctype string, link_title string,
       parent_name string, parentfield string""",
    key=("link_name", "parenttype"),
    audited=True,
)

# Discounts.

DISCOUNT_LEVEL = Table(
    "discount_level",
    schemas.DISCOUNT_LEVELS,
    key=("level_key", "id_level", "group_type"),
    seed=lambda inputs: inputs.discount_levels,
    audited=True,
    notes="change string",
)
LEVEL_GROUP = Table(
    "level_group",
    "group_name string, title string",
    key=("group_name",),
    seed=DocumentSeed("Level Group", group_name="doc_name", title="title"),
    audited=True,
)
ITEM_CLASS = Table(
    "item_class",
    "class_id string, class_code string, title string, sku_list string, id_level string, row_name string",
    key=("row_name",),
    seed=DocumentSeed(
        "Class Sync",
        class_id="parent_name",
        class_code="parent_name",
        title="title",
        sku_list=None,
        id_level=None,
        row_name="doc_name",
    ),
    audited=True,
    notes="item_count bigint",
)

# Stores and shipping.

STORE = Table(
    "store",
    "store_id string, store_name string, store_description string, is_deleted boolean",
    key=("store_id",),
    seed=DocumentSeed(
        "Store",
        store_id="doc_name",
        store_name="title",
        store_description="description",
        is_deleted="is_deleted",
    ),
    audited=True,
    notes="change string",
)
SHIPPING_TYPE = Table(
    "shipping_type",
    "shipment_method string, conveyor string, description string",
    key=("shipment_method",),
    seed=DocumentSeed(
        "Shipping Type",
        shipment_method="doc_name",
        conveyor="conveyor",
        description="description",
    ),
    audited=True,
)
WEEKLY_SCHEDULE = Table(
    "weekly_schedule",
    f"""shipment_method string, idx int, week_day string, enabled boolean, delivery_time string, cut_off int,
        created_by {_RECORD_POSITION_TYPE}""",
    key=("shipment_method", "idx"),
    seed=lambda inputs: child_rows(
        inputs.documents("Shipping Type"),
        ["doc_name AS shipment_method", "NULL AS created_by"],
        "weekly_schedule",
    ),
)
CUSTOMER_SHIPPING_METHOD = Table(
    "customer_shipping_method",
    "customer_number string, idx bigint, shipping_method string, feed_seq bigint",
    key=("customer_number", "idx"),
    seed=lambda inputs: child_rows(
        inputs.customer_master,
        ["customer_number", "NULL AS feed_seq"],
        "shipping_methods",
        "entry AS shipping_method",
    ),
    notes="streaks bigint",
)

# Feed landing tables.

ITEM_RECORD = Table(
    "item_record",
    f"""{_FILE_POSITION_DDL}, id_item string, description string, base_unit string, mul_cant double,
        warehouse string, sku string, item_class string, price_group string, full_description string,
        short_description string, categoria string, desc_cat string, sub_categoria string, desc_sub_cat string,
        price double, price_usd double, price_eu double""",
    key=(*RUN_KEY, "page", "position"),
    partition_by=("run_date",),
)
RESPONSE_LOG = Table(
    "response_log",
    "response_id bigint, endpoint string, deliveries bigint, outcome string, record_count bigint",
    key=("response_id",),
)
RESPONSE_RECORDS = {
    records.name: Table(
        f"{records.name}_record", _build_record_ddl(records), RECORD_ORDER
    )
    for records in record_lists.RESPONSE_LISTS
}
PARSED_RESPONSE = Table(
    "parsed_response",
    f"""response_id bigint, endpoint string, master_name string, requested_at timestamp, request_body string,
        outcome string, batch_no bigint, {
            ', '.join(records.json_schema for records in record_lists.MASTER_DATA_LISTS)
        }""",
    key=("response_id",),
    partition_by=("endpoint",),
)
PAGE_TABLES = {
    records.name: PageTables.of(records)
    for records in record_lists.PAGED_FEEDS.values()
}

# Quarantine tables: full rejected rows with their rejection reason.

ITEM_QUARANTINE = Table(
    "item_quarantine", f"{schemas.ITEM_FEED}, reason string", ("feed_seq",)
)
ITEM_RECORD_QUARANTINE = Table(
    "item_record_quarantine",
    f"{_FILE_POSITION_DDL}, {record_lists.ITEMS.schema}, reason string",
    key=(*RUN_KEY, "page", "position"),
)
CUSTOMER_QUARANTINE = Table(
    "customer_quarantine",
    f"{schemas.CUSTOMER_FEED}, reason string",
    ("feed_seq",),
    partition_by=("reason",),
)
RESPONSE_QUARANTINE = Table(
    "response_quarantine", f"{schemas.ERP_RESPONSES}, outcome string", ("response_id",)
)
LEGACY_ITEM_QUARANTINE = _make_quarantine_table(record_lists.LEGACY_ITEMS)
LEGACY_CUSTOMER_QUARANTINE = _make_quarantine_table(record_lists.LEGACY_CUSTOMERS)
LEVEL_QUARANTINE = _make_quarantine_table(record_lists.LEVELS)
CONVEYOR_QUARANTINE = _make_quarantine_table(record_lists.CONVEYORS)
SHIPPING_ERROR = Table(
    "shipping_error",
    "feed_seq bigint, customer_number string, shipping_method string, reason string, error_text string",
    key=("feed_seq",),
    notes="error_no bigint",
)

# Run metrics and sync notes.

ITEM_RUN_LOG = Table(
    "item_run_log",
    f"""{_RUN_DDL}, count_items bigint, item_duplicate bigint, item_add bigint, item_price_add bigint,
        price_lists_created bigint, price_rows_added bigint, item_price_update bigint,
        is_price_list_new boolean, is_sync boolean, is_complete boolean, sync_date timestamp""",
    key=RUN_KEY,
)
SYNC_NOTE = Table(
    "sync_note",
    """response_id bigint, count_items bigint, item_duplicate bigint, item_add bigint, item_price_zero bigint,
       is_price_list_new boolean, item_price_update bigint, insert_item_price bigint, title string, note string""",
    key=("response_id",),
    audited=True,
)
RESPONSE_HEALTH = Table(
    "response_health",
    """endpoint string, hour_start timestamp, calls bigint, no_connection bigint, bad_credentials bigint,
       bad_method bigint, malformed bigint, landed_late bigint""",
    key=("endpoint", "hour_start"),
)

# Derived tables for downstream systems.

SYNC_REQUEST = Table(
    "sync_request",
    """master_name string, request_kind string, customer_group string, warehouse_ids array<string>,
       request_body string""",
    key=("master_name", "request_kind", "customer_group"),
)
STOCK_REQUEST = Table(
    "stock_request",
    "order_id bigint, item_ids array<string>, warehouse_ids array<string>, request_body string",
    key=("order_id",),
)
ITEM_CHANGE = Table(
    "item_change",
    """master_name string, run_date date, id_item string, previous_date date, change string,
       changed_fields array<string>""",
    key=("master_name", "run_date", "id_item"),
    partition_by=("run_date",),
)
PRICE_HISTORY = Table(
    "price_history",
    """item_code string, price_list string, valid_from date, valid_to date, price_list_rate double,
       previous_rate double, version_no int""",
    key=("item_code", "price_list", "valid_from"),
)
CATALOG = Table(
    "catalog",
    """item_code string, price_list string, item_name string, item_group string, price_list_rate double,
       pack_factor double, quantity double, list_folder string""",
    key=("item_code", "price_list"),
    partition_by=("list_folder",),
)
CLASS_PREDICTION = Table(
    "class_prediction",
    "item_code string, split_name string, predicted_class string, confidence double",
    key=("item_code",),
)

# State tables that streaming and incremental jobs use to order late-arriving rows correctly.

ITEM_SOURCE = Table(
    "item_source", "item_code string, feed_seq bigint, feed_rows bigint", ("item_code",)
)
TEXT_SOURCE = Table("text_source", "item_code string, feed_seq bigint", ("item_code",))
PRICE_SOURCE = _make_price_source_table("price_source", "bigint")
NIGHTLY_ITEM_SOURCE = Table(
    "nightly_item_source",
    f"item_code string, {_RUN_DDL}, feed_seq bigint",
    ("item_code",),
)
PAGE_PRICE_SOURCE = _make_price_source_table(
    "page_price_source", f"struct<{_PAGE_POSITION_DDL}>"
)
PAGE_ITEM_SOURCE = Table(
    "page_item_source",
    f"item_code string, {_RUN_DDL}, feed_seq struct<{_PAGE_POSITION_DDL}>",
    ("item_code",),
)
PAGE_CUSTOMER_SOURCE = Table(
    "page_customer_source",
    f"customer_number string, {_PAGE_POSITION_DDL}",
    ("customer_number",),
)
PAGE_METHOD_SOURCE = Table(
    "page_method_source", f"customer_number string, {_RUN_DDL}", ("customer_number",)
)
LEGACY_CUSTOMER_SOURCE = Table(
    "legacy_customer_source",
    "customer_number string, response_id bigint, position int",
    ("customer_number",),
)
CUSTOMER_SOURCE = Table(
    "customer_source", "customer_number string, feed_seq bigint", ("customer_number",)
)
LEGACY_ITEM_SOURCE = Table(
    "legacy_item_source",
    "item_code string, response_id bigint, position int",
    ("item_code",),
)
LEGACY_PRICE_SOURCE = Table(
    "legacy_price_source",
    "item_code string, price_list string, last_response bigint",
    ("item_code", "price_list"),
)
_MERGED_LEVEL_DDL = f"""id_level string, group_type string, level_name string, currency string, discount double,
    first_at {_RECORD_POSITION_TYPE}, last_at {_RECORD_POSITION_TYPE}, record_count bigint"""
LEVEL_SOURCE = Table("level_source", _MERGED_LEVEL_DDL, key=("id_level", "group_type"))
RESPONSE_LEVEL_SOURCE = Table(
    "response_level_source", _MERGED_LEVEL_DDL, key=("id_level", "group_type")
)
SHIPPING_LEDGER = Table(
    "shipping_ledger",
    "feed_seq bigint, customer_number string, shipping_method string",
    ("feed_seq",),
)
LEVEL_RESPONSE_LEDGER = Table(
    "level_response_ledger", "response_id bigint", ("response_id",)
)
HEALTH_RESPONSE_LEDGER = Table(
    "health_response_ledger", "response_id bigint", ("response_id",)
)

_GENERATED_TABLES = (
    *RESPONSE_RECORDS.values(),
    *(table for page_tables in PAGE_TABLES.values() for table in page_tables),
)
TABLES_BY_NAME = {
    table.name: table
    for table in (*globals().values(), *_GENERATED_TABLES)
    if isinstance(table, Table)
}
