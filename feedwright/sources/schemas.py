"""Schemas of the input tables."""

# Feeds: data received from the ERP.

ITEM_FEED = """
    feed_seq bigint, master_name string, run_date date, landed_at timestamp,
    id_item string, description string, base_unit string, mul_cant string, warehouse string, sku string,
    item_class string, price_group string, full_description string, short_description string,
    categoria string, desc_cat string, sub_categoria string, desc_sub_cat string,
    price string, price_usd string, price_eu string
"""
CUSTOMER_FEED = """
    feed_seq bigint, master_name string, run_date date, landed_at timestamp,
    customer_number string, customer_name string, customer_class string, on_hold string, inactive string,
    email string, address1 string, address2 string, fax string, phone1 string, zip_code string, city string,
    country string, state_name string, contact_person string
"""
SHIPPING_FEED = "feed_seq bigint, landed_at timestamp, customer_number string, shipping_method string"
ERP_RESPONSES = """
    response_id bigint, endpoint string, master_name string, requested_at timestamp, landed_at timestamp,
    status_code int, request_body string, response_body string
"""
FEED_PAGES = """
    page_id bigint, feed string, master_name string, run_date date, page_no bigint, landed_at timestamp, body string
"""

# Stored tables: data persisted by the storefront.

ITEM_MASTER = """
    item_code string, item_name string, is_stock_item boolean, disabled boolean, item_group string,
    stock_uom string, sku string, item_class string, price_group string, full_description string,
    short_description string, hub_sync_id string,
    uoms array<struct<uom string, conversion_factor double>>,
    item_attributes array<struct<
        parentfield string, attr_name string, attr_code string, attr_value string, code_id string>>,
    item_defaults array<struct<company string, default_warehouse string, default_price_list string>>,
    modified timestamp
"""
ITEM_PRICES = """
    price_name string, item_code string, item_name string, item_description string, price_list string,
    price_list_rate double, valid_from date
"""
CUSTOMER_MASTER = """
    customer_number string, customer_name string, disabled boolean, customer_group string, territory string,
    type_id string, default_price_list string, shipping_methods array<string>, modified timestamp
"""
ORDER_LINES = """
    line_id bigint, order_id bigint, line_number int, customer_number string, shipping_type string,
    ordered_at timestamp, item_code string, qty double, confirm_status string, quantity double,
    quantity_dis double
"""
SYNC_LOGS = """
    log_id bigint, job_kind string, count_items int, item_duplicate int, item_add int, item_price_add int,
    item_price_update int, is_price_list_new boolean, is_sync boolean, is_complete boolean,
    sync_date timestamp, sync_finish timestamp
"""
MASTER_SETUPS = """
    master_name string, company string, company_abbr string, company_country string, company_currency string,
    attributes_optional boolean, store_main string, store_secondary array<string>, price_level string,
    customer_class string, order_type string, is_active boolean
"""
DISCOUNT_LEVELS = """
    level_key string, id_level string, level_name string, currency string, discount_percentage double,
    group_type string
"""
LOOKUP_DOCS = """
    doctype string, doc_name string, title string, description string, parent_name string, currency string,
    company string, color string, conveyor string, is_group boolean, is_sync boolean, is_deleted boolean,
    weekly_schedule array<struct<week_day string, enabled boolean, delivery_time string, cut_off int>>
"""

# A run is one nightly snapshot of a feed for one setup. Runs are applied in the order of this key.
RUN_KEY = ("run_date", "master_name")
# Sort key for feed rows in source order.
FEED_ORDER = ("feed_seq",)
# Sort key for feed rows when runs are applied sequentially.
RUN_ORDER = (*RUN_KEY, *FEED_ORDER)
# Sort key for records parsed from landed pages.
PAGE_ORDER = (*RUN_KEY, "page_no", "page_id", "position")
