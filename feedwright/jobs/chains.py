"""Composite jobs. Each stage sees the writes of earlier stages, and a restart skips completed stages."""

from feedwright.jobs.customers import customer_sync, legacy_customer_sync
from feedwright.jobs.discounts import class_sync, level_sync
from feedwright.jobs.items import (
    attribute_code_sync,
    item_description_sync,
    item_price_group_sync,
    item_sync,
)
from feedwright.jobs.job import chain
from feedwright.jobs.legacy_items import legacy_item_sync
from feedwright.jobs.outputs import stock_level_sync
from feedwright.jobs.shipping import conveyor_sync, customer_shipping_sync, store_sync

customer_onboarding = chain(
    "customer_onboarding",
    "Sync customers, carriers and shipping methods, so that new customers and new methods are accepted.",
    customer_sync,
    conveyor_sync,
    customer_shipping_sync,
)

catalog_class_refresh = chain(
    "catalog_class_refresh",
    "Sync items, discount levels and classes, so that new items and level groups reach the class table.",
    item_sync,
    level_sync,
    class_sync,
)

order_data_refresh = chain(
    "order_data_refresh",
    "Sync items, customers, discount levels and stock: all that quoting an order needs.",
    item_sync,
    customer_sync,
    level_sync,
    stock_level_sync,
)

full_master_sync = chain(
    "full_master_sync",
    "Run every sync in the order of their dependencies, and publish all master data together.",
    store_sync,
    item_sync,
    legacy_item_sync,
    item_description_sync,
    item_price_group_sync,
    attribute_code_sync,
    customer_sync,
    legacy_customer_sync,
    level_sync,
    class_sync,
    conveyor_sync,
    customer_shipping_sync,
    stock_level_sync,
)
