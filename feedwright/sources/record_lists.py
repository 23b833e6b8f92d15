"""ERP wire format: the record lists in each response and their field-to-column mappings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RecordList:
    """The JSON array under ``key`` in the responses of an ``endpoint``. All fields are read as strings."""

    name: str
    endpoint: str
    key: str
    fields: dict[str, str]

    @property
    def json_schema(self) -> str:
        """DDL for the list as a field of the response envelope."""
        return f"{self.key} array<struct<{', '.join(f'`{field}` string' for field in self.fields)}>>"

    @property
    def schema(self) -> str:
        """DDL schema of a flattened record."""
        return ", ".join(f"{column} string" for column in self.fields.values())

    def unwrap(self, envelopes_df: DataFrame) -> DataFrame:
        """Explode the list column into one row per record, with a 1-based ``position``."""
        other_columns = [
            column for column in envelopes_df.columns if column != self.key
        ]
        field_exprs = (
            f"_record.`{field}` AS {column}" for field, column in self.fields.items()
        )
        exploded_df = envelopes_df.selectExpr(
            *other_columns, f"posexplode({self.key}) AS (_offset, _record)"
        )
        return exploded_df.selectExpr(
            *other_columns, "_offset + 1 AS position", *field_exprs
        )


_CATEGORY_FIELDS = {
    "Categoria": "categoria",
    "DescCat": "desc_cat",
    "SubCategoria": "sub_categoria",
    "DescSubCat": "desc_sub_cat",
}
WEEK_DAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

ITEMS = RecordList(
    "item",
    endpoint="items",
    key="ItemsInfo",
    fields={
        "IdItem": "id_item",
        "Description": "description",
        "BaseUnit": "base_unit",
        "MulCant": "mul_cant",
        "Warehouse": "warehouse",
        "Sku": "sku",
        "Class": "item_class",
        "PriceGroup": "price_group",
        "FullDescription": "full_description",
        "ShortDescription": "short_description",
        **_CATEGORY_FIELDS,
        "Price": "price",
        "PriceUSD": "price_usd",
        "PriceEU": "price_eu",
    },
)
LEGACY_ITEMS = RecordList(
    "legacy_item",
    endpoint="legacy_items",
    key="Articulos",
    fields={
        "IdArticulo": "id_item",
        "Desc_Articulo": "description",
        "UndBase": "base_unit",
        "Bodega": "warehouse",
        "Clase": "item_class",
        "Precio": "price",
        "MulCant": "mul_cant",
        **_CATEGORY_FIELDS,
    },
)
CUSTOMERS = RecordList(
    "customer",
    endpoint="customers",
    key="CustomersInfo",
    fields={
        "CustomerNumber": "customer_number",
        "CustomerName": "customer_name",
        "CustomerClass": "customer_class",
        "Hold": "on_hold",
        "Inactive": "inactive",
        "Email": "email",
        "Address1": "address1",
        "Address2": "address2",
        "Fax": "fax",
        "Phone1": "phone1",
        "Zip": "zip_code",
        "City": "city",
        "Country": "country",
        "State": "state_name",
        "ContactPerson": "contact_person",
    },
)
LEGACY_CUSTOMERS = RecordList(
    "legacy_customer",
    endpoint="legacy_customers",
    key="Customers",
    fields=CUSTOMERS.fields,
)
SHIPPING_METHODS = RecordList(
    "shipping",
    endpoint="shipping",
    key="Customers",
    fields={"CustomerNumber": "customer_number", "ShippingMethods": "shipping_method"},
)
STOCK = RecordList(
    "stock",
    endpoint="stock",
    key="Items",
    fields={
        "IdItem": "item_code",
        "Quantity": "quantity",
        "QuantityDis": "quantity_dis",
        "ItemType": "item_type",
    },
)
LEVELS = RecordList(
    "level",
    endpoint="levels",
    key="Levels",
    fields={
        "IdLevel": "id_level",
        "Level": "level_name",
        "Group": "group_type",
        "Currency": "currency",
        "DiscountPercentage": "discount_percentage",
    },
)
CONVEYORS = RecordList(
    "conveyor",
    endpoint="conveyors",
    key="Conveyors",
    fields={
        "ShipmentMethod": "shipment_method",
        "Conveyor": "conveyor",
        **{day: day.lower() for day in WEEK_DAYS},
    },
)
STORES = RecordList(
    "store",
    endpoint="config",
    key="Warehouses",
    fields={"IdWarehouse": "store_id", "WarehouseName": "store_name"},
)
PRICE_LEVELS = RecordList(
    "price_level",
    endpoint="config",
    key="PriceLevels",
    fields={"IdPriceLevel": "price_level"},
)
ORDER_TYPES = RecordList(
    "order_type",
    endpoint="config",
    key="Orders",
    fields={"IdOrder": "order_type_id", "OrderType": "order_type"},
)
CUSTOMER_CLASSES = RecordList(
    "customer_class",
    endpoint="config",
    key="CustomerClass",
    fields={"IdClass": "class_id", "ClassDescription": "class_description"},
)

CONFIG_LISTS = (STORES, PRICE_LEVELS, ORDER_TYPES, CUSTOMER_CLASSES)
# Lists too large for a single response are paginated and populate these input tables.
PAGED_FEEDS = {
    "item_feed": ITEMS,
    "customer_feed": CUSTOMERS,
    "shipping_feed": SHIPPING_METHODS,
}
# All other lists arrive as raw responses.
RESPONSE_LISTS = (
    STOCK,
    LEVELS,
    CONVEYORS,
    LEGACY_ITEMS,
    LEGACY_CUSTOMERS,
    *CONFIG_LISTS,
)
# The subset of RESPONSE_LISTS that updates master data.
MASTER_DATA_LISTS = (LEVELS, CONVEYORS, STORES, LEGACY_ITEMS, LEGACY_CUSTOMERS)
