"""Build ERP request bodies. Sending them is left to the client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import extract_label_id
from feedwright.functions.text import all_non_blank
from feedwright.operators.ordering import (
    skewed_group_range_id,
    collect_ordered_batches,
    with_group_positions,
    collect_ordered_lists,
)
from feedwright.operators.totals import union_all
from feedwright.plans.levels import select_synced_groups


def build_sync_requests(setups: DataFrame, customer_groups: DataFrame) -> DataFrame:
    """Build each active setup's requests for items, the two legacy feeds and each synced group's levels."""
    active_setups = _select_active_setups(setups).withColumn(
        "customer_group", F.lit("")
    )
    # Setups are a small, manually maintained configuration table, so their names fit in a single array.
    active_names = active_setups.agg(F.collect_list("master_name")).scalar()
    synced_groups = select_synced_groups(customer_groups).withColumn(
        "names", active_names
    )

    warehouses_sql = _id_objects_sql("warehouse_ids")
    all_store_ids_sql = "array(main_store) || coalesce(store_secondary, array())"
    item_body = {"PriceLevel": "price_level", "Warehouses": warehouses_sql}
    legacy_item_body = {
        "Lista_Precio": "price_level",
        "Bodegas": warehouses_sql,
        "compania": "company",
    }
    return union_all(
        [
            _build_requests(
                active_setups, "items", item_body, store_ids="array(main_store)"
            ),
            _build_requests(
                active_setups,
                "legacy_items",
                legacy_item_body,
                store_ids=all_store_ids_sql,
            ),
            _build_requests(active_setups, "legacy_customers", {"compania": "company"}),
            _build_requests(
                synced_groups.withColumn("master_name", F.explode("names")),
                "levels",
                {"IdLevel": "customer_group"},
            ),
        ]
    )


def build_stock_requests(order_lines: DataFrame, setups: DataFrame) -> DataFrame:
    """Build one stock request per order. For orders too large for one request, see ``stock_request_batches``."""
    orders = collect_ordered_lists(
        _select_order_items(order_lines), "order_id", "line_id", "item_code"
    )
    return _to_stock_requests(orders.withColumnRenamed("list", "item_ids"), setups)


def stock_request_batches(
    order_lines: DataFrame, setups: DataFrame, batch_size: int
) -> DataFrame:
    """Build stock requests for each order in batches of at most ``batch_size`` items."""
    range_id = skewed_group_range_id(order_lines, ["order_id"], "line_id")
    numbered_lines = with_group_positions(
        _select_order_items(order_lines), ["order_id"], "line_id", range_id
    )
    batches = collect_ordered_batches(
        numbered_lines, ["order_id"], "item_code", batch_size
    )
    return _to_stock_requests(batches.withColumnRenamed("batch", "item_ids"), setups)


def _build_requests(
    df: DataFrame, request_kind: str, body: dict[str, str], store_ids: str = "array()"
) -> DataFrame:
    return (
        df.withColumn(
            "warehouse_ids",
            F.expr(f"filter(CAST({store_ids} AS array<string>), id -> id <> '')"),
        )
        .withColumns(
            {"request_kind": F.lit(request_kind), "request_body": _json_object(body)}
        )
        .select(
            "master_name",
            "request_kind",
            "customer_group",
            "warehouse_ids",
            "request_body",
        )
    )


def _select_order_items(order_lines: DataFrame) -> DataFrame:
    return order_lines.filter(all_non_blank("item_code")).select(
        "order_id", "line_id", "item_code"
    )


def _to_stock_requests(item_lists: DataFrame, setups: DataFrame) -> DataFrame:
    stores_in_setup_order = F.expr(
        "sort_array(collect_list(struct(master_name, main_store))).main_store"
    )
    main_stores = (
        _select_active_setups(setups)
        .filter(all_non_blank("main_store"))
        .agg(stores_in_setup_order)
        .scalar()
    )
    body = _json_object(
        {
            "Items": _id_objects_sql("item_ids"),
            "Warehouses": _id_objects_sql("warehouse_ids"),
        }
    )
    return item_lists.withColumn("warehouse_ids", main_stores).withColumn(
        "request_body", body
    )


def _select_active_setups(setups: DataFrame) -> DataFrame:
    return setups.filter("is_active").withColumn(
        "main_store", extract_label_id("store_main")
    )


def _id_objects_sql(ids_column: str) -> str:
    return f"transform({ids_column}, id -> named_struct('Id', id))"


def _json_object(field_exprs: dict[str, str]) -> Column:
    struct_args = ", ".join(f"'{name}', {value}" for name, value in field_exprs.items())
    return F.expr(
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false'))"
    )
