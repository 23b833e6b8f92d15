"""Stock check transformations. A request lists items; its response has zero or more stock records per item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank, to_number
from feedwright.operators.lookup import lookup
from feedwright.operators.totals import aggregate_by_keys
from feedwright.sources.record_lists import STOCK
from feedwright.sources.responses import get_usable_responses

QUANTITY_COLUMNS = ("quantity", "quantity_dis")


def aggregate_stock_checks(responses: DataFrame) -> DataFrame:
    """Return one row per requested item per check, with the record count and total quantities from its response."""
    item_window = Window.partitionBy("response_id", "item_code")
    lines = _explode_stock_checks(responses).filter(
        F.expr("idx IS NOT NULL") | all_non_blank("item_code")
    )
    return lines.select(
        "response_id",
        "idx",
        "item_code",
        F.expr("count_if(idx IS NULL)").over(item_window).alias("stock_records"),
        *(F.sum(name).over(item_window).alias(name) for name in QUANTITY_COLUMNS),
    ).filter("idx IS NOT NULL")


def get_latest_stock(responses: DataFrame) -> DataFrame:
    """Return each item's quantities from the latest stock check that requested it."""
    totals = aggregate_by_keys(
        _explode_stock_checks(responses).filter(all_non_blank("item_code")),
        ["response_id", "item_code"],
        was_requested="bool_or(idx IS NOT NULL)",
        checked_at="first(requested_at)",
        **{name: f"sum({name})" for name in QUANTITY_COLUMNS},
    )
    latest_aggs = {
        name: f"max_by({name}, response_id)"
        for name in ("checked_at", *QUANTITY_COLUMNS)
    }
    return aggregate_by_keys(
        totals.filter("was_requested"),
        ["item_code"],
        response_id="max(response_id)",
        **latest_aggs,
    )


def with_stock(
    df: DataFrame, stock: DataFrame, key: str = "item_code", row_id: str | None = None
) -> DataFrame:
    """Enrich item rows with ``quantity``, ``quantity_dis`` and ``checked_at`` from ``get_latest_stock``.

    Existing non-null quantities take precedence, and items that were never checked default to 0. If the join key
    may be skewed, pass a ``row_id`` column to distribute an item's rows across partitions.
    """
    quantities = stock.selectExpr(
        f"item_code AS {key}",
        *(f"{name} AS _{name}" for name in QUANTITY_COLUMNS),
        "checked_at",
    )
    joined = (
        lookup(df, quantities, [key], spread_by=row_id)
        if row_id
        else df.join(quantities, key, "left")
    )
    existing_exprs = {
        name: name if name in df.columns else "NULL" for name in QUANTITY_COLUMNS
    }
    filled_cols = {
        name: F.expr(f"coalesce({existing_exprs[name]}, _{name}, 0D)")
        for name in QUANTITY_COLUMNS
    }
    return joined.withColumns(filled_cols).select(
        *dict.fromkeys([*df.columns, *QUANTITY_COLUMNS, "checked_at"])
    )


def _explode_stock_checks(responses: DataFrame) -> DataFrame:
    """Explode each check into request entries (non-null ``idx``) and response records (null ``idx``).

    Exploding both arrays together keeps a check in one partition, so they can be matched without a join or shuffle.
    """
    request_expr = """transform(request.Items, (entry, i) ->
        struct(i + 1 AS idx, entry.Id AS item_code, string(NULL) AS quantity, string(NULL) AS quantity_dis))"""
    response_expr = f"""transform({STOCK.key}, record -> struct(int(NULL) AS idx, record.IdItem AS item_code,
        record.Quantity AS quantity, record.QuantityDis AS quantity_dis))"""
    checks = get_usable_responses(
        responses, STOCK, request="Items array<struct<Id string>>"
    )
    lines = checks.selectExpr(
        "response_id",
        "requested_at",
        f"inline({request_expr} || coalesce({response_expr}, array()))",
    )
    return lines.withColumns(
        {name: F.coalesce(to_number(name), F.lit(0.0)) for name in QUANTITY_COLUMNS}
    )
