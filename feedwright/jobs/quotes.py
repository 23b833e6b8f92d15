"""Quote orders directly from a published version of a target, without an export or another sync."""

from pyspark.sql import DataFrame

from feedwright.plans import orders, stock
from feedwright.sinks import tables
from feedwright.sinks.target import Snapshot
from feedwright.sources.inputs import Inputs

QUOTE_COLUMNS = (
    "item_known",
    "customer_known",
    "price_list",
    "list_rate",
    "discount_percentage",
    "net_amount",
    *stock.QUANTITY_COLUMNS,
)


def quote_orders(
    snapshot: Snapshot, inputs: Inputs, order_lines: DataFrame
) -> DataFrame:
    """Add the ``QUOTE_COLUMNS`` to order lines that have ``line_id``, ``customer_number``, ``item_code`` and ``qty``.

    ``inputs`` provides the storefront settings, and the fallback rows for any table that has not been published yet.
    """
    priced_lines = orders.with_net_price(
        order_lines,
        snapshot.read(tables.CUSTOMER, inputs),
        inputs.documents("Setting"),
        snapshot.read(tables.ITEM_PRICE, inputs),
        snapshot.read(tables.ITEM, inputs),
        snapshot.read(tables.DISCOUNT_LEVEL, inputs),
    )
    return stock.with_stock(
        priced_lines, snapshot.read(tables.STOCK_LEVEL), row_id="line_id"
    ).drop("checked_at")
