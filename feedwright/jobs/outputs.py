"""Jobs that build derived tables for downstream systems. Each run fully overwrites its table."""

from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.plans import catalog, prices, requests, snapshots, stock
from feedwright.sinks import tables


@job
def storefront_catalog(run: Run) -> None:
    """Publish every enabled item in each of its price lists, with its rate, pack factor and latest stock."""
    catalog_rows = catalog.build_catalog(
        run.read(tables.ITEM),
        run.read(tables.UOM_CONVERSION),
        run.read(tables.ITEM_PRICE),
        stock.get_latest_stock(run.inputs.erp_responses),
    )
    # Rebalance to write a few evenly sized files per price list while still splitting large lists.
    run.replace(
        tables.CATALOG,
        catalog_rows.hint("rebalance", "list_folder"),
        catalog_rows="count(*)",
    )


@job
def stock_level_sync(run: Run) -> None:
    """Rebuild the stock table from each item's latest stock check."""
    run.replace(
        tables.STOCK_LEVEL,
        stock.get_latest_stock(run.inputs.erp_responses),
        items_checked="count(*)",
    )


@job
def item_snapshot_diff(run: Run) -> None:
    """Diff the nightly full snapshots into a change feed of added, removed and changed items."""
    run.replace(
        tables.ITEM_CHANGE,
        snapshots.diff_snapshots(run.inputs.item_feed),
        item_changes="count(*)",
    )


@job
def item_price_history(run: Run) -> None:
    """Build the SCD Type 2 price history, with one effective-dated version per item, price list and rate change."""
    history = prices.price_history(
        prices.select_run_offers(run.inputs.item_feed, run.inputs.master_setups)
    )
    run.replace(tables.PRICE_HISTORY, history, price_versions="count(*)")


@job
def sync_request_manifest(run: Run) -> None:
    """Write the requests that a client must send to fetch the feeds of all active setups."""
    manifest = requests.build_sync_requests(
        run.inputs.master_setups, run.read(tables.CUSTOMER_GROUP)
    )
    run.replace(tables.SYNC_REQUEST, manifest, requests="count(*)")


@job
def stock_request_manifest(run: Run) -> None:
    """Write one stock check request per order, covering its items in the main stores of all active setups."""
    manifest = requests.build_stock_requests(
        run.inputs.order_lines, run.inputs.master_setups
    )
    run.replace(tables.STOCK_REQUEST, manifest, requests="count(*)")
