"""Nightly item feed jobs, and the steps they share with the legacy feed and the streaming jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.operators.dedupe import keep_first_per_key, select_rows_at_positions
from feedwright.operators.lookup import lookup
from feedwright.operators.merge import filter_superseding_rows
from feedwright.operators.sizing import compact_partitions
from feedwright.plans import attributes, item_runs, items, price_lists, prices, units
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sources.schemas import FEED_ORDER, RUN_KEY, RUN_ORDER


class LineageTables(NamedTuple):
    """The tables that track the source feed row of each item and each price."""

    items: Table
    prices: Table


@job
def item_sync(run: Run) -> None:
    """Sync units, item groups, price lists, items, unit conversions and prices from the item feed."""
    apply_item_feed(run, run.inputs.item_feed)


@job
def nightly_item_sync(run: Run) -> None:
    """Apply all unlogged feed runs of the active setups in order, and log the counters of each.

    A late-arriving run produces the same items and prices as if it had arrived in order. Its counters are computed
    against the state of the tables at the time it is processed.
    """
    setups = run.inputs.master_setups
    active_setups = setups.filter("is_active").select("master_name")
    feed = lookup(
        run.inputs.item_feed,
        active_setups,
        ["master_name"],
        spread_by="feed_seq",
        how="inner",
    )
    if run.has(tables.ITEM_RUN_LOG):
        logged_runs = run.read(tables.ITEM_RUN_LOG).select(*RUN_KEY)
        feed = lookup(feed, logged_runs, RUN_KEY, spread_by="feed_seq", how="left_anti")

    run_summary = run.share(prices.build_run_summary_by_item(feed))
    counters = item_runs.compute_run_counters(
        run_summary,
        setups,
        run.read(tables.ITEM),
        run.read(tables.PRICE_LIST),
        run.read(tables.ITEM_PRICE),
    )
    log_entries = counters.withColumn("sync_date", F.lit(run.run_at)).selectExpr(
        "*",
        "price_lists_created > 0 AS is_price_list_new",
        "true AS is_sync",
        "true AS is_complete",
    )
    run.insert(tables.ITEM_RUN_LOG, log_entries, runs="count(*)")
    apply_item_feed(
        run,
        feed,
        LineageTables(tables.NIGHTLY_ITEM_SOURCE, tables.PRICE_SOURCE),
        digest=run_summary,
    )


@job
def item_description_sync(run: Run) -> None:
    """Update the text fields of existing items from their latest feed row, and sync units and pack factors."""
    feed = run.inputs.item_feed
    upsert_pack_factors(run, feed)
    latest_positions = items.find_latest_positions(feed).join(
        run.read(tables.ITEM), "item_code", "left_semi"
    )
    update_texts(run, items.get_texts_at_positions(feed, latest_positions))
    add_units(run, feed)


@job
def item_price_group_sync(run: Run) -> None:
    """Update the price group of existing items from the item feed."""
    price_groups = items.resolve_price_groups(run.inputs.item_feed)
    updates = items.compute_item_updates(
        run.read(tables.ITEM), price_groups, ["price_group"]
    )
    run.upsert(tables.ITEM, updates, price_group_update="count(*)")


@job
def attribute_code_sync(run: Run) -> None:
    """Recompute the filter code of every item attribute, and rename the outdated attributes."""
    recoded = attributes.recode_attributes(
        run.read(tables.ITEM_ATTRIBUTE), run.read(tables.ITEM)
    )
    run.replace(tables.ITEM_ATTRIBUTE, recoded, attribute_rows="count(*)")


@job
def uom_sync(run: Run) -> None:
    """Insert the item feed's units and the pack unit, skipping any that already exist under any spelling."""
    add_units(run, run.inputs.item_feed)


@job
def item_group_sync(run: Run) -> None:
    """Create an item group for each warehouse in the item feed that does not have one in the storefront."""
    add_item_groups(run, run.inputs.item_feed)


@job
def price_list_sync(run: Run) -> None:
    """Create the price lists required by the setups: three currencies per price level, and one list per company."""
    add_price_lists(
        run, price_lists.build_required_price_lists(run.inputs.master_setups)
    )


@job
def item_insert(run: Run) -> None:
    """Insert the feed's new items as disabled, along with their unit conversions."""
    insert_items(run, run.inputs.item_feed, FEED_ORDER)


@job
def item_price_upsert(run: Run) -> None:
    """Upsert the feed's three prices into their respective price lists."""
    apply_prices(run, run.inputs.item_feed)


@job
def pack_factor_upsert(run: Run) -> None:
    """Update existing pack factors, and insert missing ones that are greater than 1."""
    upsert_pack_factors(run, run.inputs.item_feed)


def apply_item_feed(
    run: Run,
    feed: DataFrame,
    lineage: LineageTables | None = None,
    quarantine_table: Table = tables.ITEM_QUARANTINE,
    digest: DataFrame | None = None,
    labels: DataFrame | None = None,
) -> None:
    """Run the full item sync on the given feed rows, in three scans of which only one reads the text columns.

    New records are built from their first row in feed order. With ``lineage``, the rows are an incremental batch:
    the first row of the earliest run is used, and the result does not depend on the order in which batches arrive.
    Passing ``labels`` saves one scan. Its rows must cover the feed's values for each of the ``LABEL_FIELDS``.
    """
    run.seed(tables.ITEM, tables.ITEM_PRICE, tables.UOM_CONVERSION)
    labels = run.share(
        feed.select(*items.LABEL_FIELDS).distinct() if labels is None else labels
    )
    add_units(run, labels)
    add_item_groups(run, labels)
    add_price_lists(
        run,
        price_lists.build_currency_price_lists(
            price_lists.select_setups_in_feed(labels, run.inputs.master_setups)
        ),
    )

    digest = (
        run.share(prices.build_run_summary_by_item(feed)) if digest is None else digest
    )
    run.count(
        digest,
        count_items="sum(rows)",
        item_duplicate="sum(rows) - count(DISTINCT item_code)",
    )
    order_by = RUN_ORDER if lineage else FEED_ORDER
    changes = _resolve_price_changes(run, digest, order_by, lineage and lineage.prices)
    sync_rows = run.share(
        prices.select_rows_for_sync(
            feed,
            changes,
            find_first_item_positions(run, digest, order_by, lineage and lineage.items),
        )
    )
    run.quarantine(quarantine_table, sync_rows.filter("reason IS NOT NULL"))
    write_prices(run, prices.with_first_offer(changes, sync_rows))

    source_rows = units.with_stock_uom(
        items.select_item_rows(sync_rows.filter("is_debut"), *items.SOURCE_FIELDS),
        run.read(tables.UOM),
    )
    write_items = run.upsert if lineage else run.insert
    write_items(
        tables.ITEM,
        items.item_rows(source_rows),
        item_add="count(*)",
        item_price_add="count(*)",
    )
    write_conversions(run, source_rows)


def apply_prices(run: Run, feed: DataFrame, lineage_table: Table | None = None) -> None:
    """Run only the price sync and quarantine steps of ``apply_item_feed``."""
    run.seed(tables.ITEM_PRICE)
    changes = _resolve_price_changes(
        run, prices.build_run_summary_by_item(feed), FEED_ORDER, lineage_table
    )
    sync_rows = run.share(prices.select_rows_for_sync(feed, changes))
    run.quarantine(tables.ITEM_QUARANTINE, sync_rows.filter("reason IS NOT NULL"))
    write_prices(run, prices.with_first_offer(changes, sync_rows))


def add_units(run: Run, feed: DataFrame) -> None:
    """Insert the feed's units that do not exist yet."""
    run.insert(
        tables.UOM, units.find_new_units(feed, run.read(tables.UOM)), uom_add="count(*)"
    )


def add_item_groups(run: Run, feed: DataFrame, group_col: str = "warehouse") -> None:
    """Insert the item groups named in ``group_col`` that do not exist yet."""
    new_groups = items.build_new_item_groups(
        feed, run.read(tables.ITEM_GROUP), group_col
    )
    run.insert(tables.ITEM_GROUP, new_groups, item_group_add="count(*)")


def add_price_lists(run: Run, required_lists: DataFrame) -> None:
    """Insert the required price lists that do not exist yet."""
    new_lists = price_lists.build_new_price_lists(
        required_lists, run.read(tables.PRICE_LIST)
    )
    run.insert(tables.PRICE_LIST, new_lists, price_lists_created="count(*)")


def materialize_item_sources(
    run: Run,
    feed: DataFrame,
    first_positions: DataFrame,
    fields: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Materialize the feed rows at ``first_positions``, with units resolved, for reuse by all derived tables."""
    source_rows = select_rows_at_positions(
        items.select_item_rows(feed, *order_by, *fields), first_positions, order_by
    )
    return run.share(units.with_stock_uom(source_rows, run.read(tables.UOM)))


def insert_items(run: Run, feed: DataFrame, order_by: Sequence[str]) -> None:
    """Insert the feed's new items and their unit conversions."""
    first_positions = items.find_new_item_positions(
        feed, run.read(tables.ITEM), order_by
    )
    source_rows = materialize_item_sources(
        run, feed, first_positions, items.SOURCE_FIELDS, order_by
    )
    run.insert(
        tables.ITEM,
        items.item_rows(source_rows),
        item_add="count(*)",
        item_price_add="count(*)",
    )
    write_conversions(run, source_rows)


def write_conversions(run: Run, source_rows: DataFrame) -> None:
    """Upsert the unit conversions of new items, overwriting any pack factor the description sync wrote earlier."""
    run.upsert(tables.UOM_CONVERSION, units.build_conversion_rows(source_rows))


def delete_conversions(run: Run, items_to_rebuild: DataFrame) -> None:
    """Delete the unit conversions of items that are about to be rebuilt. Deleting a key twice is safe."""
    conversion_keys = run.census(tables.UOM_CONVERSION, *tables.UOM_CONVERSION.key)
    run.delete(
        tables.UOM_CONVERSION,
        conversion_keys.join(items_to_rebuild, "item_code", "left_semi"),
    )


def compute_price_changes(run: Run, winning_offers: DataFrame) -> DataFrame:
    """Compare the winning offers with the price table and return the changes."""
    return prices.price_changes(
        winning_offers,
        run.read(tables.ITEM_PRICE),
        run.census(tables.ITEM_PRICE, *prices.PRICE_KEY_COLUMNS),
    )


def materialize_price_changes(run: Run, winning_offers: DataFrame) -> DataFrame:
    """Materialize the price changes. A large price table is shuffled once, to co-partition it with the offers."""
    stored_prices = run.read_by(tables.ITEM_PRICE, "item_code", winning_offers)
    if stored_prices is None:
        return run.share(compute_price_changes(run, winning_offers))
    return run.share(
        compact_partitions(
            prices.price_changes(winning_offers, stored_prices, by_item=True)
        ),
        keep_partitions=True,
    )


def write_prices(run: Run, changes: DataFrame) -> None:
    """Upsert the output of ``compute_price_changes``, which must include ``first_name`` and ``first_date``."""
    run.upsert(
        tables.ITEM_PRICE,
        prices.with_price_names(changes),
        price_rows_added="count_if(change = 'insert')",
        item_price_update="count_if(change = 'update')",
    )


def upsert_pack_factors(run: Run, feed: DataFrame) -> None:
    """Upsert the feed's pack sizes into the unit conversion table."""
    run.upsert(
        tables.UOM_CONVERSION,
        units.compute_pack_factor_changes(feed, run.read(tables.UOM_CONVERSION)),
        pack_factor_add="count_if(change = 'insert')",
        pack_factor_update="count_if(change = 'update')",
    )


def update_texts(run: Run, texts: DataFrame) -> None:
    """Update the existing items whose text fields differ from ``texts``."""
    updates = items.compute_item_updates(
        run.read(tables.ITEM), texts, items.TEXT_FIELDS
    )
    run.upsert(tables.ITEM, updates, description_update="count(*)")


def quarantine_item_rows(run: Run, feed: DataFrame) -> None:
    """Quarantine feed rows with a missing ID or a non-numeric price."""
    rejected = feed.withColumn("reason", prices.reject_reason()).filter(
        "reason IS NOT NULL"
    )
    run.quarantine(tables.ITEM_QUARANTINE, rejected)


def find_first_item_positions(
    run: Run,
    item_positions: DataFrame,
    order_by: Sequence[str],
    lineage_table: Table | None,
) -> DataFrame:
    """Return the first position of each item that is new or was previously built from a later row.

    With ``lineage_table``, also record those positions and delete the unit conversions of the items to rebuild.
    """
    first_positions = keep_first_per_key(
        item_positions.filter("item_code <> ''").select("item_code", *order_by),
        ["item_code"],
        order_by,
    )
    if lineage_table is None:
        return first_positions.join(
            run.read(tables.ITEM).select("item_code"), "item_code", "left_anti"
        )
    earliest_positions = filter_superseding_rows(
        first_positions,
        run.read_by_key(lineage_table),
        ["item_code"],
        order_by,
        lowest_wins=True,
    )
    stored_codes = run.read_by_key(tables.ITEM).selectExpr("item_code AS stored_code")
    positions_to_write = run.share(
        earliest_positions.join(
            stored_codes,
            F.expr("item_code = stored_code AND NOT displaces"),
            "left_anti",
        )
    )
    # Rebuilt items are written like new ones, so subtract them to avoid double counting.
    run.upsert(
        lineage_table,
        positions_to_write,
        item_add="-count_if(displaces)",
        item_price_add="-count_if(displaces)",
    )
    if run.has(lineage_table):
        delete_conversions(run, positions_to_write.filter("displaces"))
    return positions_to_write


def _resolve_price_changes(
    run: Run, digest: DataFrame, order_by: Sequence[str], lineage_table: Table | None
) -> DataFrame:
    winning_offers = prices.select_winning_offers(
        digest, run.inputs.master_setups, order_by
    )
    if lineage_table is None:
        return materialize_price_changes(run, winning_offers)
    merged_offers = run.share(
        prices.merge_offers(winning_offers, run.read(lineage_table), order_by)
    )
    changes = materialize_price_changes(run, merged_offers)
    run.upsert(lineage_table, prices.build_offer_state(merged_offers, changes))
    return changes
