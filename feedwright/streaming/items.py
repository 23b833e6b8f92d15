"""Streaming jobs for the item feed."""

from pyspark.sql import DataFrame

from feedwright.jobs import items as steps
from feedwright.jobs.run import Run
from feedwright.operators.dedupe import keep_first_per_key, select_rows_at_positions
from feedwright.operators.merge import filter_superseding_rows
from feedwright.plans import items, price_lists, units
from feedwright.sinks import tables
from feedwright.sources.schemas import FEED_ORDER
from feedwright.streaming.stream import stream


@stream("item_feed")
def item_insert_stream(run: Run, batch: DataFrame) -> None:
    """Insert new items as feed pages arrive, and rebuild an item when an earlier row for it arrives late."""
    run.focus_on(
        items.select_item_rows(batch),
        tables.ITEM_SOURCE,
        tables.ITEM,
        tables.UOM_CONVERSION,
    )
    item_rows_df = items.select_item_rows(batch, *FEED_ORDER)
    applied_df = run.read(tables.ITEM_SOURCE).toDF(
        "item_code", "applied_seq", "applied_rows"
    )
    existing_df = run.read(tables.ITEM).selectExpr("item_code", "true AS is_stored")
    managed_items_df = run.share(
        keep_first_per_key(
            item_rows_df, ["item_code"], FEED_ORDER, feed_rows="count(*)"
        )
        .join(applied_df, "item_code", "left")
        .join(existing_df, "item_code", "left")
        .filter("applied_seq IS NOT NULL OR is_stored IS NULL")
    )
    positions_df = managed_items_df.selectExpr(
        "item_code",
        "least(feed_seq, applied_seq) AS feed_seq",
        "feed_rows + coalesce(applied_rows, 0) AS feed_rows",
    )
    run.upsert(tables.ITEM_SOURCE, positions_df)

    earliest_df = managed_items_df.filter(
        "applied_seq IS NULL OR feed_seq < applied_seq"
    )
    full_rows_df = select_rows_at_positions(
        items.select_item_rows(batch, *FEED_ORDER, *items.SOURCE_FIELDS),
        earliest_df,
        FEED_ORDER,
    )
    source_df = run.share(units.with_stock_uom(full_rows_df, run.read(tables.UOM)))
    run.upsert(tables.ITEM, items.item_rows(source_df))
    if run.has(tables.ITEM_SOURCE):
        steps.delete_conversions(run, earliest_df.filter("applied_seq IS NOT NULL"))
    steps.write_conversions(run, source_df)
    steps.add_units(run, source_df)
    steps.add_item_groups(run, source_df)
    steps.quarantine_item_rows(run, batch)


@stream("item_feed")
def item_price_stream(run: Run, batch: DataFrame) -> None:
    """Update the price table as feed pages arrive. The final state does not depend on arrival order."""
    run.focus_on(items.select_item_rows(batch), tables.PRICE_SOURCE, tables.ITEM_PRICE)
    steps.add_price_lists(
        run,
        price_lists.build_currency_price_lists(
            price_lists.select_setups_in_feed(batch, run.inputs.master_setups)
        ),
    )
    steps.apply_prices(run, batch, tables.PRICE_SOURCE)


@stream("item_feed", "id_item", *FEED_ORDER, *items.TEXT_FIELDS)
def item_description_stream(run: Run, batch: DataFrame) -> None:
    """Update the text fields of existing items as feed pages arrive, using the latest row in source order."""
    run.focus_on(items.select_item_rows(batch), tables.TEXT_SOURCE, tables.ITEM)
    latest_df = run.share(
        filter_superseding_rows(
            items.find_latest_positions(batch),
            run.read(tables.TEXT_SOURCE),
            ["item_code"],
            FEED_ORDER,
        )
    )
    run.upsert(tables.TEXT_SOURCE, latest_df)
    steps.update_texts(run, items.get_texts_at_positions(batch, latest_df))
