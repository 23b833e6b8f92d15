"""Jobs for the legacy, company-scoped item feed."""

from pyspark.sql import DataFrame

from feedwright.jobs import items as steps
from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.operators.merge import filter_superseding_rows
from feedwright.plans import attributes, items, legacy_items, price_lists
from feedwright.sinks import tables
from feedwright.sinks.table import Table
from feedwright.sources.responses import RECORD_ORDER


@job
def legacy_item_sync(run: Run) -> None:
    """Insert the legacy feed's items and their related records, upsert company prices, and write sync notes."""
    apply_legacy_items(run, run.inputs.erp_responses)


def apply_legacy_items(
    run: Run, responses: DataFrame, lineage: steps.LineageTables | None = None
) -> None:
    """Run the full legacy item sync on the given responses.

    With ``lineage``, responses may arrive out of order. A late response never overwrites a newer price, but it
    rebuilds the items for which it is the earliest source, including their conversions and attributes.
    """
    all_records = run.share(
        legacy_items.extract_legacy_records(responses, run.inputs.master_setups)
    )
    valid_records = all_records.filter("has_complete_setup")
    _upsert_prices(run, valid_records, lineage and lineage.prices)

    item_positions = items.select_item_rows(valid_records, *RECORD_ORDER)
    first_positions = steps.find_first_item_positions(
        run, item_positions, RECORD_ORDER, lineage and lineage.items
    )
    source_rows = steps.materialize_item_sources(
        run, valid_records, first_positions, legacy_items.SOURCE_FIELDS, RECORD_ORDER
    )
    write_items = run.upsert if lineage else run.insert
    write_items(
        tables.ITEM,
        legacy_items.item_rows(source_rows),
        item_add="count(*)",
        item_price_add="count(*)",
    )
    if lineage and run.has(lineage.items):
        stale_attributes = run.read(tables.ITEM_ATTRIBUTE).join(
            first_positions.filter("displaces"), "item_code", "left_semi"
        )
        run.delete(tables.ITEM_ATTRIBUTE, stale_attributes)

    response_items, defaults = _build_listings_and_defaults(
        run,
        valid_records,
        first_positions.filter("NOT displaces") if lineage else source_rows,
    )
    _insert_defaults(run, defaults)
    _write_sync_notes(run, valid_records, response_items, defaults)

    steps.write_conversions(run, source_rows)
    _write_attributes(run, source_rows)
    steps.add_units(run, valid_records)
    _add_groups_and_warehouses(run, valid_records)
    steps.add_price_lists(
        run,
        price_lists.build_company_price_lists(
            price_lists.select_setups_in_feed(valid_records, run.inputs.master_setups)
        ),
    )

    rejected = all_records.withColumn("reason", legacy_items.reject_reason()).filter(
        "reason IS NOT NULL"
    )
    run.quarantine(tables.LEGACY_ITEM_QUARANTINE, rejected)


@job
def legacy_item_price_upsert(run: Run) -> None:
    """Upsert company prices from the legacy item feed, replacing zero prices with 1."""
    _upsert_prices(run, _get_valid_records(run))


@job
def legacy_warehouse_group_sync(run: Run) -> None:
    """Create the item groups and company warehouses referenced by the legacy item feed."""
    fields = ("group_name", "warehouse", "is_classed", "company", "company_abbr")
    _add_groups_and_warehouses(
        run, run.share(_get_valid_records(run).select(*RECORD_ORDER, *fields))
    )


@job
def legacy_item_default_insert(run: Run) -> None:
    """Insert the missing per-company defaults (warehouse and price list) for the legacy feed's items."""
    records = run.share(_get_valid_records(run))
    _, defaults = _build_listings_and_defaults(
        run, records, _find_new_item_positions(run, records)
    )
    _insert_defaults(run, defaults)


@job
def legacy_item_run_notes(run: Run) -> None:
    """Write sync notes on what each legacy item response would change, without modifying master data."""
    records = run.share(_get_valid_records(run))
    _write_sync_notes(
        run,
        records,
        *_build_listings_and_defaults(
            run, records, _find_new_item_positions(run, records)
        )
    )


@job
def legacy_item_attribute_rows(run: Run) -> None:
    """Write the attribute rows for the items that the next legacy sync will insert."""
    fields = ("attributes_optional", *attributes.ATTRIBUTE_FIELDS)
    records = run.share(
        _get_valid_records(run).select(*RECORD_ORDER, "id_item", *fields)
    )
    _write_attributes(
        run,
        items.select_new_item_sources(
            records, run.read(tables.ITEM), fields, RECORD_ORDER
        ),
    )


def _get_valid_records(run: Run) -> DataFrame:
    return legacy_items.extract_legacy_records(
        run.inputs.erp_responses, run.inputs.master_setups
    ).filter("has_complete_setup")


def _write_attributes(run: Run, source_rows: DataFrame) -> None:
    attribute_rows = attributes.attribute_rows(
        source_rows.filter("attributes_optional IS NOT TRUE")
    )
    run.upsert(tables.ITEM_ATTRIBUTE, attribute_rows)


def _find_new_item_positions(run: Run, records: DataFrame) -> DataFrame:
    return items.find_new_item_positions(records, run.read(tables.ITEM), RECORD_ORDER)


def _build_listings_and_defaults(
    run: Run, records: DataFrame, new_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    response_items = run.share(
        legacy_items.aggregate_response_items(records, new_items)
    )
    return response_items, legacy_items.build_new_item_defaults(
        response_items, run.read(tables.ITEM_DEFAULT)
    )


def _insert_defaults(run: Run, defaults: DataFrame) -> None:
    run.insert(tables.ITEM_DEFAULT, defaults, item_default_add="count(*)")


def _upsert_prices(
    run: Run, records: DataFrame, lineage_table: Table | None = None
) -> None:
    winning_offers = legacy_items.select_winning_offers(records, run.run_at.date())
    if lineage_table is not None:
        winning_offers = run.share(
            filter_superseding_rows(
                winning_offers,
                run.read(lineage_table),
                lineage_table.key,
                ["last_response"],
            )
        )
        run.upsert(lineage_table, winning_offers)
    steps.write_prices(run, steps.compute_price_changes(run, winning_offers))


def _add_groups_and_warehouses(run: Run, records: DataFrame) -> None:
    steps.add_item_groups(run, records, "group_name")
    new_warehouses = legacy_items.build_new_warehouses(
        records, run.read(tables.WAREHOUSE)
    )
    run.insert(tables.WAREHOUSE, new_warehouses, warehouse_add="count(*)")


def _write_sync_notes(
    run: Run, records: DataFrame, response_items: DataFrame, defaults: DataFrame
) -> None:
    counters = legacy_items.compute_response_counters(
        response_items, defaults, run.read(tables.ITEM_PRICE)
    )
    notes = legacy_items.build_run_notes(
        records, counters, run.read(tables.PRICE_LIST), run.run_at
    )
    run.insert_missing(tables.SYNC_NOTE, notes, responses_noted="count(*)")
