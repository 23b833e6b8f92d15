"""Units of measure (UOMs) and conversions between an item's base unit and its pack unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.naming import row_name
from feedwright.functions.text import first_non_blank, all_non_blank, to_number
from feedwright.operators.dedupe import keep_first_per_key
from feedwright.operators.keys import create_static_keys, find_new_keys
from feedwright.operators.lookup import lookup
from feedwright.operators.totals import aggregate_by_keys

# The UOM for a whole pack. It always exists and is the fallback for a missing base unit.
PACK_UNIT = "INQT"


def extract_feed_units(feed: DataFrame) -> DataFrame:
    """Return the uppercased base unit of every feed row, plus one row for the pack unit."""
    pack_unit_df = create_static_keys(feed.sparkSession, "uom_name", [PACK_UNIT])
    return feed.selectExpr("upper(base_unit) AS uom_name").unionByName(pack_unit_df)


def normalize_stored_units(units: DataFrame) -> DataFrame:
    """Uppercase the stored unit names for case-insensitive matching."""
    return units.selectExpr("upper(uom_name) AS uom_name")


def find_new_units(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Return the feed units that have no case-insensitive match among the stored units."""
    return find_new_keys(
        extract_feed_units(feed.select("base_unit").distinct()),
        normalize_stored_units(units),
        "uom_name",
    )


def with_stock_uom(source_rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``stock_uom``: the matching stored unit name, else the uppercased base unit, or the pack unit if blank."""
    normalized_units = units.selectExpr("upper(uom_name) AS folded_unit", "uom_name")
    unit_lookup = aggregate_by_keys(
        normalized_units, ["folded_unit"], stored_unit="min(uom_name)"
    )
    source_rows = source_rows.withColumn("folded_unit", F.upper("base_unit"))
    return (
        lookup(source_rows, unit_lookup, ["folded_unit"], spread_by="item_code")
        .withColumn(
            "stock_uom",
            first_non_blank("stored_unit", "folded_unit", default=PACK_UNIT),
        )
        .drop("stored_unit", "folded_unit")
    )


def build_conversion_rows(source_rows: DataFrame) -> DataFrame:
    """Build conversion rows for new items: one for the pack unit, and one for the base unit if it differs."""
    pack_fields = f"1 AS idx, '{PACK_UNIT}' AS uom, coalesce(nullif(pack_size, 0), 1D) AS conversion_factor"
    base_fields = "2 AS idx, stock_uom AS uom, 1D AS conversion_factor"
    conversions = (
        source_rows.withColumn("pack_size", to_number("mul_cant"))
        .selectExpr(
            "item_code",
            "NULL AS created_in",
            f"inline(array(struct({pack_fields}), struct({base_fields})))",
        )
        .filter(f"idx = 1 OR upper(uom) <> '{PACK_UNIT}'")
    )
    return _with_item_child_columns(conversions)


def select_pack_conversions(conversions: DataFrame) -> DataFrame:
    """Return each item's pack conversion, keeping the lowest ``idx`` if there are duplicates."""
    return keep_first_per_key(
        conversions.filter(F.col("uom") == PACK_UNIT), ["item_code"], ["idx"]
    )


def compute_pack_factor_changes(feed: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the pack conversions to upsert after applying all feed runs.

    An existing conversion takes the item's latest pack size. A missing one is inserted by the first run with a
    pack size above 1, using that run's last such size, and is treated as existing in later runs. A single
    aggregation computes both candidates, so runs need not be replayed sequentially. ``created_in`` records the
    inserting run so that a rerun does not mistake it for a later one.
    """
    pack_sizes = (
        feed.filter(all_non_blank("id_item"))
        .withColumns(
            {
                "pack_size": to_number("mul_cant"),
                "run": F.expr("struct(run_date, master_name)"),
            }
        )
        .filter("pack_size IS NOT NULL")
        .withColumnRenamed("id_item", "item_code")
    )
    candidates = aggregate_by_keys(
        pack_sizes,
        ["item_code"],
        latest="max_by(struct(run, pack_size), struct(run, feed_seq))",
        creating="min_by(struct(run, pack_size), struct(run, ~feed_seq)) FILTER (WHERE pack_size > 1)",
    )
    # Keep one conversion per item, preferring the pack conversion, along with the item's highest idx.
    existing = keep_first_per_key(
        conversions,
        ["item_code"],
        [f"NOT uom <=> '{PACK_UNIT}'", "idx"],
        length="max(idx)",
    )
    new_factor = """CASE WHEN coalesce(latest.run > created_in, has_pack) THEN latest.pack_size
                         WHEN has_pack THEN conversion_factor
                         ELSE creating.pack_size END"""
    changes = (
        candidates.join(existing, "item_code", "left")
        .withColumn("has_pack", F.expr(f"uom <=> '{PACK_UNIT}'"))
        .withColumn("created_in", F.expr("IF(has_pack, created_in, creating.run)"))
        .withColumns(
            {
                "change": F.expr("IF(has_pack, 'update', 'insert')"),
                "idx": F.expr("IF(has_pack, idx, coalesce(length, 0) + 1)"),
                "uom": F.lit(PACK_UNIT),
                "old_factor": F.expr("IF(has_pack, conversion_factor, NULL)"),
                "conversion_factor": F.expr(new_factor),
            }
        )
    )
    return _with_item_child_columns(
        changes.filter("NOT conversion_factor <=> old_factor")
    )


def _with_item_child_columns(conversions: DataFrame) -> DataFrame:
    return conversions.withColumns(
        {
            "row_name": row_name("item_code", "uom"),
            "parentfield": F.lit("uoms"),
            "parenttype": F.lit("Item"),
        }
    )
