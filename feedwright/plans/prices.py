"""Extract price offers from the item feed, select the winning offer per key, and compute price table upserts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.naming import row_name
from feedwright.functions.text import (
    is_blank,
    all_non_blank,
    is_garbled_number,
    null_to_empty,
    to_number,
)
from feedwright.operators.lookup import lookup
from feedwright.operators.sizing import (
    compact_partitions,
    measured,
    estimate_partition_count,
)
from feedwright.operators.totals import aggregate_by_keys, union_all
from feedwright.plans.items import select_item_rows
from feedwright.plans.price_lists import CURRENCIES, Currency
from feedwright.session import get_shuffle_partitions
from feedwright.sources.schemas import FEED_ORDER, RUN_KEY, RUN_ORDER

PRICE_KEY_COLUMNS = ("item_code", "price_list")
PRICE_COLUMNS = tuple(currency.feed_column for currency in CURRENCIES)
# Columns stored as state for each price key's winning offer, which is the first offer in the latest run.
WINNING_OFFER_COLUMNS = ("rate", *RUN_KEY, "feed_seq")


def reject_reason() -> Column:
    """Return an item feed row's rejection reason, or null if valid. A bad price does not invalidate its other prices."""
    has_bad_price = reduce(or_, map(is_garbled_number, PRICE_COLUMNS))
    return F.when(is_blank("id_item"), "blank_id").when(has_bad_price, "bad_price")


def extract_offers(feed: DataFrame, setups: DataFrame) -> DataFrame:
    """Unpivot the feed to one row per numeric price, with its ``item_code``, ``price_list`` and ``rate``."""
    return _unpivot_prices(
        _with_numeric_prices(
            select_item_rows(feed, *RUN_KEY, "feed_seq", *PRICE_COLUMNS)
        ),
        setups,
        "feed_seq",
    )


def build_run_summary(feed: DataFrame) -> DataFrame:
    """Aggregate to one narrow row per run and ``item_code``, including blanks, limiting downstream skew by item.

    Each row has the count in ``rows``, the first ``feed_seq``, and each currency's first numeric price and position.
    Aggregation runs before unpivoting the three prices, and on numeric values only so Spark uses hash aggregation.
    """
    first_price_aggs = {}
    for name in PRICE_COLUMNS:
        first_price_aggs[name] = (
            f"min_by({name}, feed_seq) FILTER (WHERE {name} IS NOT NULL)"
        )
        first_price_aggs[f"{name}_seq"] = (
            f"min(feed_seq) FILTER (WHERE {name} IS NOT NULL)"
        )
    parsed_feed = _with_numeric_prices(
        feed.withColumn("item_code", null_to_empty("id_item"))
    )
    return aggregate_by_keys(
        parsed_feed,
        ["item_code", *RUN_KEY],
        rows="count(*)",
        feed_seq="min(feed_seq)",
        **first_price_aggs,
    )


def build_run_summary_by_item(feed: DataFrame) -> DataFrame:
    """Repartition ``build_run_summary`` output by item so later steps per item or price key avoid a shuffle."""
    return build_run_summary(feed).repartition(
        estimate_partition_count(feed) or get_shuffle_partitions(feed.sparkSession),
        "item_code",
    )


def extract_summary_offers(run_summary: DataFrame, setups: DataFrame) -> DataFrame:
    """Extract the offered ``rate`` and its ``feed_seq`` per run and price key from ``build_run_summary`` output."""
    item_summary = run_summary.filter("item_code <> ''").drop("feed_seq")
    return _unpivot_prices(
        item_summary, setups, "item_code", with_position=True
    ).select(*PRICE_KEY_COLUMNS, *WINNING_OFFER_COLUMNS)


def select_run_offers(feed: DataFrame, setups: DataFrame) -> DataFrame:
    """Return the first offered ``rate`` per run and price key."""
    return extract_summary_offers(build_run_summary(feed), setups).drop("feed_seq")


def select_winning_offers(
    run_summary: DataFrame, setups: DataFrame, order_by: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return each price key's winning offer and ``first_at``, the run and position of its first offer by ``order_by``.

    Each run's date and setup rank are packed into a single integer to avoid sort-based aggregation.
    """
    # Setups are a small configuration table, so a single-partition window is safe.
    setup_ranks = setups.selectExpr(
        "master_name", "row_number() OVER (ORDER BY master_name) AS setup_no"
    )
    offers = lookup(
        extract_summary_offers(run_summary, setups),
        setup_ranks,
        ["master_name"],
        spread_by="item_code",
        how="inner",
    )
    numbered_offers = offers.withColumn(
        "run_no", F.expr("shiftleft(bigint(unix_date(run_date)), 32) + setup_no")
    )
    order_column = "feed_seq" if tuple(order_by) == FEED_ORDER else "run_no"
    position_columns = ("run_date", "setup_no", "feed_seq")
    winning_offers = aggregate_by_keys(
        numbered_offers,
        PRICE_KEY_COLUMNS,
        **{name: f"max_by({name}, run_no)" for name in ("rate", *position_columns)},
        **{
            f"first_{name}": f"min_by({name}, {order_column})"
            for name in position_columns
        },
    )
    for prefix in ("", "first_"):
        setup_names = setup_ranks.toDF(f"{prefix}master_name", f"{prefix}setup_no")
        winning_offers = lookup(
            winning_offers,
            setup_names,
            [f"{prefix}setup_no"],
            spread_by="item_code",
            how="inner",
        )
    first_at_fields = ", ".join(f"first_{name} AS {name}" for name in RUN_ORDER)
    return winning_offers.selectExpr(
        *PRICE_KEY_COLUMNS,
        *WINNING_OFFER_COLUMNS,
        f"struct({first_at_fields}) AS first_at",
    )


def merge_offers(
    winning_offers: DataFrame, offer_state: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Merge ``select_winning_offers`` output with the stored offer state, keeping only price keys that change.

    The stored ``first_at`` is null unless the feed created the key's price row. Such a row is flagged
    ``is_renamed`` when an earlier offer arrives late.
    """
    stored_offers = offer_state.selectExpr(
        *PRICE_KEY_COLUMNS,
        f"struct({', '.join(WINNING_OFFER_COLUMNS)}, first_at) AS applied",
    )
    # The feed_seq operands are swapped because the later run takes precedence, but within a run the earlier row does.
    precedence_condition = "(run_date, master_name, applied.feed_seq) > (applied.run_date, applied.master_name, feed_seq)"
    incoming_first_fields, stored_first_fields = (
        ", ".join(f"{struct_column}.{name}" for name in order_by)
        for struct_column in ("first_at", "applied.first_at")
    )
    joined_offers = winning_offers.join(
        stored_offers, list(PRICE_KEY_COLUMNS), "left"
    ).selectExpr(
        "*",
        f"applied IS NULL OR {precedence_condition} AS wins",
        "applied.first_at IS NOT NULL AS is_own",
        f"is_own AND struct({incoming_first_fields}) < struct({stored_first_fields}) AS is_renamed",
    )
    return joined_offers.filter("wins OR is_renamed").selectExpr(
        *PRICE_KEY_COLUMNS,
        *(
            f"IF(wins, {name}, applied.{name}) AS {name}"
            for name in WINNING_OFFER_COLUMNS
        ),
        "IF(is_own AND NOT is_renamed, applied.first_at, first_at) AS first_at",
        "is_own",
        "is_renamed",
    )


def build_offer_state(merged_offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the offer state for later batches from ``merge_offers`` output and the resulting ``price_changes``."""
    inserted_keys = changes.filter("change = 'insert'").selectExpr(
        *PRICE_KEY_COLUMNS, "true AS is_inserted"
    )
    return merged_offers.join(
        inserted_keys, list(PRICE_KEY_COLUMNS), "left"
    ).withColumn("first_at", F.expr("IF(is_own OR is_inserted, first_at, NULL)"))


def price_changes(
    winning_offers: DataFrame,
    prices: DataFrame,
    skew_sample: DataFrame | None = None,
    *,
    by_item: bool = False,
) -> DataFrame:
    """Return the price rows to upsert: an insert per new price key and an update per stored row whose rate differs.

    New or renamed rows are flagged ``needs_name`` for ``with_price_names``. Set ``by_item`` when prices are evenly
    partitioned by item, finely enough for each task to hash its share of the offers in a shuffle hash join (no sort).
    """
    if by_item:
        joined_prices = prices.join(
            winning_offers.hint("shuffle_hash"), list(PRICE_KEY_COLUMNS), "right"
        )
    else:
        joined_prices = lookup(
            prices,
            winning_offers,
            PRICE_KEY_COLUMNS,
            spread_by="price_name",
            how="right",
            census=skew_sample,
        )
    is_renamed = (
        F.col("is_renamed") if "is_renamed" in winning_offers.columns else F.lit(False)
    )
    needs_name = F.col("price_name").isNull() | (
        is_renamed & (F.col("price_name") == row_name(*PRICE_KEY_COLUMNS))
    )
    changed_prices = joined_prices.withColumn("needs_name", needs_name).filter(
        "needs_name OR NOT price_list_rate <=> rate"
    )
    return changed_prices.withColumns(
        {
            "change": F.expr("IF(price_name IS NULL, 'insert', 'update')"),
            "price_name": F.coalesce("price_name", row_name(*PRICE_KEY_COLUMNS)),
            "old_rate": F.col("price_list_rate"),
            "price_list_rate": F.col("rate"),
        }
    )


def with_first_offer(changes: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Add ``first_name`` and ``first_date`` to changes flagged ``needs_name``, from the feed row at ``first_at``."""
    first_offers = feed_rows.selectExpr(
        "feed_seq AS first_seq", "description AS first_name", "run_date AS first_date"
    )
    named_changes = changes.filter("needs_name").join(
        first_offers, F.expr("first_at.feed_seq = first_seq")
    )
    return union_all([named_changes, changes.filter("NOT needs_name")])


def with_price_names(changes: DataFrame) -> DataFrame:
    """Set the name, description and start date of ``needs_name`` changes from ``first_name`` and ``first_date``."""
    column_sources = {
        "item_name": "first_name",
        "item_description": "first_name",
        "valid_from": "first_date",
    }
    return changes.withColumns(
        {
            target: F.expr(f"IF(needs_name, {source}, {target})")
            for target, source in column_sources.items()
        }
    )


def select_rows_for_sync(
    feed: DataFrame, changes: DataFrame, new_items: DataFrame | None = None
) -> DataFrame:
    """Select the full feed rows required by a sync in a single scan.

    These are the rows that supply a price's name, the first occurrences of ``new_items`` (flagged ``is_debut``),
    and the rejected rows, which have a ``reason``.
    """
    required_positions = changes.filter("needs_name").selectExpr(
        "first_at.feed_seq", "false AS is_debut"
    )
    if new_items is not None:
        required_positions = required_positions.union(
            new_items.selectExpr("feed_seq", "true")
        )
    distinct_positions = measured(
        aggregate_by_keys(
            required_positions, ["feed_seq"], is_debut="bool_or(is_debut)"
        )
    )
    flagged_rows = feed.join(distinct_positions, "feed_seq", "left").withColumn(
        "reason", reject_reason()
    )
    return compact_partitions(
        flagged_rows.filter("is_debut IS NOT NULL OR reason IS NOT NULL")
    )


def compute_upsert_counts(
    sequenced_offers: DataFrame, prices: DataFrame, spread_by: str
) -> DataFrame:
    """Compute ``rows_added`` and ``rows_updated`` as if each price key's offers were upserted sequentially.

    ``sequenced_offers`` has ``rate`` and ``previous_rate``, which is null for a key's first offer. Only that offer is
    compared with the stored rates. After it, all of the key's rows hold the previous rate, so no replay is needed.
    An offer can produce zero or more output rows, so callers should sum the counts.
    """
    rate_changes = measured(sequenced_offers.filter("NOT rate <=> previous_rate"))
    stored_prices = prices.select(*PRICE_KEY_COLUMNS, "price_name", "price_list_rate")
    first_offers = lookup(
        stored_prices,
        rate_changes.filter("previous_rate IS NULL"),
        PRICE_KEY_COLUMNS,
        spread_by="price_name",
        how="right",
    )
    duplicate_keys = aggregate_by_keys(
        stored_prices, PRICE_KEY_COLUMNS, stored_rows="count(*)"
    ).filter("stored_rows > 1")
    later_offers = lookup(
        rate_changes.filter("previous_rate IS NOT NULL"),
        duplicate_keys,
        PRICE_KEY_COLUMNS,
        spread_by=spread_by,
    )
    is_stale = "price_name IS NOT NULL AND NOT price_list_rate <=> rate"
    return first_offers.selectExpr(
        *sequenced_offers.columns,
        "int(price_name IS NULL) AS rows_added",
        f"int({is_stale}) AS rows_updated",
    ).unionByName(
        later_offers.selectExpr(
            *sequenced_offers.columns,
            "0 AS rows_added",
            "coalesce(stored_rows, 1) AS rows_updated",
        )
    )


def price_history(run_offers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rate history per price key from ``select_run_offers`` output, using each date's last run."""
    history_window = Window.partitionBy(*PRICE_KEY_COLUMNS).orderBy(*RUN_KEY)
    daily_offers = run_offers.withColumn(
        "next_date", F.lead("run_date").over(history_window)
    ).filter("NOT next_date <=> run_date")
    versions = daily_offers.withColumn(
        "previous_rate", F.lag("rate").over(history_window)
    ).filter("NOT rate <=> previous_rate")
    return versions.select(
        *PRICE_KEY_COLUMNS,
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(history_window).alias("valid_to"),
        F.col("rate").alias("price_list_rate"),
        "previous_rate",
        F.row_number().over(history_window).alias("version_no"),
    )


def get_current_rates(prices: DataFrame) -> DataFrame:
    """Return the most recent non-null ``price_list_rate`` for each price key."""
    most_recent_first = "struct(valid_from IS NULL, -unix_date(valid_from), price_name)"
    valid_prices = prices.filter(all_non_blank("item_code")).filter(
        "price_list_rate IS NOT NULL"
    )
    return aggregate_by_keys(
        valid_prices,
        PRICE_KEY_COLUMNS,
        price_list_rate=f"min_by(price_list_rate, {most_recent_first})",
    )


def _with_numeric_prices(df: DataFrame) -> DataFrame:
    return df.withColumns({name: to_number(name) for name in PRICE_COLUMNS})


def _unpivot_prices(
    df: DataFrame, setups: DataFrame, spread_by: str, with_position: bool = False
) -> DataFrame:
    """Unpivot the price columns to one row per non-null ``rate``, deriving ``price_list`` from the row's setup."""

    def build_offer_sql(currency: Currency) -> str:
        position_field = (
            f", {currency.feed_column}_seq AS feed_seq" if with_position else ""
        )
        price_list_field = f"price_level || '{currency.list_suffix}' AS price_list"
        return f"struct({price_list_field}, {currency.feed_column} AS rate{position_field})"

    price_levels = setups.filter(all_non_blank("price_level")).select(
        "master_name", "price_level"
    )
    passthrough_columns = (name for name in df.columns if name not in PRICE_COLUMNS)
    enriched_rows = lookup(
        df, price_levels, ["master_name"], spread_by=spread_by, how="inner"
    )
    return enriched_rows.selectExpr(
        *passthrough_columns,
        f"inline(array({', '.join(map(build_offer_sql, CURRENCIES))}))",
    ).filter("rate IS NOT NULL")
