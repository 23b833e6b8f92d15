"""Counters for successive item sync runs, where each run accounts for the writes of earlier runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.dedupe import keep_first_per_key
from feedwright.operators.totals import sum_counters_by_key
from feedwright.plans.price_lists import build_currency_price_lists
from feedwright.plans.prices import (
    PRICE_KEY_COLUMNS,
    extract_summary_offers,
    compute_upsert_counts,
)
from feedwright.sources.schemas import RUN_KEY


def compute_run_counters(
    run_summary: DataFrame,
    setups: DataFrame,
    items: DataFrame,
    price_lists: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compute one row of counters per run from the output of ``build_run_summary``.

    The runs are not replayed. Each insert is attributed to the first run that contains its key, and a price update
    is an offer that differs from the previous one, so the query plan is the same for any number of runs.
    """
    row_counts = run_summary.selectExpr(
        *RUN_KEY, "rows AS count_items", "rows - 1 AS item_duplicate"
    )

    first_occurrences = keep_first_per_key(
        run_summary.select("item_code", *RUN_KEY), ["item_code"], RUN_KEY
    ).filter("item_code <> ''")
    added_items = first_occurrences.join(items, "item_code", "left_anti")

    required_lists = (
        run_summary.select(*RUN_KEY)
        .distinct()
        .join(build_currency_price_lists(setups), "master_name")
    )
    added_lists = keep_first_per_key(required_lists, ["price_list"], RUN_KEY).join(
        price_lists, "price_list", "left_anti"
    )

    previous_rate = F.lag("rate").over(
        Window.partitionBy(*PRICE_KEY_COLUMNS).orderBy(*RUN_KEY)
    )
    rate_history = (
        extract_summary_offers(run_summary, setups)
        .drop("feed_seq")
        .withColumn("previous_rate", previous_rate)
    )
    upsert_counts = compute_upsert_counts(rate_history, prices, spread_by="run_date")

    return sum_counters_by_key(
        RUN_KEY,
        row_counts,
        # The log has always counted one added price per added item; price_rows_added is the actual count.
        added_items.selectExpr(*RUN_KEY, "1 AS item_add", "1 AS item_price_add"),
        added_lists.selectExpr(*RUN_KEY, "1 AS price_lists_created"),
        upsert_counts.selectExpr(
            *RUN_KEY,
            "rows_added AS price_rows_added",
            "rows_updated AS item_price_update"
        ),
    )
