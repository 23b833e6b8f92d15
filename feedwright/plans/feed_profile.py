"""Lightweight profiling of a feed before it is applied. Shuffles small sketches instead of raw keys or prices."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions.text import all_non_blank
from feedwright.functions.time import utc_hour
from feedwright.operators.totals import aggregate_by_keys
from feedwright.sources.responses import HTTP_FAILURE_REASONS

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
HLL_REGISTER_BITS = 15
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in a key's count is below 0.1% of the row count.
MAX_TRACKED_KEYS = 3_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256
LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"
HEALTH_KEY = ("endpoint", "hour_start")


def compute_nightly_key_counts(keys: DataFrame) -> DataFrame:
    """Count rows and estimate nightly and cumulative distinct ``feed_key`` values per feed and run date."""
    sketch_expr = f"hll_sketch_agg(nullif(feed_key, ''), {HLL_REGISTER_BITS})"
    nightly_sketches = aggregate_by_keys(
        keys, ["feed_name", "run_date"], feed_rows="count(*)", sketch=sketch_expr
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("feed_name").orderBy("run_date")
    )
    return nightly_sketches.select(
        "feed_name",
        "run_date",
        "feed_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_keys_to_date"),
    )


def compute_price_distribution(offers: DataFrame) -> DataFrame:
    """Compute the offer count, non-positive rate count and approximate quantiles per price list and run date."""
    price_stats = aggregate_by_keys(
        offers,
        ["price_list", "run_date"],
        offers="count(*)",
        not_positive="count_if(rate <= 0)",
        quantiles=f"percentile_approx(rate, array{tuple(QUANTILES.values())}, {QUANTILE_ACCURACY})",
    )
    quantile_columns = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return price_stats.selectExpr("* EXCEPT (quantiles)", *quantile_columns)


def find_hot_keys(keys: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each ``feed_key`` that accounts for at least ``min_share`` of its feed's rows with a non-blank key.

    Uses a frequent-items sketch, which never undercounts, so there are no false negatives. Keys just below the
    threshold may appear as false positives.
    """
    non_blank_keys = keys.filter(all_non_blank("feed_key")).withColumn(
        "merge_group", F.spark_partition_id() % MERGE_GROUPS
    )
    accumulate_expr = f"approx_top_k_accumulate(feed_key, {MAX_TRACKED_KEYS})"
    combine_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})"
    partial_sketches = aggregate_by_keys(
        non_blank_keys,
        ["feed_name", "merge_group"],
        keyed_rows="count(*)",
        sketch=accumulate_expr,
    )
    merged_sketches = aggregate_by_keys(
        partial_sketches,
        ["feed_name"],
        keyed_rows="sum(keyed_rows)",
        sketch=combine_expr,
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {ceil(2 / min_share)})) AS (feed_key, estimated_rows)"
    estimates = merged_sketches.selectExpr("feed_name", "keyed_rows", top_k_expr)
    return estimates.filter(f"estimated_rows >= {min_share} * keyed_rows").drop(
        "keyed_rows"
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Count calls, failures by reason and late arrivals per endpoint and hour in ``with_failure_reason`` output."""
    failure_reasons = ("no_connection", *HTTP_FAILURE_REASONS.values(), "malformed")
    return aggregate_by_keys(
        responses.withColumn("hour_start", utc_hour("requested_at")),
        HEALTH_KEY,
        calls="count(*)",
        **{reason: f"count_if(failure = '{reason}')" for reason in failure_reasons},
        landed_late=f"count_if(landed_at > requested_at + {LATE_ARRIVAL_THRESHOLD})",
    )
