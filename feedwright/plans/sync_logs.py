"""Transformations on the storefront's log of item, description and price group syncs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.time import to_utc, utc_date
from feedwright.operators.constraints import with_defaults
from feedwright.operators.keys import create_static_keys
from feedwright.operators.totals import aggregate_by_keys

JOB_KINDS = ("item", "description", "price_group")


def check_pending_runs(
    logs: DataFrame, job_kinds: tuple[str, ...] = JOB_KINDS
) -> DataFrame:
    """For each job kind, report whether incomplete runs block a new run and identify the oldest blocking run."""
    is_pending = "is_complete IS NOT TRUE"
    run_stats = aggregate_by_keys(
        logs,
        ["job_kind"],
        pending_runs=f"count_if({is_pending})",
        blocking_log_id=f"min_by(log_id, struct(sync_date IS NULL, sync_date, log_id)) FILTER (WHERE {is_pending})",
        last_success="max(sync_finish) FILTER (WHERE is_complete AND is_sync)",
    )
    job_status = create_static_keys(logs.sparkSession, "job_kind", job_kinds).join(
        run_stats, "job_kind", "left"
    )
    return job_status.fillna({"pending_runs": 0}).selectExpr(
        "job_kind",
        "pending_runs > 0 AS has_pending",
        "pending_runs",
        "blocking_log_id",
        "last_success",
    )


def with_log_defaults(logs: DataFrame, run_at: datetime) -> DataFrame:
    """Apply the declared defaults to log rows and list the affected columns in ``defaulted``."""
    return with_defaults(
        logs,
        {
            "is_complete": F.lit(False),
            "is_price_list_new": F.when(F.col("job_kind") == "item", False),
            "is_sync": F.lit(False),
            "sync_date": F.lit(to_utc(run_at)),
        },
    )


def build_daily_summary(logs: DataFrame) -> DataFrame:
    """Aggregate run counts, outcomes, counters and mean completed-run duration by job kind and UTC day."""
    duration_seconds = "(unix_micros(sync_finish) - unix_micros(sync_date)) / 1e6"
    return aggregate_by_keys(
        logs.filter("sync_date IS NOT NULL").withColumn(
            "sync_day", utc_date("sync_date")
        ),
        ["job_kind", "sync_day"],
        runs="count(*)",
        completed="count_if(is_complete)",
        succeeded="count_if(is_complete AND is_sync)",
        items_seen="coalesce(sum(count_items), 0)",
        items_added="coalesce(sum(item_add), 0)",
        prices_updated="coalesce(sum(item_price_update), 0)",
        mean_seconds=f"avg({duration_seconds}) FILTER (WHERE is_complete AND sync_finish >= sync_date)",
    )
