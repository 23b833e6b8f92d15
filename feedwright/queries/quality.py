"""Data quality checks of the stored tables against their declared constraints, and sync log reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans import integrity, sync_logs
from feedwright.sources.inputs import Inputs

DEFAULT_SYNC_DATE = datetime(2025, 3, 11, tzinfo=UTC)


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored documents and child rows that are missing a required field."""
    return integrity.find_missing_fields(Inputs(spark, data_dir))


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values of unique or natural keys in the stored tables."""
    return integrity.duplicate_keys(Inputs(spark, data_dir))


def allowed_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedule weekdays and customer flags outside their allowed values, with occurrence counts."""
    return integrity.find_invalid_options(Inputs(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the stored tables, with occurrence counts."""
    return integrity.find_broken_links(Inputs(spark, data_dir))


def sync_pending_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each item job is blocked by an incomplete earlier run, and by which run."""
    return sync_logs.check_pending_runs(Inputs(spark, data_dir).sync_logs)


def sync_log_defaults(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_SYNC_DATE
) -> DataFrame:
    """Return the sync logs with their declared defaults applied. A missing start time defaults to ``run_at``."""
    logs_with_defaults = sync_logs.with_log_defaults(
        Inputs(spark, data_dir).sync_logs, run_at
    )
    return logs_with_defaults.select(
        "log_id",
        "job_kind",
        "is_price_list_new",
        "is_sync",
        "is_complete",
        "sync_date",
        "sync_finish",
        "defaulted",
    )


def sync_log_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sync logs by job and day: run counts, outcomes, counters and mean duration."""
    return sync_logs.build_daily_summary(Inputs(spark, data_dir).sync_logs)
