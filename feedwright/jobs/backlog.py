"""Backfill nightly item feeds, publishing one target version per run date."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.jobs.items import apply_item_feed
from feedwright.jobs.job import RunReport, job
from feedwright.jobs.run import Options, Run
from feedwright.operators.sizing import (
    has_small_sources,
    measured,
    get_source_files_and_size,
)
from feedwright.operators.skew import MAX_GROWTH_FACTOR, is_skew_free
from feedwright.operators.totals import sum_counters_by_key
from feedwright.plans.items import extract_nightly_labels
from feedwright.scratch import scratch_scope
from feedwright.sinks import tables
from feedwright.sinks.run_log import RunLog
from feedwright.sinks.table import Table
from feedwright.sinks.target import Snapshot, Target
from feedwright.sources.inputs import Inputs

_LAST_NIGHT_KEY = "item_night.last_night"


class BacklogLabels(NamedTuple):
    """The output of ``extract_nightly_labels`` for all pending run dates, along with its source feed."""

    rows: DataFrame
    feed: DataFrame

    def of_night(self, inputs: Inputs) -> DataFrame | None:
        """Return the labels for the run date selected by ``inputs``, or None if the source files have since changed."""
        return (
            inputs.narrow(self.rows)
            if get_source_files_and_size(inputs.item_feed)
            == get_source_files_and_size(self.feed)
            else None
        )


@job
def item_night(
    run: Run, labels: BacklogLabels | None = None, has_even_prices: bool = False
) -> None:
    """Apply one nightly item feed, committing its rows and its completion marker in the same version."""
    if has_even_prices:
        run.declare_even(tables.ITEM_PRICE, "item_code")
    apply_item_feed(
        run, run.inputs.item_feed, labels=labels and labels.of_night(run.inputs)
    )
    run.draft.marks[_LAST_NIGHT_KEY] = run.options.until.isoformat()


def item_backlog(
    spark: SparkSession,
    input_dir: str,
    target_dir: str,
    run_at: datetime | None = None,
    options: Options = Options(),
    *,
    restart: bool = False,
    before_publish: Callable[[date], None] | None = None,
) -> dict[date, RunReport]:
    """Apply each nightly item feed after the last published run date as a separate version.

    Each run date is published exactly once, even if the job is interrupted. ``before_publish`` is called with each
    run date after its data is written, and may raise to abort the job. See ``Job`` for the other arguments.
    """
    if options.setup is not None:
        raise ValueError(
            "A night is marked as done for all setups, so it cannot be applied for just one."
        )
    target = Target(spark, target_dir)
    inputs = options.inputs(spark, input_dir)
    (stage,) = item_night.stages

    def process_run_date(
        run_date: date, labels: BacklogLabels, has_even_prices: bool
    ) -> RunReport:
        configured_job = replace(
            item_night, stages=(lambda run: stage(run, labels, has_even_prices),)
        )
        return configured_job(
            spark,
            input_dir,
            target_dir,
            run_at,
            replace(options, since=run_date, until=run_date),
            restart=restart,
            after_stage=(
                (lambda _: before_publish(run_date)) if before_publish else None
            ),
        )

    with scratch_scope(spark):
        feed_df = _read_pending_rows(inputs, target)
        labels = BacklogLabels(measured(extract_nightly_labels(feed_df)), feed_df)
        run_dates = _collect_run_dates(labels.rows)
        if not run_dates:
            item_night.close_stopped_run(
                target, RunLog(target, item_night.name), restart
            )

        reports: dict[date, RunReport] = {}
        for start in range(0, len(run_dates), MAX_GROWTH_FACTOR):
            batch_dates = run_dates[start : start + MAX_GROWTH_FACTOR]
            has_even_prices = _prices_stay_unskewed(inputs, target, len(batch_dates))
            reports |= {
                run_date: process_run_date(run_date, labels, has_even_prices)
                for run_date in batch_dates
            }
        return reports


def get_pending_nights(
    spark: SparkSession, input_dir: str, target: Target, options: Options = Options()
) -> list[date]:
    """Return the feed's run dates that are later than the last published one."""
    return _collect_run_dates(
        _read_pending_rows(options.inputs(spark, input_dir), target)
    )


def get_published_nights(target: Target) -> dict[date, Snapshot]:
    """Map each run date published by the backlog job to the snapshot that first included it."""
    snapshots_by_date: dict[date, Snapshot] = {}
    for version in range(1, target.versions.last_number() + 1):
        snapshot = target.snapshot(version)
        if last_run_date := snapshot.marks.get(_LAST_NIGHT_KEY):
            snapshots_by_date.setdefault(date.fromisoformat(last_run_date), snapshot)
    return snapshots_by_date


def get_published_row_counts(target: Target, table: Table) -> DataFrame:
    """Return the table's row count (``rows``) as of each published ``run_date``.

    A version's writes are usually a prefix of the next version's, so all such versions are counted in one pass.
    """
    snapshots_by_date = get_published_nights(target)
    run_dates = F.lit(list(snapshots_by_date)).cast("array<date>")
    count_dfs = [
        target.spark.range(0, 1, 1, 1).select(
            F.explode(run_dates).alias("run_date"), F.lit(0).alias("rows")
        )
    ]
    pending_writes = {
        run_date: snapshot.tables[table.name]
        for run_date, snapshot in snapshots_by_date.items()
        if snapshot.has(table)
    }
    while pending_writes:
        latest_date = max(pending_writes)
        write_counts = {
            run_date: len(writes)
            for run_date, writes in pending_writes.items()
            if writes == pending_writes[latest_date][: len(writes)]
        }
        cutoffs = (
            F.struct(F.lit(run_date).alias("run_date"), F.lit(count).alias("turns"))
            for run_date, count in write_counts.items()
        )
        deltas_df = (
            snapshots_by_date[latest_date]
            .growth(table)
            .select("*", F.inline(F.array(*cutoffs)))
        )
        count_dfs.append(deltas_df.filter("turn < turns").select("run_date", "rows"))
        pending_writes = {
            run_date: writes
            for run_date, writes in pending_writes.items()
            if run_date not in write_counts
        }
    return sum_counters_by_key(["run_date"], *count_dfs)


def _read_pending_rows(inputs: Inputs, target: Target) -> DataFrame:
    if last_run_date := target.snapshot().marks.get(_LAST_NIGHT_KEY):
        return inputs.item_feed.filter(
            F.col("run_date") > date.fromisoformat(last_run_date)
        )
    return inputs.item_feed


def _collect_run_dates(df: DataFrame) -> list[date]:
    return sorted(df.agg(F.collect_set("run_date")).first()[0])


def _prices_stay_unskewed(inputs: Inputs, target: Target, num_runs: int) -> bool:
    """Return whether the price table is large and stays free of hot keys even if each upcoming run rewrites all rows."""
    item_codes_df = (
        target.snapshot().census(tables.ITEM_PRICE, inputs).select("item_code")
    )
    return not has_small_sources(item_codes_df) and is_skew_free(
        item_codes_df, growth=num_runs
    )
