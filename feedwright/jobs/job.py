"""Restartable jobs whose stages run in order, log their progress and publish atomically."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.time import to_utc
from feedwright.jobs.run import Options, Run
from feedwright.operators.totals import aggregate_by_keys, union_with_source_tag
from feedwright.scratch import new_scratch_path
from feedwright.sinks.run_log import LogEntry, RunLog, RunPendingError
from feedwright.sinks.table import Table
from feedwright.sinks.tables import TABLES_BY_NAME
from feedwright.sinks.target import Draft, Snapshot, Target

Stage = Callable[[Run], None]


@dataclass(frozen=True)
class RunReport:
    """The published snapshot and counters of a completed run."""

    snapshot: Snapshot
    counters: dict[str, int]

    def table(self, table: Table) -> DataFrame:
        """Return the full table after the run."""
        return self.snapshot.read(table)

    def changes(self, table: Table) -> DataFrame:
        """Return the rows that the run inserted or updated, with their audit columns and notes."""
        return self.snapshot.changes(table)

    def inserted(self, table: Table) -> DataFrame:
        """Return the run's changes to a table it only appends to, without audit columns and notes."""
        return self.changes(table).selectExpr(*table.column_names)

    def annotated(self, table: Table) -> DataFrame:
        """Return the full table after the run, with ``is_changed`` and notes on the rows that the run wrote."""
        return self.snapshot.annotated(table)

    def table_sizes(self) -> DataFrame:
        """Return the row count of every table in the published version."""
        published_tables = (
            TABLES_BY_NAME[name] for name in sorted(self.snapshot.tables)
        )
        row_counts = {
            table.name: aggregate_by_keys(self.table(table), table_rows="count(*)")
            for table in published_tables
        }
        return union_with_source_tag("table_name", row_counts)


@dataclass(frozen=True)
class Job:
    """A callable entry point that runs its stages in order. Each stage sees the writes of earlier stages."""

    name: str
    purpose: str
    stages: tuple[Stage, ...]

    def __call__(
        self,
        spark: SparkSession,
        input_dir: str,
        target_dir: str,
        run_at: datetime | None = None,
        options: Options = Options(),
        *,
        restart: bool = False,
        after_stage: Callable[[str], None] | None = None,
    ) -> RunReport:
        """Run the job and publish all its tables as one version of the target.

        Args:
            run_at: the timestamp for the run's audit columns and log entry. Defaults to the current time.
            restart: confirm that the job's incomplete run has stopped. That run is closed in the log, and its
                completed stages are reused unless the parameters or the tables they used have changed.
            after_stage: callback that receives each stage's name once its output is written. Raising aborts the run.

        Raises:
            RunPendingError: if an earlier run is incomplete and ``restart`` is not set.
        """
        target = Target(spark, target_dir)
        run_log = RunLog(target, self.name)
        entry = run_log.add(
            self._first_entry(
                target, run_log, repr((input_dir, options)), run_at, restart
            )
        )
        draft = (
            Draft.from_json(target, entry.draft)
            if entry.draft
            else Draft(target.snapshot())
        )
        inputs = options.inputs(spark, input_dir)

        with Run(
            inputs, draft, datetime.fromisoformat(entry.sync_date), options
        ) as run:
            run.counters.update(entry.counters)
            for stage in self.stages[entry.stages_done :]:
                stage(run)
                run.settle()
                progress = {"counters": dict(run.counters), "draft": draft.to_json()}
                entry = run_log.add(
                    replace(entry, stages_done=entry.stages_done + 1, **progress)
                )
                if after_stage:
                    after_stage(stage.__name__)

        draft.marks[self._last_run_mark] = entry.run_id
        snapshot = draft.publish()
        run_log.complete(entry, is_sync=True)
        return RunReport(snapshot, entry.counters)

    def trial(
        self, spark: SparkSession, input_dir: str, options: Options = Options()
    ) -> RunReport:
        """Dry-run the job against a new scratch target to preview its changes to the stored tables."""
        return self(
            spark, input_dir, new_scratch_path(spark, self.name), options=options
        )

    def close_stopped_run(
        self, target: Target, run_log: RunLog, restart: bool
    ) -> LogEntry | None:
        """Close the incomplete run, if any, and return its log entry unless it had already published."""
        pending_entry = run_log.pending()
        if pending_entry is None:
            return None
        if not restart:
            raise RunPendingError(
                f"The {self.name} run of {pending_entry.sync_date} is incomplete."
            )
        was_published = (
            target.snapshot().marks.get(self._last_run_mark) == pending_entry.run_id
        )
        run_log.complete(pending_entry, is_sync=was_published)
        return None if was_published else pending_entry

    def _first_entry(
        self,
        target: Target,
        run_log: RunLog,
        parameters: str,
        run_at: datetime | None,
        restart: bool,
    ) -> LogEntry:
        new_entry = LogEntry(
            self.name, to_utc(run_at or datetime.now(UTC)).isoformat(), parameters
        )
        stopped_entry = self.close_stopped_run(target, run_log, restart)
        can_resume = (
            stopped_entry is not None
            and stopped_entry.draft is not None
            and stopped_entry.parameters == parameters
            and (run_at is None or stopped_entry.sync_date == new_entry.sync_date)
            and not Draft.from_json(target, stopped_entry.draft).clashes_with(
                target.snapshot()
            )
        )
        return (
            replace(stopped_entry, run_id=new_entry.run_id) if can_resume else new_entry
        )

    @property
    def _last_run_mark(self) -> str:
        return f"{self.name}.run_id"


def job(stage: Stage) -> Job:
    """Wrap a stage function in a single-stage job of the same name."""
    return Job(stage.__name__, getdoc(stage), (stage,))


def chain(name: str, description: str, *jobs: Job) -> Job:
    """Build a job that runs the stages of the given jobs in order and publishes their tables atomically."""
    return Job(
        name, description, tuple(stage for sub_job in jobs for stage in sub_job.stages)
    )
