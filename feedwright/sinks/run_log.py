"""The run log, which also prevents concurrent runs of the same job.

Each job has a journal under ``<target>/log/<job>``. A run appends an entry when it starts, after each stage and
when it ends, so the latest entry shows whether a run is incomplete and how many stages it has finished.
"""

import uuid
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from feedwright.operators.dedupe import keep_last_per_key
from feedwright.sinks.journal import Journal
from feedwright.sinks.target import Target

_READ_SCHEMA = """
    run_id string, job_kind string, sync_date timestamp, sync_finish timestamp, is_complete boolean,
    is_sync boolean, stages_done int, counters map<string, bigint>, log_id bigint
"""


class RunPendingError(RuntimeError):
    """Raised when an earlier run of the job is still in progress, or was interrupted and awaits a restart."""


@dataclass(frozen=True)
class LogEntry:
    """The state of a run. ``is_sync`` indicates whether the run published its tables."""

    job_kind: str
    sync_date: str
    parameters: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    sync_finish: str | None = None
    is_complete: bool = False
    is_sync: bool = False
    stages_done: int = 0
    counters: dict[str, int] = field(default_factory=dict)
    draft: dict | None = None


class RunLog:
    """The run log of a single job. If another run writes to it concurrently, this instance's next write fails."""

    def __init__(self, target: Target, job_kind: str) -> None:
        self._journal = Journal(target.spark, f"{target.folder}/log/{job_kind}")
        self._length = self._journal.last_number()

    def pending(self) -> LogEntry | None:
        """Return the latest entry of the incomplete run, or None if there is no such run."""
        if self._length == 0:
            return None
        raw_entry = self._journal.read(self._length)
        entry = LogEntry(
            **{name: value for name, value in raw_entry.items() if name != "log_id"}
        )
        return None if entry.is_complete else entry

    def add(self, entry: LogEntry) -> LogEntry:
        """Append an entry recording the state of a run."""
        self._journal.write(
            self._length + 1, asdict(entry) | {"log_id": self._length + 1}
        )
        self._length += 1
        return entry

    def complete(self, entry: LogEntry, *, is_sync: bool) -> LogEntry:
        """Append an entry marking the run as complete."""
        finished_at = datetime.now(UTC).isoformat()
        return self.add(
            replace(
                entry,
                is_complete=True,
                is_sync=is_sync,
                sync_finish=finished_at,
                draft=None,
            )
        )


def read_run_log(target: Target) -> DataFrame:
    """Return the latest log entry for each run, across all jobs in the target."""
    entries = target.spark.read.schema(_READ_SCHEMA).json(
        f"{target.folder}/log/*/*.json"
    )
    return keep_last_per_key(entries, ["run_id"], ["log_id"])
