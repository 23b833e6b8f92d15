"""Execution context for job stages: inputs, a snapshot of the target tables, and write operations."""

import uuid
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.keys import KeyFilter, build_key_filter
from feedwright.operators.sizing import (
    compact_partitions,
    has_small_sources,
    estimate_partition_count,
)
from feedwright.operators.skew import is_skew_free
from feedwright.operators.totals import alias_expressions, aggregate_by_keys
from feedwright.scratch import scratch_scope
from feedwright.sinks.table import Table
from feedwright.sinks.target import Draft, WriteMode
from feedwright.sources.inputs import Inputs

MAX_CONCURRENT_ACTIONS = 8
_COALESCE_CACHED_PLANS_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class Options:
    """Configuration for a job run.

    Attributes:
        setup: read only the feed rows for this setup.
        since, until: the inclusive date range to read from the nightly feeds.
        landed_before: read only the rows that landed before this timestamp.
        pages_dir: read pages from the JSON files in ``<pages_dir>/<feed>`` instead of the ``feed_pages`` table.
        from_pages: have the customer and shipping syncs read the target's ingested pages instead of the feed tables.
        user: the owner of inserted rows.
        address_suffix, contact_suffix: suffixes for the names of generated addresses and contacts.
        strict_classes: let a class row without a level group block the class sync, matching ``NOT IN`` semantics.
    """

    setup: str | None = None
    since: date | None = None
    until: date | None = None
    landed_before: datetime | None = None
    pages_dir: str | None = None
    from_pages: bool = False
    user: str = "Administrator"
    address_suffix: str = "- Address ERP Sync"
    contact_suffix: str = "- Contact ERP Sync"
    strict_classes: bool = False

    @property
    def scope(self) -> dict[str, str]:
        """The input filters that are set, with their values as strings."""
        filter_names = ("setup", "since", "until", "landed_before")
        return {
            name: str(value)
            for name in filter_names
            if (value := getattr(self, name)) is not None
        }

    def inputs(self, spark: SparkSession, input_dir: str) -> Inputs:
        """Return the inputs in ``input_dir``, filtered by these options."""
        return Inputs(
            spark, input_dir, self.setup, self.since, self.until, self.landed_before
        )


class Run:
    """Execution context for one job run or streaming micro-batch.

    Writes are submitted immediately and run concurrently. ``read`` returns the previous snapshot until
    ``settle`` has waited for them to finish. The keyword arguments of a write define counters: SQL aggregates
    that Spark collects as observed metrics during the write, without a second pass.
    """

    def __init__(
        self, inputs: Inputs, draft: Draft, run_at: datetime, options: Options
    ) -> None:
        self.inputs = inputs
        self.run_at = run_at
        self.options = options
        self.counters: Counter[str] = Counter()
        self.draft = draft
        self._settled = draft.preview()
        self._tables: dict[Table, DataFrame] = {}
        self._focus: dict[Table, Callable[[], KeyFilter]] = {}
        self._even: set[tuple[Table, str]] = set()
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._actions: list[Future] = []
        self._shared: list[DataFrame] = []
        self._job_tag = uuid.uuid4().hex
        self._clean_up = ExitStack()

    def __enter__(self) -> Self:
        self._clean_up.enter_context(scratch_scope(self.inputs.spark))
        self._clean_up.callback(self._release)
        self._clean_up.callback(self._pool.shutdown)
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._clean_up:
            if self._actions:
                # Pending actions mean the run has failed, so cancel the in-flight writes.
                self._pool.shutdown(wait=False, cancel_futures=True)
                self.inputs.spark.sparkContext.cancelJobsWithTag(self._job_tag)

    @property
    def batch_no(self) -> int:
        """The batch number, greater than that of every earlier run whose rows are visible to this one."""
        return self.draft.base.version + 1

    def focus_on(self, keys_df: DataFrame, *tables: Table) -> None:
        """Register a key filter for these tables. Must be called before reading them.

        ``read`` then prunes most non-matching rows of a large table, so a small batch avoids a full scan and
        shuffle. Large writes to these tables are sorted by key to enable this data skipping.
        """
        self._focus |= dict.fromkeys(tables, cache(lambda: build_key_filter(keys_df)))

    def declare_even(self, table: Table, column: str) -> None:
        """Mark the column as having no hot keys, so that ``read_by`` can skip its skew check."""
        self._even.add((table, column))

    def has(self, table: Table) -> bool:
        """Return whether an earlier run or stage has written the table."""
        self.draft.used.add(table.name)
        return self._settled.has(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot, or the storefront's seed data if no run or stage has written it."""
        self.draft.used.add(table.name)
        if table not in self._tables:
            use_key_filter = table in self._focus and not has_small_sources(
                self._settled.census(table, self.inputs)
            )
            self._tables[table] = self._settled.read(
                table, self.inputs, self._focus[table]() if use_key_filter else None
            )
        return self._tables[table]

    def read_by(
        self, table: Table, column: str, other_df: DataFrame
    ) -> DataFrame | None:
        """Return the same rows as ``read``, partitioned by one key column for a join with ``other_df``.

        Return None if partitioning would not help: the table is small or key-filtered, or the column may be skewed.
        """
        self.draft.used.add(table.name)
        if table in self._focus:
            return None
        keys_df = self.census(table, column)
        if has_small_sources(keys_df) or not (
            num_partitions := estimate_partition_count(keys_df, other_df)
        ):
            return None
        if (table, column) not in self._even and not is_skew_free(keys_df):
            return None
        return self._settled.read_by(table, column, num_partitions, self.inputs)

    def read_by_key(self, table: Table) -> DataFrame:
        """Return the same rows as ``read``, for a join on the table's full key."""
        self.draft.used.add(table.name)
        return (
            self.read(table)
            if table in self._focus
            else self._settled.read_by_key(table, self.inputs)
        )

    def census(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns as cheaply as possible, for hot key detection."""
        df = (
            self.read(table)
            if table in self._focus
            else self._settled.census(table, self.inputs)
        )
        return df.select(*columns)

    def share(self, rows: DataFrame, *, keep_partitions: bool = False) -> DataFrame:
        """Persist the DataFrame for reuse across the writes of this stage.

        With ``keep_partitions``, a join does not shuffle a side that is partitioned by a subset of the join keys.
        """
        conf = rows.sparkSession.conf
        original_conf = {
            name: conf.get(name)
            for name in (_COALESCE_CACHED_PLANS_CONF, _REQUIRE_ALL_CLUSTER_KEYS_CONF)
        }
        # Without coalescing, a cached DataFrame keeps every shuffle partition and each write emits that many files.
        conf.set(_COALESCE_CACHED_PLANS_CONF, "true")
        if keep_partitions:
            conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
        try:
            self._shared.append(rows.persist())
        finally:
            for name, value in original_conf.items():
                conf.set(name, value)
        if not has_small_sources(rows):
            # Materialize the cache now, or concurrent writes would each compute the uncached partitions.
            rows.count()
        return rows

    def seed(self, *tables: Table) -> None:
        """Start loading seed data into tables that are not yet seeded. A table's first change also triggers this."""
        for table in tables:
            if table.seed is not None and not self.draft.preview().has(table):
                self.replace(table, self._settled.read(table, self.inputs))

    def insert(self, table: Table, rows: DataFrame, /, **counters: str) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._change(table, WriteMode.APPEND, self._stamped(table, rows), counters)

    def insert_missing(self, table: Table, rows: DataFrame, /, **counters: str) -> None:
        """Append only the rows whose keys are not in the table, so that reruns are idempotent."""
        if self.has(table) or table.seed is not None:
            rows = rows.join(self.read(table), list(table.key), "left_anti")
        self.insert(table, rows, **counters)

    def quarantine(self, table: Table, rejected_df: DataFrame) -> None:
        """Append and count the rejected rows that are not already quarantined."""
        self.insert_missing(
            table, compact_partitions(rejected_df), rows_quarantined="count(*)"
        )

    def upsert(self, table: Table, rows: DataFrame, /, **counters: str) -> None:
        """Upsert the rows, replacing any existing rows with the same keys."""
        self._change(table, WriteMode.UPSERT, self._stamped(table, rows), counters)

    def delete(self, table: Table, rows: DataFrame) -> None:
        """Delete the existing rows whose keys match ``rows``."""
        self._change(table, WriteMode.DELETE, rows, {})

    def replace(self, table: Table, rows: DataFrame, /, **counters: str) -> None:
        """Overwrite the table with the given rows."""
        self._write(table, WriteMode.REPLACE, rows, counters)

    def rewrite(self, table: Table, /, **counters: str) -> None:
        """Compact the table into a single write sorted by key."""
        self._write(
            table,
            WriteMode.REPLACE,
            self._settled.read(table, self.inputs),
            counters,
            by_key=True,
        )

    def count(self, rows: DataFrame, /, **counters: str) -> None:
        """Add SQL aggregates over ``rows`` to the run's counters without writing the rows."""
        totals_df = aggregate_by_keys(rows, **counters)
        self._start(lambda: totals_df.first().asDict())

    def settle(self) -> None:
        """Wait for all pending actions, then refresh the snapshot so that ``read`` reflects their writes."""
        for future in as_completed(self._actions):
            self.counters.update(
                {name: value or 0 for name, value in future.result().items()}
            )
        self._actions.clear()
        self._release()
        self._settled = self.draft.preview()
        self._tables.clear()

    def _stamped(self, table: Table, rows: DataFrame) -> DataFrame:
        """Populate the audit columns of new rows. Existing rows keep their values."""
        if not table.audited:
            return rows
        timestamp = F.lit(self.run_at)
        user = F.lit(self.options.user)
        audit_columns: dict[str, Column] = {
            "creation": timestamp,
            "modified": timestamp,
            "modified_by": user,
            "owner": user,
        }
        if "creation" not in rows.columns:
            return rows.withColumns(audit_columns)
        if "change" not in rows.columns:
            return rows
        is_new = F.expr("change = 'insert'")
        return rows.withColumns(
            {
                name: F.when(is_new, value).otherwise(F.col(name))
                for name, value in audit_columns.items()
            }
        )

    def _change(
        self, table: Table, mode: WriteMode, rows: DataFrame, counters: dict[str, str]
    ) -> None:
        self.seed(table)
        if self.draft.is_fragmented(table):
            self._merge_small_writes(table)
        self._write(table, mode, rows, counters)

    def _merge_small_writes(self, table: Table) -> None:
        retained_writes = self._settled.large_writes(table)
        if not retained_writes:
            self.rewrite(table)
            return
        tombstones_df, compacted_df = self._settled.net_effect(table, retained_writes)
        self.draft.keep_writes(table, retained_writes)
        if not tombstones_df.isEmpty():
            self._write(table, WriteMode.DELETE, tombstones_df, {}, by_key=True)
        self._write(table, WriteMode.CARRY, compacted_df, {}, by_key=True)

    def _write(
        self,
        table: Table,
        mode: WriteMode,
        rows: DataFrame,
        counters: dict[str, str],
        by_key: bool = False,
    ) -> None:
        path = self.draft.add_write(table, mode)
        if by_key or (table in self._focus and not has_small_sources(rows)):
            rows = rows.repartitionByRange(*table.key).sortWithinPartitions(*table.key)

        def write_parquet() -> dict[str, int]:
            observation = Observation()
            output_df = (
                rows.observe(observation, *alias_expressions(counters))
                if counters
                else rows
            )
            output_df = (
                output_df.select(*table.key)
                if mode == WriteMode.DELETE
                else table.conform(output_df)
            )
            output_df.write.parquet(path, partitionBy=list(table.partition_by))
            return observation.get if counters else {}

        self._start(write_parquet)

    def _start(self, action: Callable[[], dict[str, int]]) -> None:
        spark = self.inputs.spark

        @inheritable_thread_target(spark)
        def run_with_job_tag() -> dict[str, int]:
            spark.sparkContext.addJobTag(self._job_tag)
            return action()

        self._actions.append(self._pool.submit(run_with_job_tag))

    def _release(self) -> None:
        while self._shared:
            self._shared.pop().unpersist()
