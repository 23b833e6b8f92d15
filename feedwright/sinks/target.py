"""Publish multiple Parquet tables atomically.

A run writes only to new folders, then commits one small version file (a manifest) listing every table's folders:

    <target>/tables/<table>/write_id=<id>/*.parquet
    <target>/versions/<number>.json

Readers start from a version file, so they never see data from an in-progress or failed run. Since a sync changes
a small fraction of a large table, each write holds only the changed rows, and readers drop rows superseded by a
later write (merge-on-read). Once many writes accumulate, the small ones are compacted together; a large write is
rewritten only when the later changes reach a significant fraction of its size.
"""

import uuid
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.files import FileSystem
from feedwright.operators.keys import KeyFilter
from feedwright.operators.sizing import measured, estimate_partition_count
from feedwright.sinks.journal import EntryExistsError, Journal
from feedwright.sinks.table import Table
from feedwright.sources.inputs import Inputs

MAX_SUPERSEDING_WRITES = 16
MAX_WRITES = 256
# A write is compacted with later writes once their combined size reaches this fraction of its own.
MERGE_THRESHOLD_RATIO = 0.25
_WRITE_SEQUENCE_SQL = "int(substring_index(write_id, '-', 1)) AS turn"


class ConcurrentChangeError(RuntimeError):
    """Another run published a table that this run has read or written."""


class WriteMode(StrEnum):
    """How a write affects the table's existing rows."""

    REPLACE = "replace"
    APPEND = "append"
    UPSERT = "upsert"
    DELETE = "delete"
    # Rows carried over by compaction. They are read like an append, but are not reported as changes.
    CARRY = "carry"


class Write(NamedTuple):
    """One data folder of a table. Its id is prefixed with its sequence number (``turn``) within the table."""

    id: str
    mode: WriteMode

    @property
    def supersedes(self) -> bool:
        """Whether this write supersedes earlier rows with the same key."""
        return self.mode in (WriteMode.UPSERT, WriteMode.DELETE)


class Target:
    """An output folder of versioned tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.versions = Journal(spark, f"{folder}/versions")

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Load a published version, defaulting to the latest. Version 0 is the empty target."""
        version = self.versions.last_number() if version is None else version
        if version == 0:
            return Snapshot(self, version)
        manifest = self.versions.read(version)
        return Snapshot(
            self, version, _writes_from_json(manifest["tables"]), manifest["marks"]
        )

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """List the folders referenced only by versions older than the latest ``keep_versions``. Nothing is deleted."""
        if keep_versions < 1:
            raise ValueError("The newest version has to be kept.")
        latest_version = self.versions.last_number()
        last_version_by_folder = {
            self.path(name, write): version
            for version in range(1, latest_version + 1)
            for name, writes in self.snapshot(version).tables.items()
            for write in writes
        }
        return sorted(
            folder
            for folder, version in last_version_by_folder.items()
            if version <= latest_version - keep_versions
        )

    def path(self, table_name: str, write: Write | None = None) -> str:
        """Return the path of a table, or of one of its writes."""
        return f"{self.folder}/tables/{table_name}" + (
            f"/write_id={write.id}" if write else ""
        )


@dataclass(frozen=True)
class Snapshot:
    """All tables as of one version, plus the ``marks`` that jobs use to checkpoint their progress."""

    target: Target
    version: int
    tables: dict[str, list[Write]] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether any run has written the table."""
        return table.name in self.tables

    def read(
        self,
        table: Table,
        inputs: Inputs | None = None,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Read the table. If it was never written, fall back to its seed from ``inputs``, or to an empty DataFrame.

        ``key_filter`` is applied to every scan before superseded rows are dropped, so it must use only key columns.
        """
        if not self.has(table) and inputs is not None and table.seed is not None:
            return _apply_filter(table.conform(table.seed(inputs)), key_filter).drop(
                *table.note_types
            )
        return self._live_rows(table, key_filter).drop("write_id", *table.note_types)

    def read_by(
        self,
        table: Table,
        key_column: str,
        num_partitions: int,
        inputs: Inputs | None = None,
    ) -> DataFrame:
        """Like ``read``, but repartitioned by a key column. The same shuffle is reused to drop superseded rows."""
        superseding_writes = _get_superseding_writes(self.tables.get(table.name, []))
        if not superseding_writes:
            return self.read(table, inputs).repartition(num_partitions, key_column)
        earlier_df = (
            self.census(table)
            .selectExpr(*table.types, _WRITE_SEQUENCE_SQL)
            .repartition(num_partitions, key_column)
        )
        later_df = _get_superseding_rows(
            table, self._scan(table, superseding_writes)
        ).selectExpr(*table.key, _WRITE_SEQUENCE_SQL)
        later_df = later_df.repartition(num_partitions, key_column).hint("shuffle_hash")
        # Use a left join: Spark would push an anti join below the repartition and shuffle the rows twice.
        joined_df = earlier_df.alias("earlier").join(
            later_df.alias("later"), F.expr(_is_superseded_sql(table)), "left"
        )
        return joined_df.filter("later.turn IS NULL").select("earlier.*").drop("turn")

    def read_by_key(self, table: Table, inputs: Inputs | None = None) -> DataFrame:
        """Like ``read``, but in a single scan, for a join that shuffles and sorts the table by its full key anyway.

        A table that flags its inserts in a ``change`` column has few superseding keys, so it falls back to ``read``.
        """
        writes = self.tables.get(table.name, [])
        if not _get_superseding_writes(writes) or "change" in table.note_types:
            return self.read(table, inputs)
        is_superseding = _is_from_writes(_get_superseding_writes(writes)) & F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in table.key)
        )
        min_live_sequence = F.max(
            F.when(is_superseding, F.col("turn")).otherwise(0)
        ).over(Window.partitionBy(*table.key))
        rows = (
            self._scan(table, writes)
            .selectExpr("*", _WRITE_SEQUENCE_SQL)
            .withColumn("hidden_before", min_live_sequence)
        )
        return (
            rows.filter("turn >= hidden_before")
            .filter(_is_from_writes(_exclude_delete_writes(writes)))
            .select(*table.types)
        )

    def growth(self, table: Table) -> DataFrame:
        """Return the net change in row count (``rows``) for each write sequence number (``turn``)."""
        earlier_df = self._scan(
            table, _exclude_delete_writes(self.tables[table.name])
        ).selectExpr(*table.key, _WRITE_SEQUENCE_SQL)
        deltas_df = earlier_df.selectExpr("turn", "1 AS rows")
        if superseding_writes := _get_superseding_writes(self.tables[table.name]):
            later_df = _get_superseding_rows(
                table, self._scan(table, superseding_writes)
            ).selectExpr(*table.key, _WRITE_SEQUENCE_SQL)
            previous_sequence = F.lag("turn", default=0).over(
                Window.partitionBy(*table.key).orderBy("turn")
            )
            later_df = later_df.repartition(
                estimate_partition_count(earlier_df), *table.key
            ).withColumn("since", previous_sequence)
            is_first_to_supersede = F.expr(
                f"{_is_superseded_sql(table)} AND earlier.turn >= since"
            )
            superseded_df = earlier_df.alias("earlier").join(
                later_df.hint("shuffle_hash").alias("later"), is_first_to_supersede
            )
            deltas_df = deltas_df.union(superseded_df.selectExpr("later.turn", "-1"))
        return deltas_df.groupBy("turn").agg(F.sum("rows").alias("rows"))

    def census(self, table: Table, inputs: Inputs | None = None) -> DataFrame:
        """Read the table including superseded rows. This avoids a join and suffices to estimate sizes and find hot keys."""
        return (
            self._scan(table, _exclude_delete_writes(self.tables[table.name]))
            if self.has(table)
            else self.read(table, inputs)
        )

    def changes(self, table: Table) -> DataFrame:
        """Return the rows that this version inserted or updated, including their note columns."""
        return self._scan(table, self._own_changes(table)).drop("write_id")

    def annotated(self, table: Table) -> DataFrame:
        """Return all current rows, with ``is_changed`` and the note columns set on those this version wrote."""
        is_changed = F.col("write_id").isin(
            [write.id for write in self._own_changes(table)]
        )
        note_columns = {
            name: F.when(is_changed, F.col(name)) for name in table.note_types
        }
        return (
            self._live_rows(table)
            .withColumns({"is_changed": is_changed, **note_columns})
            .drop("write_id")
        )

    def large_writes(self, table: Table) -> int:
        """Count the table's leading writes that are each much larger than all later writes combined."""
        fs = FileSystem(self.target.spark, self.target.folder)
        sizes = [
            fs.size(self.target.path(table.name, write))
            for write in self.tables[table.name]
        ]
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if sum(sizes[index + 1 :]) >= MERGE_THRESHOLD_RATIO * size
            ),
            1,
        )

    def net_effect(
        self, table: Table, num_skipped_writes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the superseding keys and the live rows of the writes after the first ``num_skipped_writes``."""
        writes = self.tables[table.name][num_skipped_writes:]
        superseding_df = _get_superseding_rows(
            table, self._scan(table, [write for write in writes if write.supersedes])
        )
        return superseding_df.select(*table.key).distinct(), replace(
            self, tables={table.name: writes}
        ).read(table)

    @cached_property
    def _previous(self) -> "Snapshot":
        return self.target.snapshot(max(self.version - 1, 0))

    def _own_changes(self, table: Table) -> list[Write]:
        previous_writes = self._previous.tables.get(table.name, [])
        new_writes = (
            write
            for write in self.tables.get(table.name, [])
            if write not in previous_writes
        )
        return [
            write
            for write in new_writes
            if write.mode in (WriteMode.APPEND, WriteMode.UPSERT)
        ]

    def _live_rows(
        self, table: Table, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        def scan_filtered(writes: list[Write]) -> DataFrame:
            return _apply_filter(self._scan(table, writes), key_filter)

        writes = self.tables.get(table.name, [])
        superseding_writes = _get_superseding_writes(writes)
        if not superseding_writes:
            return scan_filtered(_exclude_delete_writes(writes))

        # Rows in or after the last superseding write cannot be superseded, so they bypass the anti join.
        split_index = writes.index(superseding_writes[-1])
        earlier_df = scan_filtered(
            _exclude_delete_writes(writes[:split_index])
        ).selectExpr("*", _WRITE_SEQUENCE_SQL)
        # The superseding keys are often small enough to broadcast, even when their writes are large.
        later_df = measured(
            _get_superseding_rows(table, scan_filtered(superseding_writes)).selectExpr(
                *table.key, _WRITE_SEQUENCE_SQL
            )
        )
        live_df = earlier_df.alias("earlier").join(
            later_df.alias("later"), F.expr(_is_superseded_sql(table)), "left_anti"
        )
        return live_df.drop("turn").union(
            scan_filtered(_exclude_delete_writes(writes[split_index:]))
        )

    def _scan(self, table: Table, writes: list[Write]) -> DataFrame:
        spark = self.target.spark
        column_types = table.types | table.note_types | {"write_id": "string"}
        if not writes:
            null_columns = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in column_types.items()
            )
            return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        reader = spark.read.schema(
            ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
        )
        paths = (self.target.path(table.name, write) for write in writes)
        rows = reader.option("basePath", self.target.path(table.name)).parquet(*paths)
        # Spark moves partition columns to the end, so restore the declared column order.
        return rows.selectExpr(*column_types) if table.partition_by else rows


@dataclass
class Draft:
    """The next version, staged but not yet published."""

    base: Snapshot
    written: dict[str, list[Write]] = field(default_factory=dict)
    used: set[str] = field(default_factory=set)
    marks: dict[str, object] = field(default_factory=dict)

    def preview(self) -> Snapshot:
        """Return a snapshot of the tables as they will be once all staged writes have finished."""
        return replace(
            self.base,
            tables=self.base.tables | self.written,
            marks=self.base.marks | self.marks,
        )

    def is_fragmented(self, table: Table) -> bool:
        """Return whether the table has accumulated enough writes to need compaction."""
        if table.name in self.written:
            return False
        writes = self.base.tables.get(table.name, [])
        return (
            len(writes) >= MAX_WRITES
            or sum(write.supersedes for write in writes) >= MAX_SUPERSEDING_WRITES
        )

    def keep_writes(self, table: Table, count: int) -> None:
        """Keep only the table's first ``count`` writes. Subsequent writes must replace the dropped ones."""
        self.written[table.name] = self.base.tables[table.name][:count]

    def add_write(self, table: Table, mode: WriteMode) -> str:
        """Register a write to the table and return the new folder its rows must be written to."""
        existing_writes = (
            []
            if mode == WriteMode.REPLACE
            else self.preview().tables.get(table.name, [])
        )
        write = Write(f"{len(existing_writes):06d}-{uuid.uuid4().hex}", mode)
        self.written[table.name] = [*existing_writes, write]
        self.used.add(table.name)
        return self.base.target.path(table.name, write)

    def clashes_with(self, latest_snapshot: Snapshot) -> list[str]:
        """List the tables this draft depends on that other runs have changed since its base version."""
        return sorted(
            name
            for name in self.used
            if latest_snapshot.tables.get(name) != self.base.tables.get(name)
        )

    def publish(self) -> Snapshot:
        """Commit all writes atomically, on top of any concurrent changes to unrelated tables."""
        target = self.base.target
        while True:
            latest_snapshot = target.snapshot()
            if conflicts := self.clashes_with(latest_snapshot):
                raise ConcurrentChangeError(
                    f"Another run changed {', '.join(conflicts)}; start this one again."
                )
            new_snapshot = replace(
                self, base=replace(latest_snapshot, version=latest_snapshot.version + 1)
            ).preview()
            try:
                target.versions.write(
                    new_snapshot.version,
                    {"tables": new_snapshot.tables, "marks": new_snapshot.marks},
                )
                return new_snapshot
            except EntryExistsError:
                if target.versions.last_number() < new_snapshot.version:
                    raise

    def to_json(self) -> dict:
        """Serialise the state that a later run needs to resume this draft."""
        return {
            "base": self.base.version,
            "written": self.written,
            "used": sorted(self.used),
            "marks": self.marks,
        }

    @classmethod
    def from_json(cls, target: Target, state: dict) -> "Draft":
        """Restore a draft serialised by ``to_json``."""
        base = target.snapshot(state["base"])
        return cls(
            base,
            _writes_from_json(state["written"]),
            set(state["used"]),
            state["marks"],
        )


def _apply_filter(rows: DataFrame, key_filter: KeyFilter | None) -> DataFrame:
    return rows if key_filter is None else key_filter(rows)


def _get_superseding_rows(table: Table, df: DataFrame) -> DataFrame:
    """Filter out rows flagged as inserts, since they supersede nothing."""
    return (
        df.filter("change IS DISTINCT FROM 'insert'")
        if "change" in table.note_types
        else df
    )


def _is_superseded_sql(table: Table) -> str:
    key_condition = " AND ".join(f"earlier.{name} = later.{name}" for name in table.key)
    return f"{key_condition} AND earlier.turn < later.turn"


def _is_from_writes(writes: list[Write]) -> Column:
    return F.col("write_id").isin([write.id for write in writes])


def _get_superseding_writes(writes: list[Write]) -> list[Write]:
    return [write for write in writes[1:] if write.supersedes]


def _exclude_delete_writes(writes: list[Write]) -> list[Write]:
    return [write for write in writes if write.mode != WriteMode.DELETE]


def _writes_from_json(tables: dict[str, list]) -> dict[str, list[Write]]:
    return {
        name: [Write(write_id, WriteMode(mode)) for write_id, mode in writes]
        for name, writes in tables.items()
    }
