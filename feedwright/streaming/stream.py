"""Stream runner that commits each micro-batch of an input table as one target version, exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedwright.jobs.run import Options, Run
from feedwright.scratch import new_scratch_path
from feedwright.sinks.target import Draft, Snapshot, Target

BatchStep = Callable[[Run, DataFrame], None]

MAX_BYTES_PER_BATCH = 64 * 2**30


class CheckpointLostError(RuntimeError):
    """The stream's checkpoint differs from the one used to write the target's earlier batches."""


class ScopeChangedError(RuntimeError):
    """The stream already consumed files with different filters, so the rows it skipped would never be applied."""


@dataclass(frozen=True)
class Stream:
    """Entry point that streams files from the input table ``source``, filtered by ``where`` and projected to ``columns``."""

    name: str
    purpose: str
    source: str
    columns: tuple[str, ...]
    where: str
    step: BatchStep

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        target_dir: str,
        options: Options = Options(),
        *,
        every: str | None = None,
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint in the target directory.

        Args:
            every: trigger interval for polling new files, such as ``"5 minutes"``. By default the stream stops
                after processing all available files.
            after_batch: callback invoked with the batch ID after each batch is published.

        Raises:
            ScopeChangedError: if the row filters in ``options`` differ from those of the target's earlier batches.
        """
        self._check_scope(Target(spark, target_dir).snapshot(), options)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._apply_once(batch, batch_id, input_dir, target_dir, options)
            if after_batch:
                after_batch(batch_id)

        source_df = options.inputs(spark, input_dir).read_stream(
            self.source, max_bytes_per_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            source_df.filter(self.where)
            .select(*self.columns)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{target_dir}/checkpoints/{self.name}")

    def __call__(
        self,
        spark: SparkSession,
        input_dir: str,
        target_dir: str | None = None,
        options: Options = Options(),
    ) -> Snapshot:
        """Process the files that have landed since the last call and return the latest snapshot.

        Without ``target_dir`` this is a dry run: all files are applied to a new scratch target.
        """
        target_dir = target_dir or new_scratch_path(spark, self.name)
        self.start(spark, input_dir, target_dir, options).awaitTermination()
        return Target(spark, target_dir).snapshot()

    def _apply_once(
        self,
        batch: DataFrame,
        batch_id: int,
        input_dir: str,
        target_dir: str,
        options: Options,
    ) -> None:
        """Apply a micro-batch idempotently.

        Spark replays any batch it has not checkpointed as complete. The commit marker published with the
        batch's rows shows whether it was already applied.
        """
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        draft = Draft(Target(spark, target_dir).snapshot())
        self._check_scope(draft.base, options)
        if last_commit := draft.base.marks.get(self.name):
            if last_commit["query_id"] != query_id:
                raise CheckpointLostError(
                    f"{self.name} cannot tell which files {target_dir} already holds."
                )
            if last_commit["batch_id"] >= batch_id:
                return

        with Run(
            options.inputs(spark, input_dir), draft, datetime.now(UTC), options
        ) as run:
            self.step(run, batch)
            run.settle()
        draft.marks[self.name] = {
            "query_id": query_id,
            "batch_id": batch_id,
            "scope": options.scope,
        }
        draft.publish()

    def _check_scope(self, snapshot: Snapshot, options: Options) -> None:
        last_commit = snapshot.marks.get(self.name)
        if last_commit and (scope := last_commit.get("scope", {})) != options.scope:
            raise ScopeChangedError(
                f"{self.name} has filled this target with {scope or 'all rows'}; keep it so."
            )


def stream(
    source: str, *columns: str, where: str = "true"
) -> Callable[[BatchStep], Stream]:
    """Return a decorator that wraps a batch step in a ``Stream`` of the same name over the ``source`` table.

    Filters inside a step are not pushed down to the file scan, so declare ``columns`` and ``where`` here.
    """
    return lambda step: Stream(
        step.__name__, getdoc(step), source, columns or ("*",), where, step
    )
