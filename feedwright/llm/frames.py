"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.arrays import TEXT_BYTES_PER_BATCH
from feedwright.scratch import new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TREE_REDUCE_FAN_IN = 64


def select_texts_with_id(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping null IDs and replacing null text with ``''``."""
    texts_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_columns
    )
    return texts_df.filter("doc_id IS NOT NULL")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to about ``TEXT_BYTES_PER_BATCH``.

    Several copies of each batch are held outside the JVM heap. Spark only closes a batch after it exceeds the limit,
    so the limit is set slightly below the target size.
    """
    return setting(
        spark,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(TEXT_BYTES_PER_BATCH * 7 // 8),
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Clean up the intermediate data of a multi-step job so that disk usage does not accumulate.

    Each step's shuffle files are deleted once its output is written, and tables created by ``written_out`` are
    deleted on exit. Persist the final result with ``write_durable_checkpoint``.
    """
    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"), scratch_scope(spark):
        yield


def write_durable_checkpoint(df: DataFrame, label: str) -> DataFrame:
    """The rows as read back from a new folder under ``spark.checkpoint.dir`` that outlasts ``working_tables``."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_gram_matrix(
    df: DataFrame, to_matrix: Callable[[pa.RecordBatch], np.ndarray], n_cols: int
) -> np.ndarray:
    """Compute ``M.T @ M``, where ``M`` stacks the ``to_matrix`` output of every batch and has ``n_cols`` columns.

    Per-partition partial sums are combined with a tree reduction, so the driver collects only one matrix.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (matrix.T @ matrix for matrix in map(to_matrix, batches)),
            np.zeros((n_cols, n_cols)),
        )
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(partial_sum.as_buffer())
            for batch in batches
            for partial_sum in batch["total"]
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    sums_df = df.mapInArrow(sum_partition, "total binary")
    for reduce_key in (F.spark_partition_id() % TREE_REDUCE_FAN_IN, F.lit(0)):
        sums_df = (
            sums_df.withColumn("branch", reduce_key)
            .groupBy("branch")
            .applyInArrow(merge_partials, "total binary")
        )
    return sum(
        (np.frombuffer(row.total).reshape(n_cols, n_cols) for row in sums_df.collect()),
        np.zeros((n_cols, n_cols)),
    )
