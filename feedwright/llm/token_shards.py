"""Store a tokenised corpus as wavelet matrices, one compressed file per shard.

Directory layout::

    shards/*.parquet   one shard per file: bit planes, rank directories, and document ids and lengths
    parts/             each write task's starting token offset; written last, so it acts as the completion marker

Token access, count and occurrence queries run directly on a shard's file without decoding it. Shards are stored as
Parquet so that Spark handles the file commit, which works on any file system and tolerates executor loss.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_bounded_slices,
    lengths_to_offsets,
    release_memory,
    small_batches,
)
from feedwright.llm.encoding import create_encoder, broadcast_tokenizer
from feedwright.llm.frames import select_texts_with_id, limit_arrow_batch_size
from feedwright.llm.wavelet import BitPlane, WaveletMatrix
from feedwright.session import get_shuffle_partitions

SHARD_SCHEMA = """offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
    planes array<binary>, ranks array<binary>"""
PARTITION_SCHEMA = "part int, part_start bigint"
INPUT_BYTES_PER_PARTITION = 40 << 20
UNKNOWN_SIZE = (1 << 63) - 1
POSITIONS_PER_BATCH = 1 << 16

EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    tokens_per_shard: int = 1 << 22,
) -> "TokenShards":
    """Tokenise ``documents`` (``doc_id``, ``text``), append ``end_id`` to each, and write a new folder in id order.

    Documents are never split: one longer than ``tokens_per_shard`` gets its own shard. A null or empty text encodes
    to just ``end_id``. Rows with a null id are dropped. Rows with duplicate ids, such as those repeated by a data mix,
    are all written, ordered by text hash. Empty input produces a readable folder with no tokens.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def build_partition_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from build_shard_batches(
            batches, tokenizer_broadcast.value, end_id, tokens_per_shard
        )
        release_memory()

    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = select_texts_with_id(documents).repartitionByRange(
        part_count(documents), *sort_keys
    )
    shards_df = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .mapInArrow(build_partition_shards, SHARD_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )
    with limit_arrow_batch_size(documents.sparkSession):
        shards_df.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
            f"{folder}/shards"
        )

    # The unpartitioned window is cheap because its input has only one row per write task.
    parts_df = (
        _read_shards(documents.sparkSession, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    parts_df.selectExpr(
        "part", "sum(tokens) OVER (ORDER BY part) - tokens AS part_start"
    ).write.parquet(f"{folder}/parts")
    return TokenShards(documents.sparkSession, folder)


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based token offsets in the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        parts_df = spark.read.schema(PARTITION_SCHEMA).parquet(f"{folder}/parts")
        self._shards = (
            _read_shards(spark, folder)
            .join(parts_df, "part")
            .selectExpr("*", "part_start + offset AS start")
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (array, or little-endian uint32 bytes if ``packed``)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            values = shard.matrix.values()
            lengths = np.diff(shard.doc_offsets)
            for rows in iter_bounded_slices(lengths, POSITIONS_PER_BATCH):
                token_ids = values[
                    shard.doc_offsets[rows.start] : shard.doc_offsets[rows.stop]
                ]
                if packed:
                    token_ids = to_binary_array(
                        token_ids.astype("<u4"), 4 * lengths_to_offsets(lengths[rows])
                    ).cast(pa.binary())
                else:
                    token_ids = to_list_array(token_ids.astype(np.int32), lengths[rows])
                starts = shard.start + shard.doc_offsets[rows]
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": starts,
                    "n_tokens": lengths[rows],
                    "ids": token_ids,
                }

        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        return _map_shards(self._shards, decode_documents, schema)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for positions from ``start`` (inclusive) to ``stop`` (exclusive)."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            range_stop = min(stop, shard.start + shard.doc_offsets[-1])
            for batch_start in range(
                max(start, shard.start), range_stop, POSITIONS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + POSITIONS_PER_BATCH, range_stop)
                )
                yield {
                    "position": positions,
                    "token_id": shard.matrix.access(positions - shard.start),
                }

        overlapping_df = self._shards.filter(
            f"start < {stop} AND start + n_tokens > {start}"
        )
        return _map_shards(
            overlapping_df, read_tokens, "position bigint, token_id bigint"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each requested ``token_id`` with its ``count`` in the corpus."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token_id": np.array(unique_ids, np.int64),
                "count": np.fromiter(map(shard.matrix.count, unique_ids), np.int64),
            }

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token_id bigint, count bigint"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of the token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
            offsets = positions - shard.doc_offsets[doc_indices]
            yield {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids[doc_indices],
                "offset": offsets,
            }

        return _map_shards(
            self._shards,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        doc_offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        plane_buffers = zip(row["planes"].as_py(), row["ranks"].as_py(), strict=True)
        matrix = WaveletMatrix(
            [
                BitPlane.from_buffers(int(doc_offsets[-1]), *buffers)
                for buffers in plane_buffers
            ]
        )
        return cls(
            row["start"].as_py(), row["doc_ids"].values.to_numpy(), doc_offsets, matrix
        )


def build_shard_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_definition: str,
    end_id: int,
    tokens_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    """Lazily build the shards for one partition. Each shard is released before the next one is encoded."""
    tokens_written = 0

    def build_shard_row(encoded_batch: EncodedBatch) -> pa.RecordBatch:
        nonlocal tokens_written
        doc_ids, lengths, token_ids = encoded_batch
        offset, tokens_written = tokens_written, tokens_written + len(token_ids)
        release_memory()
        planes = WaveletMatrix.of(token_ids).planes
        return pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": [doc_ids],
                "doc_lengths": [lengths],
                "planes": _to_single_list_array([plane.blocks for plane in planes]),
                "ranks": _to_single_list_array([plane.ranks for plane in planes]),
            }
        )

    return map(
        build_shard_row,
        _rebatch_by_token_limit(
            _encode_batches(batches, tokenizer_definition, end_id), tokens_per_shard
        ),
    )


def part_count(
    documents: DataFrame, bytes_per_part: int = INPUT_BYTES_PER_PARTITION
) -> int:
    """Return the number of write partitions: one per ``bytes_per_part`` of source data, and at least one per core.

    Each task encodes a distinct word only once, so partitions should be large, but still small enough to sort in
    memory. Falls back to the session's shuffle partition count only when Spark has no size estimate for a source.
    """
    spark = documents.sparkSession
    sources = documents._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    if input_bytes >= UNKNOWN_SIZE:
        return get_shuffle_partitions(spark)
    return max(input_bytes // bytes_per_part, spark.sparkContext.defaultParallelism)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(f"{folder}/shards")


def _map_shards(
    shards_df: DataFrame, query_fn: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from map(pa.record_batch, query_fn(_Shard.of(row)))
                release_memory()

    return shards_df.mapInArrow(query_partition, schema)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_definition: str, end_id: int
) -> Iterator[EncodedBatch]:
    """Yield doc ids, token counts and token ids for each batch, with token ids in the smallest dtype that fits."""
    encoder = None
    for batch in small_batches(batches):
        encoder = encoder or create_encoder(tokenizer_definition)
        token_ids, counts = encoder.ids(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
        yield batch["doc_id"].to_numpy().copy(), counts + 1, token_ids.astype(
            np.min_scalar_type(token_ids.max())
        )


def _rebatch_by_token_limit(
    batches: Iterable[EncodedBatch], max_tokens: int
) -> Iterator[EncodedBatch]:
    """Regroup encoded batches so that each holds as many whole documents as fit within ``max_tokens``."""
    pending: list[EncodedBatch] = []

    def flush() -> EncodedBatch:
        merged = tuple(map(np.concatenate, zip(*pending, strict=True)))
        pending.clear()
        return merged

    remaining = max_tokens
    for doc_ids, lengths, token_ids in batches:
        offsets, start = lengths_to_offsets(lengths), 0
        while start < len(lengths):
            if pending and lengths[start] > remaining:
                yield flush()
                remaining = max_tokens
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + remaining, "right")) - 1,
                start + 1,
            )
            pending.append(
                (
                    doc_ids[start:stop],
                    lengths[start:stop],
                    token_ids[offsets[start] : offsets[stop]],
                )
            )
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
    if pending:
        yield flush()


def _to_single_list_array(buffers: list[np.ndarray]) -> pa.Array:
    sizes = np.array([buffer.nbytes for buffer in buffers])
    return to_list_array(
        to_binary_array(np.concatenate(buffers), lengths_to_offsets(sizes)).cast(
            pa.binary()
        ),
        np.array([len(buffers)]),
    )
