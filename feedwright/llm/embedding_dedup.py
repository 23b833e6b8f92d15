"""Group near-duplicate embeddings using an epsilon grid order join.

Based on Böhm, Braunmüller, Krebs and Kriegel, "Epsilon Grid Order" (2001). Unit vectors with cosine similarity
of at least c lie within epsilon = sqrt(2 - 2c) of each other, as do their projections onto the leading principal
axes. Vectors are sorted by their cell in a grid of that width. Two intervals of this sequence are joined
recursively, and pruned if their bounding boxes are more than epsilon apart. Spark runs the recursion down to block
level, and a task continues it within each block pair. A block is shuffled once per candidate pair, so blocks are
as large as task memory and the number of cores allow.

The join is exact, but pruning depends on the data: if the vectors spread less than epsilon along every axis, no
interval can be pruned and the cost is quadratic in the number of vectors per label.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.arrays import (
    list_array_to_matrix,
    lengths_to_offsets,
    matrix_to_list_array,
    run_lengths,
)
from feedwright.llm.forest import union_edges
from feedwright.llm.frames import (
    write_durable_checkpoint,
    compute_gram_matrix,
    working_tables,
)
from feedwright.operators.graph import connected_components
from feedwright.operators.lookup import lookup
from feedwright.scratch import written_out
from feedwright.session import get_shuffle_partitions

VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
BLOCK_SCHEMA = "family string, number bigint, low array<double>, high array<double>, members binary"
# The principal axes are fitted to this many leading dimensions. Using fewer only weakens bounding-box pruning.
MAX_AXIS_LENGTH = 1024
ROUNDING_MARGIN = 1e-6
BITS_PER_LEVEL = 4
LEAF_SIZE = 256
BYTES_PER_BLOCK = 16 << 20
BLOCKS_PER_CORE = 2


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    grid_dimensions: int = 12,
    block_size: int | None = None,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per ``vec_id`` in ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if they have the same label and dimension, and a cosine similarity of at least
    ``min_cosine`` in double precision. A connected component's id is its smallest ``vec_id``. Exact duplicates are
    compared once, and tasks return counts and spanning edges rather than all pairs. ``grid_dimensions`` and
    ``block_size`` (derived from the data by default) affect only performance.

    A vector has no links if its label is null, if it is null, empty or zero, or if it has a null or non-finite
    element. Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the greatest by label
    and embedding. Empty input produces no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1.")
    with working_tables(vectors.sparkSession):
        keyed_df = written_out(_with_point_keys(vectors), "vectors")
        points_df = keyed_df.filter("point IS NOT NULL").groupBy("point", "family")
        points_df = points_df.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("unit").alias("unit"),
        )
        points_df = written_out(points_df, "points")
        links_df = written_out(
            _grid_order_join(points_df, min_cosine, grid_dimensions, block_size),
            "vector-links",
        )
        point_groups_df = (
            points_df.join(
                links_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(connected_components(links_df, "node", "root"), "node", "left")
            .selectExpr(
                "point",
                "copies - 1 + coalesce(links, 0) AS links",
                "coalesce(component, node) AS component",
            )
        )
        vector_groups_df = lookup(
            keyed_df.select("vec_id", "point"),
            point_groups_df,
            ["point"],
            spread_by="vec_id",
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return write_durable_checkpoint(vector_groups_df, "embedding-groups")


def _with_point_keys(vectors: DataFrame) -> DataFrame:
    """Return each id's blocking key (``family``), ``unit`` vector and 128-bit deduplication key (``point``)."""
    return (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(
            F.expr(
                "max(struct(label, CAST(embedding AS array<double>) AS embedding)) AS vector"
            )
        )
        .select("vec_id", "vector.*")
        .withColumn(
            "peak",
            F.expr(
                f"IF({VALID_VECTOR_FILTER}, greatest(array_max(embedding), -array_min(embedding)), NULL)"
            ),
        )
        .withColumn(
            "norm",
            F.expr(
                "sqrt(aggregate(embedding, 0D, (total, x) -> total + pow(x / peak, 2)))"
            ),
        )
        .withColumn(
            "family", F.expr("to_json(struct(label, size(embedding) AS length))")
        )
        .selectExpr(
            "vec_id",
            "family",
            "IF(peak > 0, transform(embedding, x -> x / peak / norm), NULL) AS unit",
            "IF(norm > 0, concat(xxhash64(family, embedding), ':', xxhash64(embedding, family)), NULL) AS point",
        )
    )


def _grid_order_join(
    points_df: DataFrame,
    min_cosine: float,
    grid_dimensions: int,
    block_size: int | None,
) -> DataFrame:
    """Return one row per block pair and linked ``node``, with its ``links`` count and union-find ``root`` there."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + ROUNDING_MARGIN
    num_vectors, embedding_dim = points_df.selectExpr(
        "count(*)", "coalesce(max(size(unit)), 1)"
    ).first()
    block_size = block_size or compute_block_size(
        num_vectors,
        embedding_dim,
        points_df.sparkSession.sparkContext.defaultParallelism,
    )
    axes = _compute_principal_axes(
        points_df, min(embedding_dim, MAX_AXIS_LENGTH), grid_dimensions
    )
    blocks_df = _build_sorted_blocks(points_df, axes, epsilon, block_size)

    def compare_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized_left, serialized_right in zip(
                batch["one"], batch["other"], strict=True
            ):
                right = _VectorBlock(serialized_right.as_py(), axes)
                left = (
                    _VectorBlock(serialized_left.as_py(), axes)
                    if serialized_left.is_valid
                    else right
                )
                yield _link_block_pair(left, right, min_cosine, epsilon)

    # Each pair is only a few bytes but expensive to process, so the partition count must not depend on data size.
    num_partitions = get_shuffle_partitions(points_df.sparkSession)

    def join_block_members(pairs_df: DataFrame, side: str) -> DataFrame:
        return pairs_df.repartition(num_partitions, side).join(
            blocks_df.selectExpr(f"block AS {side}", "members"), side
        )

    pairs_df = join_block_members(
        find_candidate_block_pairs(blocks_df, axes.shape[1], epsilon), "a"
    )
    pairs_df = join_block_members(
        pairs_df.selectExpr("b", "IF(a = b, NULL, members) AS one"), "b"
    )
    return pairs_df.selectExpr("one", "members AS other").mapInArrow(
        compare_block_pairs, "node bigint, links bigint, root bigint"
    )


def compute_block_size(num_vectors: int, embedding_dim: int, cores: int) -> int:
    """Return the most vectors per block that fit in ``BYTES_PER_BLOCK`` and still give each core several blocks."""
    return max(
        min(
            BYTES_PER_BLOCK // (8 * (embedding_dim + 2)),
            num_vectors // (BLOCKS_PER_CORE * cores),
        ),
        LEAF_SIZE,
    )


def _compute_principal_axes(
    points_df: DataFrame, input_dim: int, num_axes: int
) -> np.ndarray:
    """Return the top principal axes of the unit vectors' first ``input_dim`` dimensions as orthonormal columns."""

    def build_design_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(batch)), list_array_to_matrix(batch["unit"], input_dim)]
        )

    gram_matrix = compute_gram_matrix(
        points_df.select("unit"), build_design_matrix, input_dim + 1
    )
    scatter_matrix = gram_matrix[1:, 1:] - np.outer(
        gram_matrix[0, 1:], gram_matrix[0, 1:]
    ) / max(gram_matrix[0, 0], 1)
    return np.linalg.eigh(scatter_matrix).eigenvectors[:, ::-1][:, :num_axes].copy()


def _build_sorted_blocks(
    points_df: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Split the grid-sorted points into per-``family`` blocks with bounding boxes and increasing ids (with gaps)."""

    def assign_grid_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(
                list_array_to_matrix(batch["unit"], len(axes)) @ axes / epsilon
            )
            yield batch.append_column(
                "cell", matrix_to_list_array(cells.astype(np.int32))
            )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(_rebatch_by_family(batches, block_size)):
            serialized_block = _VectorBlock.packed(batch)
            projections = _VectorBlock(serialized_block, axes).places
            bounding_box = {
                "low": [projections.min(axis=0)],
                "high": [projections.max(axis=0)],
            }
            yield pa.record_batch(
                {
                    "family": batch["family"][:1],
                    "number": [block_index],
                    **bounding_box,
                    "members": [serialized_block],
                }
            )

    input_df = points_df.select("family", "node", "copies", "unit")
    cells_df = input_df.mapInArrow(
        assign_grid_cells, f"{input_df.schema.toDDL()}, cell array<int>"
    )
    sort_columns = ["family", "cell", "node"]
    blocks_df = (
        cells_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(build_blocks, BLOCK_SCHEMA)
    )
    blocks_df = written_out(
        blocks_df.withColumn("part", F.spark_partition_id().cast("bigint")),
        "vector-blocks",
    )
    max_blocks_per_partition = (blocks_df.agg(F.max("number")).first()[0] or 0) + 1
    return blocks_df.withColumn(
        "block", F.col("part") * max_blocks_per_partition + F.col("number")
    )


def _rebatch_by_family(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows, splitting after ``max_rows`` and at each ``family`` change, regardless of input batching."""
    segments = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            lengths_to_offsets(
                run_lengths(batch["family"].to_numpy(zero_copy_only=False))
            ).tolist()
        )
    )
    for _, family_segments in groupby(
        segments, lambda segment: segment["family"][0].as_py()
    ):
        remainder: list[pa.RecordBatch] = []
        for segment in family_segments:
            combined = pa.concat_batches([*remainder, segment])
            chunks = [
                combined[offset : offset + max_rows]
                for offset in range(0, len(combined), max_rows)
            ]
            yield from chunks[:-1]
            remainder = chunks[-1:]
        yield from remainder


def find_candidate_block_pairs(
    blocks_df: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return same-``family`` block pairs ``a <= b`` whose bounding boxes (``low``, ``high``) are within ``epsilon``.

    Each family starts as a single interval paired with itself. Each level subdivides the intervals of the remaining
    pairs and prunes the pairs that are too far apart, along with all block pairs they contain.
    """
    max_block_id = blocks_df.agg(F.max("block")).first()[0] or 1
    bounding_box_aggs = [
        F.array(*(agg_func(F.col(name)[axis]) for axis in range(dimensions))).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    gap_exprs = [
        f"greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0)"
        for axis in range(dimensions)
    ]
    within_epsilon = f"a <= b AND {' + '.join(f'pow({gap}, 2)' for gap in gap_exprs)} <= {epsilon**2}D"
    pairs_df = blocks_df.selectExpr("family", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, max_block_id.bit_length(), BITS_PER_LEVEL)):
        intervals_df = blocks_df.groupBy(
            "family", F.shiftright("block", shift).alias("part")
        ).agg(*bounding_box_aggs)
        children_df = intervals_df.select(
            "family", F.shiftright("part", BITS_PER_LEVEL), "part", "low", "high"
        )
        for side in ("a", "b"):
            pairs_df = pairs_df.join(
                children_df.toDF(
                    "family", side, f"part_{side}", f"low_{side}", f"high_{side}"
                ),
                ["family", side],
            )
        pairs_df = (
            pairs_df.withColumns({"a": F.col("part_a"), "b": F.col("part_b")})
            .filter(within_epsilon)
            .select("family", "a", "b")
        )
    return pairs_df.drop("family")


class _VectorBlock:
    """Consecutive vectors in grid order: their ids, duplicate counts, unit vectors and principal axis projections."""

    def __init__(self, packed: bytes, axes: np.ndarray) -> None:
        batch = pa.ipc.open_stream(packed).read_next_batch()
        self.nodes = batch["node"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.units = batch["unit"].flatten().to_numpy().reshape(len(batch), -1)
        self.rough_units = self.units.astype(np.float32)
        self.places = self.units[:, : len(axes)] @ axes[: self.units.shape[1]]
        self._boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(self, interval: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval's bounding box (minimum and maximum projections), cached across comparisons."""
        key = interval.start, interval.stop
        if key not in self._boxes:
            self._boxes[key] = self.places[interval].min(axis=0), self.places[
                interval
            ].max(axis=0)
        return self._boxes[key]

    @staticmethod
    def packed(batch: pa.RecordBatch) -> bytes:
        batch = batch.select(["node", "copies", "unit"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()


def _link_block_pair(
    left: _VectorBlock, right: _VectorBlock, min_cosine: float, epsilon: float
) -> pa.RecordBatch:
    right_offset = 0 if left is right else len(left.nodes)
    nodes = np.concatenate([left.nodes[:right_offset], right.nodes])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    # The float32 rounding error is below this margin, so a float32 prefilter rejects most intervals at half the cost.
    prefilter_threshold = min_cosine - (left.units.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )
    for a, b in _iter_candidate_intervals(
        left, right, slice(0, len(left.nodes)), slice(0, len(right.nodes)), epsilon
    ):
        if (left.rough_units[a] @ right.rough_units[b].T).max() < prefilter_threshold:
            continue
        adjacency = left.units[a] @ right.units[b].T >= min_cosine
        if left is right and a == b:
            adjacency = np.triu(adjacency, 1)
        left_indices, right_indices = np.nonzero(adjacency)
        if len(left_indices):
            link_counts[a] += adjacency @ right.copies[b]
            link_counts[right_offset:][b] += left.copies[a] @ adjacency
            union_edges(
                roots, left_indices + a.start, right_indices + b.start + right_offset
            )
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)


def _iter_candidate_intervals(
    left: _VectorBlock, right: _VectorBlock, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the pairs of leaf intervals in ``a`` and ``b`` whose bounding boxes are within ``epsilon``."""
    (left_low, left_high), (right_low, right_high) = left.box(a), right.box(b)
    gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
    if gaps @ gaps > epsilon**2:
        return
    if max(a.stop - a.start, b.stop - b.start) <= LEAF_SIZE:
        yield a, b
        return
    for child_a in _bisect_interval(a):
        for child_b in _bisect_interval(b):
            if left is not right or child_a.start <= child_b.start:
                yield from _iter_candidate_intervals(
                    left, right, child_a, child_b, epsilon
                )


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= LEAF_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
