"""Test that the grid order join finds the same similar pairs as a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from feedwright.llm.embedding_dedup import (
    BYTES_PER_BLOCK,
    find_candidate_block_pairs,
    embedding_groups,
    compute_block_size,
)
from feedwright.llm.expected import EMBEDDING_DUPLICATES_SQL
from feedwright.llm.frames import setting
from feedwright.llm.queries import embedding_duplicates
from tests.compare import assert_matches_sql
from tests.llm.samples import find_connected_components, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_duplicate_groups(rows, min_cosine):
    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector, _ in rows])
    labels = np.array([label for _, _, label in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    return [(i, adjacency[i].sum() - 1, components[i]) for i in range(len(rows))]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_size"),
    [(3, 0.998, 20), (3, 0.998, 2048), (8, 0.9, 150)],
)
def test_matches_brute_force(spark, dimensions, min_cosine, block_size):
    vectors = np.random.default_rng(dimensions).normal(size=(1200, dimensions))
    vectors[900:] = vectors[7]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    groups_df = embedding_groups(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), min_cosine, block_size=block_size
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(rows, min_cosine)


def test_threshold_is_exact_when_blocks_span_multiple_arrow_batches(spark):
    # Each pair's cosine similarity is closer to the threshold than single precision can resolve.
    rng, rows = np.random.default_rng(0), []
    for plane in range(60):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.93 + (1e-11 if plane % 2 else -1e-11)
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * plane, base.tolist(), plane // 2),
            (2 * plane + 1, rotated.tolist(), plane // 2),
        ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        actual = sorted(
            embedding_groups(spark.createDataFrame(rows, EMBEDDING_SCHEMA)).collect()
        )
    assert (
        actual == brute_force_duplicate_groups(rows, 0.93)
        and sum(row.n_links for row in actual) == 60
    )


def test_block_size_scales_with_row_count_up_to_byte_limit():
    assert compute_block_size(160_000, 64, cores=8) == 10_000
    for dimensions in (64, 1024):
        assert (
            BYTES_PER_BLOCK / 2
            < 8 * dimensions * compute_block_size(10**10, dimensions, cores=8000)
            <= BYTES_PER_BLOCK
        )


def test_prunes_distant_block_pairs(spark):
    rows = [("f", 3 * i, [float(i)], [i + 0.5]) for i in range(100)]
    blocks_df = spark.createDataFrame(
        rows, "family string, block bigint, low array<double>, high array<double>"
    )
    adjacent_pairs = [
        (3 * i, 3 * j) for i, j in combinations(range(100), 2) if j - i == 1
    ]
    assert (
        sorted(find_candidate_block_pairs(blocks_df, 1, 0.6).filter("a < b").collect())
        == adjacent_pairs
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e299], 1),
        (32, [1e-300, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    groups_df = embedding_groups(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    )
    assert sorted(groups_df.collect()) == [
        *singletons,
        (30, 2, 30),
        (31, 2, 30),
        (32, 2, 30),
    ]


def test_handles_empty_input(spark):
    assert embedding_groups(spark.createDataFrame([], EMBEDDING_SCHEMA)).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        embedding_duplicates(spark, sample_dir), EMBEDDING_DUPLICATES_SQL, sample_dir
    )
