"""Tests that SimHash fingerprints and duplicate groups match a brute-force, all-pairs reference implementation."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedwright.llm.queries import read_table, simhash_duplicates
from feedwright.llm.simhash import (
    build_band_masks,
    iter_pairs_within_radius,
    simhash_groups,
    drop_simhash_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
    extract_words,
)


def fingerprint(text):
    words = extract_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ] or ["0" * 64]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(column)]
            for column in zip(*hash_bits, strict=True)
        ),
        2,
    )


def brute_force_duplicate_groups(rows, radius=3):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text, *_ in rows if doc_id is not None
    }
    groups = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
        ),
    )
    return sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints
    )


def collect_unsigned_fingerprints(groups_df):
    return sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    rng = np.random.default_rng(radius)
    values = (
        np.packbits(rng.random((300, 64)) < 0.03, bitorder="little").view(np.int64)
        ^ -0x123456789ABCDEF
    )
    starts, stops = rng.integers(0, 301, (2, 300))
    pairs = [
        pair
        for batch in iter_pairs_within_radius(values, starts, stops, radius)
        for pair in zip(*batch, strict=True)
    ]
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert sorted(pairs) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], stops[i])
        if distances[i, j] <= radius
    ]


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**6, 4), (10**10, 10), (10**13, 20)]
)
def test_band_masks_tolerate_any_three_bit_difference(fingerprints, masks):
    band_masks = build_band_masks(3, fingerprints, 4096)
    assert len(band_masks) == masks
    assert all(
        any(not mask & sum(bits) for mask in band_masks)
        for bits in combinations([1 << i for i in range(64)], 3)
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_buckets_preserve_duplicate_groups(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(doc_id % 3, 250).split()
        for _ in range(doc_id % 5):
            words[rng.randrange(250)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    expected = brute_force_duplicate_groups(rows)
    assert 3 < len({group for _, _, group in expected}) < 300
    assert (
        collect_unsigned_fingerprints(
            simhash_groups(documents(spark, rows), tile_size=5)
        )
        == expected
    )


def test_edge_case_rows(odd_documents):
    assert collect_unsigned_fingerprints(
        simhash_groups(odd_documents)
    ) == brute_force_duplicate_groups(EDGE_CASE_ROWS)
    deduplicated_df = drop_simhash_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -3,
        3,
        4,
        5,
        7,
        2**40,
    ]


def test_deduplication_does_not_shuffle_document_text(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    deduplicated_df = drop_simhash_duplicates(docs_df)
    expected = {
        group
        for _, _, group in brute_force_duplicate_groups(
            docs_df.select("doc_id", "text").collect()
        )
    }
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_at_most_one_row_per_doc_id(spark):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (2, generate_text(3, 50)),
        (3, generate_text(3, 50)),
        (3, generate_text(3, 50)),
        (None, "a"),
    ]
    assert sorted(
        row.doc_id for row in drop_simhash_duplicates(documents(spark, rows)).collect()
    ) == [1, 2]


def test_empty_input_and_null_text(spark, no_documents):
    assert drop_simhash_duplicates(no_documents).isEmpty()
    assert simhash_groups(documents(spark, [(1, None)])).collect() == [(1, 0, 1)]


def test_sample_table(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted(simhash_duplicates(spark, sample_dir).collect()) == [
        (doc_id, f"{bits:016x}", group) for doc_id, bits, group in expected
    ]
