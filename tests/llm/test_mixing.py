"""Tests that source targets follow the weights up to the epoch cap and that sampled sizes approximate the targets."""

from collections import Counter, defaultdict

import pytest

from feedwright.llm.mixing import weights_by_name, plan_mix, round_robin_weights
from feedwright.llm.queries import source_mix, plan_default_mix
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, extract_words


def assert_near_targets(shares, max_epochs=3):
    by_source = defaultdict(list)
    for row in shares:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert max(row.copies for row in rows) <= min(
            max_epochs, min(row.copies for row in rows) + 1
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 90, "c": 400, None: 500}
    rows = [
        (1000 * source_index + i, "w " * 10, source)
        for source_index, source in enumerate(sizes)
        for i in range(sizes[source] // 10)
    ]
    docs_df = documents(spark, rows)
    shares = plan_default_mix(docs_df).shares(docs_df).collect()
    # With 1,000 words weighted 5:2:1:5, source a is capped at 30 and the remaining 970 are split 2:1:5.
    assert {row.source: row.target for row in shares} == {
        "a": 30,
        "b": 242.5,
        "c": 121.25,
        None: 606.25,
    }
    assert_near_targets(shares)

    # With two epochs, source a is capped at 20, and b exceeds its cap of 180 only after that excess is redistributed.
    two_epoch_sources = plan_mix(
        docs_df, round_robin_weights([5, 2, 1]), max_epochs=2
    ).sources.collect()
    assert {row.source: row.target for row in two_epoch_sources} == pytest.approx(
        {"a": 20, "b": 180, "c": 800 / 6, None: 4000 / 6}
    )


def test_oversized_budget_is_capped_and_unweighted_sources_are_excluded(spark):
    docs_df = documents(
        spark, [(1, "a b", "x"), (2, "a b c", None), (3, "a", "unnamed")]
    )
    mix = plan_mix(
        docs_df, weights_by_name({"x": 1, None: 2}), budget_share=10, max_epochs=2
    )
    assert Counter(row.doc_id for row in mix.apply(docs_df).collect()) == {1: 2, 2: 2}


@pytest.mark.usefixtures("as_if_large")
def test_skewed_source_sampling_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(i, "w " * (i % 7 + 1), "hot" if i % 4 else f"s{i % 3}") for i in range(3000)],
    )
    shares_df = plan_default_mix(docs_df).shares(docs_df)
    assert_near_targets(shares_df.collect())
    repartitioned_df = docs_df.repartition(5)
    assert_same_rows(
        plan_default_mix(repartitioned_df).shares(repartitioned_df), shares_df
    )
    assert (
        plan_mix(docs_df, round_robin_weights([5, 2, 1]), seed=1)
        .shares(docs_df)
        .exceptAll(shares_df)
        .count()
        > 0
    )


def test_sample_table(spark, sample_dir):
    shares = source_mix(spark, sample_dir).collect()
    assert_near_targets(shares)
    assert sum(row.taken for row in shares) == pytest.approx(
        sum(row.size for row in shares), rel=0.01
    )
    assert sum({row.source: row.target for row in shares}.values()) == pytest.approx(
        sum(row.size for row in shares)
    )


def test_edge_case_rows(odd_documents):
    mix = plan_default_mix(odd_documents)
    shares = mix.shares(odd_documents).collect()
    mixed_df = mix.apply(odd_documents)
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (doc_id, len(extract_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert mixed_df.dtypes == odd_documents.dtypes
    assert mixed_df.count() == sum(row.copies for row in shares)
    assert mixed_df.distinct().exceptAll(odd_documents).isEmpty()


def test_empty_input_and_null_text(spark, no_documents):
    assert plan_default_mix(no_documents).apply(no_documents).isEmpty()
    null_text_df = documents(spark, [(1, None)])
    assert plan_default_mix(null_text_df).shares(null_text_df).collect() == [
        (1, 0, 0, 0.0, 0, 0, "web")
    ]
