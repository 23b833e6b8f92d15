"""Tests for the language model's token counts, sampling distributions and probability normalisation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm.language_model import SamplerConfig, score_documents
from feedwright.llm.parcels import serialize_arrays, deserialize_arrays
from feedwright.llm.queries import language_model_scores, read_table
from feedwright.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYorLevel
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, extract_words

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def generate_markov_texts(count):
    """Generate texts from a 12-word Markov chain in which each word is usually followed by the next in the cycle."""
    rng, texts = random.Random(0), []
    for _ in range(count):
        word_ids = [rng.randrange(12)]
        while rng.random() < 0.95:
            word_ids.append(
                (word_ids[-1] + 1) % 12 if rng.random() < 0.9 else rng.randrange(12)
            )
        texts.append(" ".join(f"w{word_id}" for word_id in word_ids))
    return texts


def assert_exact_counts(scored_rows, input_rows, is_training_doc):
    tokenized_docs = sorted(
        (doc_id, [*extract_words(text), " "])
        for doc_id, text, *_ in input_rows
        if doc_id is not None
    )
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    for row, (doc_id, tokens) in zip(sorted(scored_rows), tokenized_docs, strict=True):
        n_known = sum(token in counts for token in tokens)
        assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (
            doc_id,
            len(tokens),
            n_known,
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        )
        assert -math.inf < row.score < 0 and row.perplexity == pytest.approx(
            10 ** (-row.score / len(tokens))
        )


def test_array_serialization_round_trip():
    arrays = [
        np.array(values, np.int64)
        for values in ([], [0, 255], [256, 70_000, 3], [2**63 - 1, 0], range(999))
    ]
    np.testing.assert_equal(deserialize_arrays(serialize_arrays(*arrays)), arrays)


def test_sampled_table_counts_match_enumerated_distribution():
    discount, odds, weights = 0.8, 0.7, Counter()

    def enumerate_seatings(table_sizes, weight):
        if sum(table_sizes) == 6:
            weights[len(table_sizes)] += weight
            return
        enumerate_seatings([*table_sizes, 1], weight * odds)
        for i, size in enumerate(table_sizes):
            enumerate_seatings(
                [*table_sizes[:i], size + 1, *table_sizes[i + 1 :]],
                weight * (size - discount),
            )

    enumerate_seatings([1], 1.0)
    samples = PitmanYorLevel(discount, 1).draw_tables(
        np.full(200_000, 6), np.full(200_000, odds), np.random.default_rng(0)
    )
    assert np.bincount(samples)[1:] / len(samples) == pytest.approx(
        [weights[t] / weights.total() for t in range(1, 7)], abs=0.005
    )


@pytest.mark.parametrize("odds", [1e-9, 0.5, 10, 100, 1000, 1e9])
def test_approximate_sampling_matches_exact_sampling_at_threshold(odds):
    level = PitmanYorLevel(0.8, 1)
    rng = np.random.default_rng(0)
    exact, approximate = (
        level.draw_tables(
            np.full(4000, MAX_EXACT_CUSTOMERS + offset), np.full(4000, odds), rng
        )
        for offset in (0, 1)
    )
    assert approximate.min() >= 1 and approximate.max() <= MAX_EXACT_CUSTOMERS + 1
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.1)


def test_next_token_probabilities_sum_to_one(spark):
    # The end token is equally likely after every word, so the text probabilities differ only in their first token.
    # An unseen context backs off to the root distribution, so two unknown words isolate the root probability.
    rows = [(i, f"w{i}") for i in range(1, 6)] + [
        (6, ""),
        (7, ""),
        (8, ""),
        (-1, "new"),
        (-2, "new new"),
    ]
    sampler = SamplerConfig(burn_in=1, samples=1)
    doc_probs = {
        row.doc_id: 10**row.score
        for row in score_documents(
            documents(spark, rows), F.col("doc_id") > 0, sampler
        ).collect()
    }
    root_unknown_prob = doc_probs[-2] / doc_probs[-1]
    discount = sampler.contexts.discount
    strength = sampler.contexts.strength

    def sum_first_token_probs(root_end_prob):
        end_after_word_prob = (1 - discount + (strength + discount) * root_end_prob) / (
            strength + 1
        )
        return (
            doc_probs[6]
            + 5 * doc_probs[1] / end_after_word_prob
            + doc_probs[-1] / root_end_prob
        )

    # In the Chinese restaurant process, the three empty texts occupy 1 to 3 tables, so the root has 11 to 13 customers.
    root_word_probs = [
        (1 - sampler.root.discount) / (sampler.root.strength + customers)
        + root_unknown_prob
        for customers in (11, 12, 13)
    ]
    assert any(
        sum_first_token_probs(1 - 5 * prob - root_unknown_prob) == pytest.approx(1)
        for prob in root_word_probs
    )


def test_held_out_perplexity_approximates_markov_chain_regardless_of_partitioning(
    spark,
):
    docs_df = documents(spark, list(enumerate(generate_markov_texts(1500))))
    is_training = F.col("doc_id") >= 300
    scores_df = score_documents(docs_df, is_training, FAST_SAMPLER)
    model_score, base_score, n_tokens = (
        scores_df.filter("NOT learned")
        .agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens"))
        .first()
    )
    assert (
        1.8 < 10 ** (-model_score / n_tokens) < 2.2
        and 10 ** (-base_score / n_tokens) > 12
    )
    assert_same_rows(
        score_documents(docs_df.repartition(7), is_training, FAST_SAMPLER), scores_df
    )


def test_edge_case_rows(odd_documents):
    actual = score_documents(
        odd_documents, F.nullif(F.col("doc_id"), F.lit(4)) != 6, FAST_SAMPLER
    ).collect()
    assert_exact_counts(actual, EDGE_CASE_ROWS, lambda doc_id: doc_id not in (4, 6))


def test_empty_training_set(spark, no_documents):
    sampler = SamplerConfig(burn_in=0, samples=1)
    assert score_documents(no_documents, F.lit(True), sampler).isEmpty()
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), F.lit(False), sampler
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )


def test_sample_table(spark, sample_dir):
    actual = language_model_scores(spark, sample_dir).collect()
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_exact_counts(
        actual, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
