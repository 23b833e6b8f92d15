"""Tests for URL filtering by rules, with a trained classifier as the fallback. All URLs are synthetic."""

import random

import numpy as np
import pytest

from feedwright.llm.queries import URL_RULES, read_table, url_verdicts
from feedwright.llm.url_filter import (
    NgramFeatures,
    fit_url_model,
    classify_urls,
    minimise_lbfgs,
    with_host_and_path,
)
from tests.llm.samples import with_conflicting_columns

PAGE = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
SMALL_FEATURES = NgramFeatures(buckets=2048)


def generate_url_rows(seed, count):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name = "".join(rng.choices("abcdefgh", k=6))
        topic = rng.choice(["casino", "garden", "recipes"])
        page = rng.choice(["pills", "about", "news"])
        rows.append(
            (
                f"https://{name}-{topic}.example/{page}/{rng.randrange(999)}",
                topic == "casino" or page == "pills",
            )
        )
    return rows


def test_url_parsing_and_rule_matching_edge_cases(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/es/\n://b": ("net", "/es/\n://b", "net/es/", "block"),
        "x://É.net#/fr/": ("É.net", "", None, "allow"),
        "x://a.net/fr/"
        + "a" * 200_000: ("a.net", "/fr/" + "a" * 200_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    untrained_model = fit_url_model(
        spark.createDataFrame([("x://a/", None)], LABELLED), SMALL_FEATURES
    )
    verdicts_df = classify_urls(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE)),
        URL_RULES,
        untrained_model,
    )
    assert verdicts_df.collect() == [
        (page_id, *expected[url], 0.5) for page_id, url in rows
    ]
    assert classify_urls(spark.createDataFrame([], PAGE), [], untrained_model).isEmpty()


def test_held_out_accuracy(spark):
    labelled_df = spark.createDataFrame(
        [*generate_url_rows(1, 600), (None, False)], LABELLED
    )
    model = fit_url_model(
        with_conflicting_columns(labelled_df),
        SMALL_FEATURES,
        max_examples=400,
        iterations=12,
    )
    held_out_rows = generate_url_rows(2, 300)
    verdicts_df = classify_urls(
        spark.createDataFrame(
            [(i, url) for i, (url, _) in enumerate(held_out_rows)], PAGE
        ),
        [],
        model,
    )
    assert (
        np.mean(
            [
                (row.verdict == "block") == held_out_rows[row.page_id][1]
                for row in verdicts_df.collect()
            ]
        )
        > 0.98
    )


def test_fit_minimises_regularised_logistic_loss(spark):
    labelled_df = spark.createDataFrame(generate_url_rows(3, 40), LABELLED)
    features = NgramFeatures(buckets=64)
    weights = fit_url_model(labelled_df, features, penalty=0.05).weights
    rows = with_host_and_path(labelled_df).select(features(), "blocked").collect()
    design_matrix = np.array(
        [
            [*np.bincount(buckets, minlength=64) / len(buckets) ** 0.5, 1]
            for buckets, _ in rows
        ]
    )
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - [
        blocked for _, blocked in rows
    ]
    assert np.abs(design_matrix.T @ residuals / len(rows) + 0.05 * weights).max() < 1e-4


def test_lbfgs_minimises_ill_conditioned_quadratic():
    scales = np.array([0.1, 1.0, 50.0])
    solution = minimise_lbfgs(
        lambda point: (scales @ (point - 2) ** 2, 2 * scales * (point - 2)),
        np.zeros(3),
        30,
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)


def test_sample_table(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    rows = verdicts_df.collect()
    assert len(rows) == read_table(spark, sample_dir, "pages").count()
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == "block")
                for row in rows
                if row.rule
            ]
        )
        > 0.95
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
