"""Test that sketches stay within their error bounds and the item classifier beats chance on held-out items."""

import hashlib
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedwright.jobs.classify import item_class_scoring, item_class_training
from feedwright.jobs.items import item_insert
from feedwright.queries import feeds
from feedwright.queries.discounts import item_class_prediction
from feedwright.queries.expected import with_shared_views
from feedwright.sinks import tables
from tests.compare import run_reference_sql
from tests.inputs import append_input_file, collect_sorted_rows, write_inputs

FEED_KEYS = {
    "item": "id_item",
    "customer": "customer_number",
    "shipping": "customer_number",
}


@pytest.fixture(scope="module", params=["sample", "odd", "borderline", "empty"])
def data_dir(request, spark, test_data, odd_dir, tmp_path_factory) -> str:
    if request.param in ("sample", "odd"):
        return odd_dir if request.param == "odd" else str(test_data / "sf0.1")
    input_dir = write_inputs(tmp_path_factory.mktemp(request.param))
    if request.param == "borderline":
        # One key has exactly 1% of the rows, and the key cardinality far exceeds the sketch's counter capacity.
        ids = (
            ["just hot"] * 500
            + ["lukewarm"] * 249
            + [f"item {number}" for number in range(49_251)]
        )
        random.Random(4).shuffle(ids)
        for page in range(5):
            append_input_file(
                input_dir,
                "item_feed",
                [
                    {"feed_seq": seq, "id_item": ids[seq]}
                    for seq in range(page, len(ids), 5)
                ],
            )
        append_input_file(
            input_dir,
            "customer_feed",
            [{"customer_number": ""}, {"customer_number": None}],
        )
    return input_dir


def read_rows(data_dir: str | Path, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = {
        (feed, run_date): counts
        for feed, run_date, *counts in collect_sorted_rows(
            feeds.approx_feed_key_counts(spark, data_dir)
        )
    }
    for feed in ("item", "customer"):
        rows = read_rows(data_dir, f"{feed}_feed", "run_date", FEED_KEYS[feed])
        for run_date, row_count in Counter(day for day, _ in rows).items():
            daily_keys = {key for day, key in rows if key and day == run_date}
            cumulative_keys = {key for day, key in rows if key and day <= run_date}
            expected = [
                row_count,
                pytest.approx(len(daily_keys), rel=0.05),
                pytest.approx(len(cumulative_keys), rel=0.05),
            ]
            assert estimates.pop((feed, run_date)) == expected
    assert not estimates


def test_approx_quantiles_are_observed_rates_within_rank_error(spark, data_dir):
    sql = "SELECT price_list, run_date, list(rate ORDER BY rate) FROM price_offers GROUP BY ALL"
    offers = [
        tuple(row.values())
        for row in run_reference_sql(with_shared_views(sql), data_dir).to_pylist()
    ]
    estimates = {
        (price_list, run_date): stats
        for price_list, run_date, *stats in collect_sorted_rows(
            feeds.approx_price_quantiles(spark, data_dir)
        )
    }
    for price_list, run_date, rates in offers:
        count, non_positive_count, *quantiles = estimates.pop((price_list, run_date))
        assert (count, non_positive_count) == (len(rates), bisect_right(rates, 0))
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert quantile in rates
            assert bisect_left(rates, quantile) <= (probability + 0.01) * count + 1
            assert bisect_right(rates, quantile) >= (probability - 0.01) * count - 1
    assert not estimates


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    hot_keys = collect_sorted_rows(feeds.hot_feed_keys(spark, data_dir))
    for feed, column in FEED_KEYS.items():
        counts = Counter(
            key for (key,) in read_rows(data_dir, f"{feed}_feed", column) if key
        )
        total = counts.total()
        estimates = {
            key: estimate for feed_name, key, estimate in hot_keys if feed_name == feed
        }
        assert set(estimates) >= {
            key for key, count in counts.items() if 100 * count >= total
        }
        for key, estimate in estimates.items():
            assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_classifier_meets_minimum_accuracy_on_held_out_items(spark, test_data):
    class_by_item = dict(
        read_rows(test_data / "sf0.1", "item_master", "item_code", "item_class")
    )
    report = item_class_training.trial(spark, str(test_data / "sf0.1"))
    predictions = collect_sorted_rows(report.table(tables.CLASS_PREDICTION))

    def get_split(code: str) -> str:
        is_held_out = hashlib.sha1(code.encode()).hexdigest()[0] in "012"
        return (
            "unlabelled"
            if not class_by_item[code]
            else "test" if is_held_out else "train"
        )

    assert [(code, split) for code, split, _, _ in predictions] == [
        (code, get_split(code)) for code in sorted(class_by_item)
    ]
    train_classes = {
        class_by_item[code] for code in class_by_item if get_split(code) == "train"
    }
    assert all(
        predicted in train_classes and 0 <= confidence <= 1
        for _, _, predicted, confidence in predictions
    )
    hits = [
        predicted == class_by_item[code]
        for code, split, predicted, _ in predictions
        if split == "test"
    ]
    assert sum(hits) >= 0.3 * len(hits)
    assert (report.counters["test_hits"], report.counters["test_rows"]) == (
        sum(hits),
        len(hits),
    )


def test_published_model_scores_items_inserted_after_training(
    spark, tmp_path, target_dir
):
    text_by_class = {"ROSE": "red rose with thorns", "VASE": "tall glass vase"}
    stored_items = [
        {
            "item_code": f"{item_class}{number}",
            "item_class": item_class,
            "item_name": text,
        }
        for item_class, text in text_by_class.items()
        for number in range(10)
    ]
    feed = [{"id_item": "new", "description": "Small VASE of unknown make"}]
    input_dir = write_inputs(tmp_path / "in", item_master=stored_items, item_feed=feed)
    item_class_training(spark, input_dir, target_dir)
    item_insert(spark, input_dir, target_dir)

    predictions_df = item_class_scoring(spark, input_dir, target_dir).table(
        tables.CLASS_PREDICTION
    )
    assert collect_sorted_rows(
        predictions_df.filter("item_code = 'new'"), "split_name", "predicted_class"
    ) == [("unlabelled", "VASE")]


@pytest.mark.parametrize(
    ("item_class", "prediction"), [(None, (None, None)), ("K", ("K", 1.0))]
)
def test_prediction_handles_missing_text_and_labels(
    spark, tmp_path, item_class, prediction
):
    stored_items = [{"item_code": code, "item_class": item_class} for code in "ABC"]
    predictions_df = item_class_prediction(
        spark, write_inputs(tmp_path, item_master=stored_items)
    )
    assert (
        collect_sorted_rows(predictions_df, "predicted_class", "confidence")
        == [prediction] * 3
    )


def test_rare_tokens_affect_prediction_when_model_size_is_capped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedwright.plans.class_model.MAX_WEIGHTS", 2 * 64)
    common_words = " ".join(f"word{number}" for number in range(100))
    class_by_item = {
        f"{label}{number}": label for label in ("rose", "vase") for number in range(16)
    }
    stored_items = [
        {"item_code": code, "item_class": label, "item_name": f"{common_words} {label}"}
        for code, label in class_by_item.items()
    ]
    predictions_df = item_class_prediction(
        spark, write_inputs(tmp_path, item_master=stored_items)
    )
    assert (
        dict(collect_sorted_rows(predictions_df, "item_code", "predicted_class"))
        == class_by_item
    )
