"""Test that a large price table is shuffled once per nightly run, plus once to count the rows of all its versions."""

import re
from datetime import timedelta

import pytest

from feedwright.jobs import backlog
from feedwright.jobs.run import Run
from feedwright.operators import sizing
from feedwright.operators.skew import is_skew_free
from feedwright.sinks import tables
from feedwright.sinks import target as targets
from feedwright.sinks.target import Target
from tests.compare import assert_same_rows
from tests.inputs import RUN_DATE, NOON, collect_sorted_rows, write_inputs
from tests.scale import session_settings

RUN_DATES = [RUN_DATE + timedelta(days=day) for day in range(3)]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    daily_rates_by_item = {
        "twice": "232",
        "steady": "111",
        "unpriced": "445",
        "new": "677",
        "late": "xx8",
    }
    feed = [
        {"run_date": run_date, "id_item": item, "price": daily_rates[day]}
        for day, run_date in enumerate(RUN_DATES)
        for item, daily_rates in daily_rates_by_item.items()
    ]
    existing_rates = [
        ("twice", 1.0),
        ("twice", 2.0),
        ("steady", 1.0),
        ("unpriced", None),
        ("unfed", 9.0),
    ]
    existing_prices = [
        {
            "price_name": f"p{index}",
            "item_code": item,
            "price_list": "L",
            "price_list_rate": rate,
        }
        for index, (item, rate) in enumerate(existing_rates)
    ]
    return write_inputs(
        tmp_path / "in",
        item_feed=feed,
        item_prices=existing_prices,
        master_setups=[{"price_level": "L"}],
    )


def test_each_run_shuffles_existing_prices_once_without_sorting(
    spark, folder, target_dir, monkeypatch
):
    plans, original_share = [], Run.share

    def share_and_capture_plan(run, df, **kwargs):
        shared_df = original_share(run, df, **kwargs)
        if "old_rate" in shared_df.columns:
            cached_data = (
                spark._jsparkSession.sharedState()
                .cacheManager()
                .lookupCachedData(shared_df._jdf)
                .get()
            )
            plans.append(
                cached_data.cachedRepresentation()
                .cachedPlan()
                .executedPlan()
                .toString()
            )
        return shared_df

    monkeypatch.setattr(Run, "share", share_and_capture_plan)
    monkeypatch.setattr("feedwright.operators.lookup.can_broadcast", lambda df: True)
    with session_settings(spark, NO_BROADCAST_CONF):
        backlog.item_backlog(spark, folder, target_dir, NOON)

    assert len(plans) == len(RUN_DATES)
    for plan in plans:
        join_match = re.search(r"Join .*RightOuter.*", plan)
        existing_prices_plan = plan[
            join_match.end() : plan.index("FileScan", join_match.end())
        ]
        assert (
            existing_prices_plan.count("Exchange") == 1
            and "Sort" not in existing_prices_plan
        )
    snapshot = Target(spark, target_dir).snapshot()
    rates = collect_sorted_rows(
        snapshot.read(tables.ITEM_PRICE), "item_code", "price_list_rate"
    )
    assert rates == [
        ("late", 8),
        ("new", 7),
        ("steady", 1),
        ("twice", 2),
        ("twice", 2),
        ("unfed", 9),
        ("unpriced", 5),
    ]
    changes = collect_sorted_rows(
        snapshot.changes(tables.ITEM_PRICE), "item_code", "old_rate"
    )
    assert changes == [("late", None), ("twice", 3), ("twice", 3), ("unpriced", 4)]
    assert_same_rows(
        snapshot.read_by(tables.ITEM_PRICE, "item_code", 3),
        snapshot.read(tables.ITEM_PRICE),
    )


@pytest.mark.parametrize("merge_after", [2, 16])
def test_published_row_counts_match_per_version_reads(
    spark, folder, target_dir, monkeypatch, merge_after
):
    monkeypatch.setattr(targets, "MAX_SUPERSEDING_WRITES", merge_after)
    backlog.item_backlog(spark, folder, target_dir)
    target = Target(spark, target_dir)
    versions = backlog.get_published_nights(target)
    read_counts = [
        (run_date, version.read(tables.ITEM_PRICE).count())
        for run_date, version in versions.items()
    ]
    assert (
        collect_sorted_rows(backlog.get_published_row_counts(target, tables.ITEM_PRICE))
        == read_counts
        == list(zip(RUN_DATES, [6, 6, 7]))
    )


def test_row_counts_are_empty_without_published_runs(spark, target_dir):
    assert backlog.get_published_row_counts(
        Target(spark, target_dir), tables.ITEM
    ).isEmpty()


def test_keys_are_skew_free_unless_one_is_hot(spark):
    assert is_skew_free(spark.range(50_000)) and is_skew_free(spark.range(0))
    assert not is_skew_free(
        spark.range(50_000).selectExpr("IF(id % 10 = 0, NULL, id) AS key")
    )


def test_partition_count_scales_with_largest_source(spark):
    large_df = spark.range(100 * sizing.SOURCE_BYTES_PER_PARTITION // 8)
    assert (
        sizing.estimate_partition_count(spark.range(5)),
        sizing.estimate_partition_count(spark.range(5), large_df),
    ) == (8, 100)
