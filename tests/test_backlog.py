"""Test that the backlog shares scans across run dates while each run publishes only its own changes."""

from datetime import timedelta

import pytest

from feedwright.jobs import backlog
from feedwright.operators.skew import is_skew_free
from feedwright.sinks import tables
from feedwright.sinks.target import Snapshot
from tests.inputs import (
    RUN_DATE,
    append_input_file,
    collect_sorted_rows,
    table,
    write_inputs,
)
from tests.scale import session_settings
from tests.scans import recorded_scans

RUN_DATES = [RUN_DATE, RUN_DATE + timedelta(days=1)]
SETUPS = table("master_name price_level", ("S1", "L"), ("S2", "M"))
FEED_COLUMNS = "run_date master_name id_item base_unit warehouse price"


@pytest.fixture(autouse=True)
def large_tables(spark, monkeypatch):
    monkeypatch.setattr("feedwright.operators.lookup.can_broadcast", lambda df: True)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_inserted_lookup_keys(report) -> list[list[str]]:
    lookup_tables = (tables.UOM, tables.ITEM_GROUP, tables.PRICE_LIST)
    return [
        [name for (name,) in collect_sorted_rows(report.changes(lookup), *lookup.key)]
        for lookup in lookup_tables
    ]


def test_scans_lookup_keys_and_hot_items_once_for_all_run_dates(
    spark, tmp_path, target_dir
):
    feed = table(
        FEED_COLUMNS,
        (RUN_DATES[0], "S1", "a", "kg", None, "1"),
        (RUN_DATES[0], "S1", "a", "KG", "", "2"),
        (RUN_DATES[0], None, "", None, "North", "3"),
        (RUN_DATES[1], "S2", None, "box", "South", None),
        (RUN_DATES[1], "S1", "a", "", "North", "4"),
        (None, "S1", "b", "undated", "Undated", "5"),
    )
    stored_prices = table("price_name item_code price_list", ("p", "a", "L"))
    input_dir = write_inputs(
        tmp_path / "in", item_feed=feed, item_prices=stored_prices, master_setups=SETUPS
    )
    with recorded_scans() as scans:
        reports = backlog.item_backlog(spark, input_dir, target_dir)

    assert {
        run_date: get_inserted_lookup_keys(report)
        for run_date, report in reports.items()
    } == {
        RUN_DATES[0]: [["INQT", "KG"], ["North"], ["L", "L EUR", "L USD"]],
        RUN_DATES[1]: [["BOX"], ["South"], ["M", "M EUR", "M USD"]],
    }
    assert collect_sorted_rows(
        reports[RUN_DATES[1]].table(tables.ITEM_PRICE), "price_name", "price_list_rate"
    ) == [("p", 4)]
    assert sum("item_feed.parquet" in scan.paths for scan in scans) == 1 + 2 * len(
        RUN_DATES
    )
    assert (
        sum(
            "/item_price" in scan.paths and scan.columns == ["item_code"]
            for scan in scans
        )
        == 1
    )


def test_inserts_lookup_keys_from_file_arriving_during_backlog(
    spark, tmp_path, target_dir
):
    feed = [{"run_date": run_date, "id_item": "a"} for run_date in RUN_DATES]
    input_dir = write_inputs(tmp_path / "in", item_feed=feed, master_setups=SETUPS)
    late_rows = table(
        f"feed_seq {FEED_COLUMNS}", (3, RUN_DATES[1], "S2", "b", "box", "South", "1")
    )

    reports = backlog.item_backlog(
        spark,
        input_dir,
        target_dir,
        before_publish=lambda run_date: run_date == RUN_DATES[0]
        and append_input_file(input_dir, "item_feed", late_rows),
    )
    assert get_inserted_lookup_keys(reports[RUN_DATES[1]]) == [
        ["BOX"],
        ["South"],
        ["M", "M EUR", "M USD"],
    ]


def test_skewed_prices_are_not_partitioned_by_item(
    spark, tmp_path, target_dir, monkeypatch
):
    stored_prices = [
        {"price_name": f"p{number}", "item_code": "hot", "price_list": "L"}
        for number in range(2_000)
    ]
    feed = [{"id_item": "hot", "price": "7"}]
    input_dir = write_inputs(
        tmp_path / "in", item_feed=feed, item_prices=stored_prices, master_setups=SETUPS
    )
    monkeypatch.setattr(
        Snapshot,
        "read_by",
        lambda *_: pytest.fail("The prices were partitioned by item."),
    )
    assert backlog.item_backlog(spark, input_dir, target_dir)[RUN_DATE].counters[
        "item_price_update"
    ] == len(stored_prices)


def test_skew_check_accounts_for_growth_factor(spark):
    keys_df = spark.range(100_000).selectExpr("IF(id % 100 = 0, 0, id) AS key")
    assert is_skew_free(keys_df) and not is_skew_free(keys_df, growth=8)
    assert is_skew_free(spark.range(100_000), growth=8)
