"""Test the generic operators against equivalent plain Spark or Python implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators import children, keys
from feedwright.operators.asof import as_of_join
from feedwright.operators.dedupe import keep_first_per_key, keep_last_per_key
from feedwright.operators.lookup import lookup
from feedwright.operators.merge import filter_superseding_rows
from feedwright.operators.ordering import (
    quantile_range_id,
    skewed_group_range_id,
    collect_ordered_batches,
    with_group_positions,
    get_last_streak_rows,
    collect_ordered_lists,
)
from feedwright.operators.skew import build_hot_key_slice_expr
from tests.compare import assert_same_rows
from tests.inputs import collect_sorted_rows
from tests.scale import session_settings

ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END"
    return spark.range(ROW_COUNT).selectExpr("id", f"{key_expr} AS key")


def largest_task_share(df: DataFrame, *columns: str) -> float:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            df.select(F.spark_partition_id(), *columns).toArrow().column(0).to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "x", None), ("a", -1, None, "y"), ("a", 0, "m", "m")],
        "key string, seq int, one string, two string",
    )
    assert collect_sorted_rows(
        keep_first_per_key(df, ["key"], ["seq"], copies="count(*)")
    ) == [("a", -1, None, "y", 3)]
    assert collect_sorted_rows(keep_last_per_key(df, ["key"], ["seq"])) == [
        ("a", 2, "x", None)
    ]
    assert collect_sorted_rows(
        keep_last_per_key(df.select("key", "seq"), ["key"], ["seq"])
    ) == [("a", 2)]


def test_classifies_keys_as_new_existing_blank_or_duplicate(spark):
    feed_df = spark.createDataFrame(
        [("a",), ("a",), ("A",), ("b",), ("",), (None,)], "key string"
    )
    existing_df = spark.createDataFrame(
        [("a",), ("a",), ("z",), ("",), (None,)], "key string"
    )
    assert collect_sorted_rows(keys.find_new_keys(feed_df, existing_df, "key")) == [
        ("A",),
        ("b",),
    ]
    assert collect_sorted_rows(
        keys.find_existing_keys(feed_df, existing_df, "key")
    ) == [("a",)]
    assert collect_sorted_rows(
        keys.count_keys_by_status(feed_df, existing_df, "key")
    ) == [(6, 2, 1, 1, 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "right"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("4", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], spread_by="id", how=how).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_large
):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    assert largest_task_share(skewed.join(lookup_df, "key", "left"), "value") > 1 / 3
    assert (
        largest_task_share(lookup(skewed, lookup_df, ["key"], spread_by="id"), "value")
        < 1 / 4
    )


def test_evenly_distributed_keys_are_not_salted(spark, as_if_large):
    assert (
        build_hot_key_slice_expr(spark.range(ROW_COUNT).selectExpr("id % 100 AS key"))
        is None
    )


@pytest.mark.parametrize("only_hot_groups", [False, True])
def test_group_positions_match_window_over_whole_group(
    spark, as_if_large, only_hot_groups
):
    rng = random.Random(1)
    seq_values = {
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *range(-200, 200),
        *(rng.getrandbits(62) for _ in range(400)),
    }
    group_keys = ["hot"] * 60 + [str(number) for number in range(60)]
    df = spark.createDataFrame(
        [
            (rng.choice(group_keys), seq, rng.choice(["x", "y", None]))
            for seq in seq_values
        ],
        "key string, seq bigint, value string",
    )
    range_id = (
        skewed_group_range_id(df, ["key"], "seq")
        if only_hot_groups
        else quantile_range_id(df, "seq")
    )
    ordered_df = with_group_positions(df, ["key"], "seq", range_id, carry=["value"])

    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("seq")
    expected_df = df.select(
        "seq",
        F.row_number().over(ordered_window),
        F.lag("value").over(ordered_window),
        F.count("*").over(group_window),
    )
    assert_same_rows(
        ordered_df.select("seq", "position", "previous_value", "group_size"),
        expected_df,
    )


def test_group_positions_spread_large_group_across_partitions(spark, as_if_large):
    df = spark.range(ROW_COUNT).selectExpr("id >= 0 AS key", "id * id * id AS seq")
    ordered_df = with_group_positions(df, ["key"], "seq", quantile_range_id(df, "seq"))
    assert largest_task_share(ordered_df, "position") < 1 / 3


def test_last_streak_rows_match_python_reference(spark, as_if_large):
    rng = random.Random(2)
    owners = [
        owner for _ in range(60) for owner in rng.choice("ABC") * rng.randint(1, 6)
    ] + ["D"] * 100
    df = spark.createDataFrame(
        [(True, 3 * seq, owner) for seq, owner in enumerate(owners)],
        "all boolean, seq int, owner string",
    )
    ordered_df = with_group_positions(
        df, ["all"], "seq", quantile_range_id(df, "seq"), carry=["owner"]
    )

    streaks_by_owner: dict[str, list[list[int]]] = {}
    for owner, streak in groupby(range(len(owners)), key=owners.__getitem__):
        streaks_by_owner.setdefault(owner, []).append(list(streak))
    assert collect_sorted_rows(
        get_last_streak_rows(ordered_df, "owner"), "owner", "idx", "seq", "streaks"
    ) == sorted(
        (owner, idx, 3 * seq, len(streaks))
        for owner, streaks in streaks_by_owner.items()
        for idx, seq in enumerate(streaks[-1], 1)
    )


def test_batches_preserve_order_and_only_last_is_partial(spark):
    df = spark.range(7).selectExpr("id >= 0 AS key", "-id AS seq", "id")
    ordered_df = with_group_positions(df, ["key"], "seq", quantile_range_id(df, "seq"))
    batches_df = collect_ordered_batches(ordered_df, ["key"], "id", 3)
    assert collect_sorted_rows(batches_df, "batch_no", "batch") == [
        (1, [6, 5, 4]),
        (2, [3, 2, 1]),
        (3, [0]),
    ]
    with pytest.raises(ValueError):
        collect_ordered_batches(ordered_df, ["key"], "id", 0)


def test_hot_key_partial_lists_are_merged_in_code_point_order(spark, as_if_large):
    words_by_key = {
        "hot": ["", "it's", "ｚ", "🌹", "Z", *map(str, range(900))],
        "cold": ["b", "a"],
    }
    df = spark.createDataFrame(
        [(key, word, 1) for key in words_by_key for word in words_by_key[key]],
        ["key", "word", "copies"],
    )
    lists_df = collect_ordered_lists(df, "key", "word", "word", copies="sum")
    assert collect_sorted_rows(lists_df) == [
        (key, sorted(words_by_key[key]), len(words_by_key[key]))
        for key in ("cold", "hot")
    ]


def test_as_of_join_selects_latest_version_on_or_before_date(spark):
    versions_df = spark.createDataFrame(
        [
            ("a", 2, "S1", 10),
            ("a", 2, "S2", 11),
            ("a", 5, "S1", None),
            ("a", 6, "S1", 12),
            (None, 1, "S1", 13),
        ],
        "key string, day int, source string, value int",
    )
    lookup_keys = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", 4),
        ("a", 5),
        ("a", 9),
        ("b", 9),
        (None, 9),
    ]
    df = spark.createDataFrame(
        [(row_id, *lookup_key) for row_id, lookup_key in enumerate(lookup_keys)],
        "id int, key string, day int",
    )
    joined_df = as_of_join(
        df, versions_df, ["key"], "day", tie_break="source", spread_by="id"
    )
    assert [value for _, value in collect_sorted_rows(joined_df, "id", "value")] == [
        None,
        11,
        11,
        11,
        None,
        12,
        None,
        None,
    ]


def test_arrays_round_trip_through_child_rows(spark):
    parents_df = spark.createDataFrame(
        [("a", ["z", None, "z", "b"]), ("b", []), ("c", None)],
        "key string, values array<string>",
    )
    children_df = children.child_rows(parents_df, ["key"], "values", "entry AS value")
    nested_df = children.with_child_list(
        parents_df.select("key"), children_df, "key", "values", "value"
    )
    assert collect_sorted_rows(nested_df) == [
        ("a", ["z", None, "z", "b"]),
        ("b", []),
        ("c", []),
    ]
    assert collect_sorted_rows(
        children.find_surplus_children(
            children_df, children_df.filter("idx < 3"), "key"
        ),
        "idx",
    ) == [(3,), (4,)]


def test_only_higher_rank_supersedes_applied_row(spark):
    applied_df = spark.createDataFrame(
        [("older", 1), ("same", 5), ("newer", 9)], "key string, seq int"
    )
    incoming_df = spark.createDataFrame(
        [(key, 5) for key in ("older", "same", "newer", "unseen")],
        "key string, seq int",
    )
    assert collect_sorted_rows(
        filter_superseding_rows(incoming_df, applied_df, ["key"], ["seq"])
    ) == [("older", 5, True), ("unseen", 5, False)]
