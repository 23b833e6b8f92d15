"""Physical plan tests: filter pushdown, column pruning, shuffle counts and operators to avoid."""

import re

import pytest
from pyspark.sql import DataFrame

from feedwright.jobs import items as item_jobs
from feedwright.jobs import outputs
from feedwright.jobs.run import Run
from feedwright.plans import catalog, customers, items, prices, stock
from feedwright.queries import feeds, shipping, storefront
from feedwright.sinks import tables
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import STOCK
from feedwright.sources.responses import get_usable_responses
from tests.inputs import RUN_DATE, collect_sorted_rows, write_inputs
from tests.scale import session_settings


@pytest.fixture
def inputs(spark, odd_dir) -> Inputs:
    return Inputs(spark, odd_dir)


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_setup_and_date_filters_are_pushed_down_and_text_columns_are_pruned(
    spark, odd_dir
):
    filtered_inputs = Inputs(spark, odd_dir, setup="S1", since=RUN_DATE)
    plan = get_physical_plan(
        prices.select_run_offers(
            filtered_inputs.item_feed, filtered_inputs.master_setups
        )
    )
    assert (
        "EqualTo(master_name,S1)" in plan
        and f"GreaterThanOrEqual(run_date,{RUN_DATE})" in plan
    )
    assert "description" not in plan


def test_run_offers_use_partial_hash_aggregation_before_shuffle(inputs):
    plan = get_physical_plan(
        prices.select_run_offers(inputs.item_feed, inputs.master_setups)
    )
    assert "partial_min_by" in plan and "Sort" not in plan


def test_price_history_shuffles_twice(inputs):
    plan = get_physical_plan(
        prices.price_history(
            prices.select_run_offers(inputs.item_feed, inputs.master_setups)
        )
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_new_item_text_columns_are_not_shuffled(inputs):
    plan = get_physical_plan(
        items.select_new_item_sources(inputs.item_feed, inputs.item_master)
    )
    assert "full_description" not in plan[plan.index("Exchange") :]


def test_deduplication_does_not_shuffle_text_or_address_columns(inputs):
    item_plan = get_physical_plan(
        items.get_texts_at_positions(
            inputs.item_feed, items.find_latest_positions(inputs.item_feed)
        )
    )
    assert "description" not in item_plan[item_plan.index("Exchange") :]
    customer_plan = get_physical_plan(
        customers.select_new_customer_sources(
            inputs.customer_feed, inputs.customer_master
        )
    )
    assert (
        "address1" not in customer_plan[customer_plan.index("Exchange") :]
        and "Sort" not in customer_plan
    )


def test_winning_offers_are_selected_without_sorting(inputs):
    plan = get_physical_plan(
        prices.select_winning_offers(
            prices.build_run_summary(inputs.item_feed), inputs.master_setups
        )
    )
    assert "description" not in plan and not re.search(
        r"SortAggregate|Sort \[item_code", plan
    )


@pytest.mark.parametrize(
    "job", [item_jobs.item_sync, item_jobs.nightly_item_sync], ids=lambda job: job.name
)
def test_item_sync_scans_feed_three_times_and_text_columns_once(
    spark, odd_dir, monkeypatch, job
):
    scan_schemas = []

    def spy_on(method: str, df_arg_index: int) -> None:
        original = getattr(Run, method)

        def wrapper(run, *args, **kwargs):
            leaves = (
                args[df_arg_index]
                .select("*")
                ._jdf.queryExecution()
                .sparkPlan()
                .collectLeaves()
            )
            leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
            parquet_scans = (
                leaf
                for leaf in leaf_nodes
                if leaf.nodeName().startswith("Scan parquet")
            )
            scan_schemas.extend(
                leaf.requiredSchema().simpleString()
                for leaf in parquet_scans
                if "item_feed" in leaf.relation().inputFiles()[0]
            )
            return original(run, *args, **kwargs)

        monkeypatch.setattr(Run, method, wrapper)

    for method, df_arg_index in (("share", 0), ("count", 0), ("_write", 2)):
        spy_on(method, df_arg_index)
    job.trial(spark, odd_dir)
    assert sorted("description" in schema for schema in scan_schemas) == [
        False,
        False,
        True,
    ]


def test_price_list_catalog_read_uses_partition_pruning(spark, tmp_path):
    price_lists = ["A USD", "A_USD", "花", "草", ""]
    price_rows = [
        {
            "price_name": name,
            "item_code": "a",
            "price_list": name,
            "price_list_rate": 1.0,
        }
        for name in price_lists
    ]
    input_dir = write_inputs(
        tmp_path, item_master=[{"item_code": "a"}], item_prices=price_rows
    )
    catalog_df = outputs.storefront_catalog.trial(spark, input_dir).table(
        tables.CATALOG
    )
    assert len(set(collect_sorted_rows(catalog_df, "list_folder"))) == len(price_lists)
    assert collect_sorted_rows(
        catalog.read_price_list_catalog(catalog_df, "A USD"), "price_list"
    ) == [("A USD",)]
    assert re.search(
        r"PartitionFilters: \[[^]]*= A_USD-",
        get_physical_plan(catalog.read_price_list_catalog(catalog_df, "A USD")),
    )


def test_response_body_is_parsed_with_schema_once(inputs):
    plan = get_physical_plan(
        STOCK.unwrap(get_usable_responses(inputs.erp_responses, STOCK)).filter(
            "quantity <> ''"
        )
    )
    assert plan.count("StructField(QuantityDis") == 1
    assert "EqualTo(endpoint,stock)" in plan


def test_stock_check_aggregation_reuses_deduplication_shuffle(inputs):
    assert (
        get_physical_plan(stock.aggregate_stock_checks(inputs.erp_responses)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.delisted_items,
        shipping.shipping_error_messages,
        shipping.shipping_sync_counters,
        storefront.order_line_feed_price,
        storefront.order_line_net_price,
    ],
    ids=lambda query: query.__name__,
)
def test_large_inputs_avoid_cross_joins_broadcasts_python_udfs_and_unpartitioned_windows(
    spark, odd_dir, as_if_large, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|BroadcastExchange", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_with_stock_enriches_items_by_custom_join_key(spark):
    stock_df = spark.sql(
        "SELECT 'a' AS item_code, 5D AS quantity, 2D AS quantity_dis, timestamp(NULL) AS checked_at"
    )
    cart_df = spark.sql(
        "SELECT * FROM VALUES ('a', 0D), ('a', NULL), ('b', NULL) AS t(name, quantity)"
    )
    enriched_rows = collect_sorted_rows(
        stock.with_stock(cart_df, stock_df, key="name"),
        "name",
        "quantity",
        "quantity_dis",
    )
    assert enriched_rows == [("a", 0, 2), ("a", 5, 2), ("b", 0, 0)]
