"""Check that every query with an exact result matches its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from feedwright.queries.expected import load_expected_sql
from feedwright.registry import QUERIES
from tests.compare import assert_matches_sql
from tests.inputs import write_inputs
from tests.scale import large_data_paths

EXACT_QUERIES = sorted(name for name in QUERIES if load_expected_sql(name))


@pytest.fixture(scope="module", params=["sample", "odd_as_if_large", "empty"])
def comparisons(
    request, spark, test_data, odd_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield a comparison future for each selected query. They run concurrently, since planning dominates their runtime."""
    data_dir = {
        "sample": str(test_data / "sf0.01"),
        "odd_as_if_large": odd_dir,
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }[request.param]
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_its_sql"
    )
    selected_queries = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_expected_sql(name), data_dir
        )

    with (
        large_data_paths(spark) if request.param == "odd_as_if_large" else nullcontext()
    ):
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(compare, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_its_sql(comparisons, name):
    comparisons[name].result()


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    assert set(QUERIES) - set(EXACT_QUERIES) == {
        "approx_feed_key_counts",
        "approx_price_quantiles",
        "customer_duplicate_clusters",
        "full_master_sync",
        "hot_feed_keys",
        "item_class_prediction",
    }
