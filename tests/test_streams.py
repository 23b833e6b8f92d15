"""Check that streaming results are independent of micro-batch boundaries, restarts and replays."""

import os
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from feedwright.jobs import customers as customer_jobs
from feedwright.jobs import items as item_jobs
from feedwright.jobs.discounts import level_sync
from feedwright.jobs.run import Options
from feedwright.operators import ordering
from feedwright.queries.expected import load_expected_sql
from feedwright.queries.streams import customer_shipping_stream, item_price_stream
from feedwright.registry import QUERIES, STREAMS
from feedwright.sinks import tables
from feedwright.sinks.target import Draft, Target
from feedwright.sources.inputs import Inputs
from feedwright.streaming.responses import response_health_stream
from feedwright.streaming.stream import ScopeChangedError
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inputs import (
    make_lookup_doc,
    append_input_file,
    make_response,
    collect_sorted_rows,
    write_inputs,
)

PAGE_COUNT = 3
# For each stream, the equivalent batch job and the tables that must match its output over the full input.
EQUIVALENT_BATCH_JOBS = {
    "item_insert_stream": (
        item_jobs.item_sync,
        ["item", "uom_conversion", "item_quarantine"],
    ),
    "item_price_stream": (item_jobs.item_sync, ["item_price", "item_quarantine"]),
    "customer_insert_stream": (
        customer_jobs.customer_sync,
        [
            "customer",
            "customer_group",
            "address",
            "contact",
            "contact_email",
            "link",
            "customer_quarantine",
        ],
    ),
    "level_upsert_stream": (
        level_sync,
        ["discount_level", "level_group", "level_quarantine"],
    ),
}


def stop(*_: object) -> None:
    raise InterruptedError("stopped by the test")


@pytest.fixture(autouse=True)
def small_batches_on_large_tables(monkeypatch):
    """Force each micro-batch to read only its own keys from the target tables, as it does when they are large."""
    monkeypatch.setattr("feedwright.jobs.run.has_small_sources", lambda _: False)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_result_is_unaffected_by_late_rows_restart_and_batch_replay(
    spark, odd_rows, tmp_path, target_dir, name
):
    stream = STREAMS[name]
    first_page, *later_pages = (
        odd_rows[stream.source][page::PAGE_COUNT] for page in range(PAGE_COUNT)
    )
    input_dir = write_inputs(tmp_path / "in", **odd_rows | {stream.source: first_page})

    # The first batch is published but not committed to the checkpoint, so Spark replays it.
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream.start(spark, input_dir, target_dir, after_batch=stop).awaitTermination()
    for page in later_pages:
        append_input_file(input_dir, stream.source, page)
    stream.start(spark, input_dir, target_dir, max_bytes_per_batch=1).awaitTermination()

    stream_snapshot = Target(spark, target_dir).snapshot()
    assert stream_snapshot.version == PAGE_COUNT
    assert_matches_sql(
        QUERIES[name](spark, input_dir, target_dir), load_expected_sql(name), input_dir
    )
    if name in EQUIVALENT_BATCH_JOBS:
        job, table_names = EQUIVALENT_BATCH_JOBS[name]
        batch_report = job.trial(spark, input_dir)
        for table in map(tables.TABLES_BY_NAME.get, table_names):
            columns = table.column_names
            assert_same_rows(
                stream_snapshot.read(table).select(*columns),
                batch_report.table(table).select(*columns),
            )


def test_late_shipping_rows_extend_and_split_streaks(spark, tmp_path, target_dir):
    input_dir = write_inputs(
        tmp_path / "in",
        customer_master=[{"customer_number": number} for number in "ABC"],
        lookup_docs=[make_lookup_doc("Shipping Type", "AIR")],
    )

    def ingest_and_collect_streaks(customer_by_seq: dict[int, str]) -> list[tuple]:
        rows = [
            {"feed_seq": seq, "customer_number": customer, "shipping_method": "AIR"}
            for seq, customer in customer_by_seq.items()
        ]
        append_input_file(input_dir, "shipping_feed", rows)
        shipping_df = customer_shipping_stream(spark, input_dir, target_dir)
        return collect_sorted_rows(
            shipping_df,
            "customer_number",
            "first_seq",
            "last_seq",
            "size(shipping_methods)",
        )

    assert ingest_and_collect_streaks({1: "C", 2: "C", 20: "A", 30: "A"}) == [
        ("A", 20, 30, 2),
        ("C", 1, 2, 2),
    ]
    assert ingest_and_collect_streaks({35: "ghost"}) == [
        ("A", 20, 30, 2),
        ("C", 1, 2, 2),
    ]
    assert ingest_and_collect_streaks({40: "A"}) == [("A", 20, 40, 3), ("C", 1, 2, 2)]
    assert ingest_and_collect_streaks({10: "A"}) == [("A", 10, 40, 4), ("C", 1, 2, 2)]
    assert ingest_and_collect_streaks({25: "B"}) == [
        ("A", 30, 40, 2),
        ("B", 25, 25, 1),
        ("C", 1, 2, 2),
    ]


def test_random_late_shipping_rows_match_full_recompute(
    spark, tmp_path, target_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "FIRST_CELL_WIDTH", 16)
    rng = random.Random(2)
    customers = [f"C{number}" for number in range(150)]
    feed_customers = [
        customer
        for customer in rng.choices(customers, k=400)
        for _ in range(rng.randint(1, 4))
    ]
    master_data = {
        "customer_master": [{"customer_number": number} for number in customers]
    }
    input_dir = write_inputs(
        tmp_path / "in",
        lookup_docs=[make_lookup_doc("Shipping Type", "AIR")],
        **master_data,
    )
    late_rows = [
        (2 * index + 1, rng.choice([feed_customers[index], "C1"]))
        for index in rng.sample(range(len(feed_customers)), 24)
    ]
    for rows in (
        [(2 * index, customer) for index, customer in enumerate(feed_customers)],
        late_rows[:12],
        late_rows[12:],
    ):
        append_input_file(
            input_dir,
            "shipping_feed",
            [
                {"feed_seq": seq, "customer_number": customer, "shipping_method": "AIR"}
                for seq, customer in rows
            ],
        )
        shipping_df = customer_shipping_stream(spark, input_dir, target_dir)
    assert_matches_sql(
        shipping_df, load_expected_sql("customer_shipping_stream"), input_dir
    )


def test_late_row_selects_only_adjacent_streaks(spark):
    df = spark.range(1_000_000).selectExpr(
        "id AS seq", "IF(id BETWEEN 500000 AND 509999, -1, id DIV 3) AS owner"
    )
    adjacent_df = ordering.select_adjacent_streaks(
        df, spark.sql("SELECT 5000L AS seq"), "owner", "seq", [0, 999_999]
    )
    assert collect_sorted_rows(adjacent_df, "min(seq)", "max(seq)") == [(3072, 6143)]
    adjacent_df = ordering.select_adjacent_streaks(
        df, spark.sql("SELECT 505000L AS seq"), "owner", "seq", [0, 999_999]
    )
    assert (
        adjacent_df.filter("owner = -1").count() == 10_000
        and adjacent_df.count() < 50_000
    )


def test_filtered_stream_rejects_filter_changes_to_prevent_data_loss(
    spark, tmp_path, target_dir
):
    input_dir = write_inputs(
        tmp_path / "in",
        erp_responses=[
            make_response("stock", {}, master_name=name) for name in ("S1", "S2")
        ],
    )
    response_health_stream(spark, input_dir, target_dir, Options(setup="S1"))
    for options in (Options(setup="S2"), Options()):
        with pytest.raises(ScopeChangedError, match="S1"):
            response_health_stream(spark, input_dir, target_dir, options)
    assert (
        response_health_stream(
            spark, input_dir, target_dir, Options(setup="S1", user="someone")
        ).version
        == 1
    )


@pytest.mark.parametrize(
    ("name", "endpoint"),
    [("level_upsert_stream", "levels"), ("stock_level_stream", "stock")],
)
def test_endpoint_filter_is_pushed_down(spark, tmp_path, target_dir, name, endpoint):
    query = STREAMS[name].start(
        spark,
        write_inputs(tmp_path / "in", erp_responses=[make_response("config", {})]),
        target_dir,
    )
    query.awaitTermination()
    assert f"EqualTo(endpoint,{endpoint})" in query._jsq.explainInternal(False)


def test_file_with_old_modification_time_is_processed(spark, tmp_path, target_dir):
    input_dir = write_inputs(
        tmp_path / "in", erp_responses=[make_response("stock", {})]
    )
    response_health_stream(spark, input_dir, target_dir)
    append_input_file(
        input_dir, "erp_responses", [make_response("stock", {}, response_id=2)]
    )
    os.utime(Path(input_dir) / "erp_responses.parquet" / "part-1.parquet", (1, 1))
    assert collect_sorted_rows(
        response_health_stream(spark, input_dir, target_dir).read(
            tables.RESPONSE_HEALTH
        ),
        "calls",
    ) == [(2,)]


def test_reads_feed_partitioned_by_run_date(spark, odd_dir, tmp_path):
    input_dir = shutil.copytree(
        odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns("item_feed.parquet")
    )
    Inputs(spark, odd_dir).item_feed.write.parquet(
        f"{input_dir}/item_feed.parquet", partitionBy="run_date"
    )
    assert_matches_sql(
        item_price_stream(spark, str(input_dir)),
        load_expected_sql("item_price_stream"),
        odd_dir,
    )


def test_written_but_unpublished_batch_is_counted_exactly_once(
    spark, tmp_path, target_dir, monkeypatch
):
    input_dir = write_inputs(
        tmp_path / "in", erp_responses=[make_response("stock", {})]
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patched.setattr(Draft, "publish", stop)
        response_health_stream(spark, input_dir, target_dir)
    assert collect_sorted_rows(
        response_health_stream(spark, input_dir, target_dir).read(
            tables.RESPONSE_HEALTH
        ),
        "calls",
    ) == [(1,)]


def test_stream_fails_when_checkpoint_is_lost(spark, tmp_path, target_dir):
    input_dir = write_inputs(
        tmp_path / "in", erp_responses=[make_response("stock", {})]
    )
    response_health_stream(spark, input_dir, target_dir)
    shutil.rmtree(Path(target_dir) / "checkpoints")
    with pytest.raises(StreamingQueryException, match="CheckpointLostError"):
        response_health_stream(spark, input_dir, target_dir)


def test_stream_fails_when_input_table_is_missing(spark, tmp_path, target_dir):
    with pytest.raises(AnalysisException, match="erp_responses"):
        response_health_stream(spark, str(tmp_path), target_dir)
