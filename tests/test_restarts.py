"""Run lifecycle tests: the run log, rejection of concurrent runs, and restarts after an interruption at any point."""

from datetime import timedelta

import pytest

from feedwright.jobs import backlog, chains
from feedwright.jobs.job import Job
from feedwright.jobs.run import Options, Run
from feedwright.sinks import tables
from feedwright.sinks.journal import EntryExistsError
from feedwright.sinks.run_log import RunLog, RunPendingError, read_run_log
from feedwright.sinks.table import Table
from feedwright.sinks.target import Target
from tests.compare import assert_same_rows
from tests.inputs import RUN_DATE, NOON, collect_sorted_rows, write_inputs

NUMBERS = Table("numbers", "id bigint", ("id",))
DOUBLES = Table("doubles", "id bigint", ("id",))


def stop(*_: object, **__: object) -> None:
    raise InterruptedError


@pytest.fixture
def calls() -> list[str]:
    return []


@pytest.fixture
def doubling(calls) -> Job:
    """Return a two-stage job whose second stage reads the output of the first."""

    def count(run: Run) -> None:
        calls.append("count")
        run.insert_missing(NUMBERS, run.inputs.spark.range(3), counted="count(*)")

    def double(run: Run) -> None:
        calls.append("double")
        run.replace(
            DOUBLES, run.read(NUMBERS).selectExpr("2 * id AS id"), doubled="sum(id)"
        )

    return Job("doubling", "", (count, double))


def collect_run_log(spark, target_dir) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            read_run_log(Target(spark, target_dir)), "log_id", "is_complete", "is_sync"
        )
    ]


def test_interrupted_run_publishes_nothing_and_blocks_next_run(
    spark, target_dir, doubling
):
    with pytest.raises(InterruptedError):
        doubling(spark, "unused", target_dir, after_stage=stop)
    with pytest.raises(RunPendingError):
        doubling(spark, "unused", target_dir)
    assert Target(spark, target_dir).snapshot().version == 0
    assert collect_run_log(spark, target_dir) == [(False, False)]


def test_restart_closes_interrupted_run_and_reuses_completed_stages(
    spark, target_dir, doubling, calls
):
    with pytest.raises(InterruptedError):
        doubling(spark, "unused", target_dir, after_stage=stop)
    report = doubling(spark, "unused", target_dir, restart=True)
    assert calls == ["count", "double"]
    assert (report.snapshot.version, report.counters) == (
        1,
        {"counted": 3, "doubled": 6},
    )
    assert collect_sorted_rows(report.table(DOUBLES)) == [(0,), (2,), (4,)]
    assert collect_run_log(spark, target_dir) == [(True, False), (True, True)]


@pytest.mark.parametrize(
    "change", [{"run_at": NOON + timedelta(hours=1)}, {"options": Options(setup="S2")}]
)
def test_restart_with_different_parameters_reruns_all_stages(
    spark, target_dir, doubling, calls, change
):
    with pytest.raises(InterruptedError):
        doubling(spark, "unused", target_dir, NOON, after_stage=stop)
    doubling(spark, "unused", target_dir, restart=True, **change)
    assert calls == ["count", "count", "double"]


def test_restart_reruns_all_stages_if_another_job_modified_its_tables(
    spark, target_dir, doubling
):
    with pytest.raises(InterruptedError):
        doubling(spark, "unused", target_dir, after_stage=stop)
    Job("other", "", (lambda run: run.insert(NUMBERS, spark.range(2, 4)),))(
        spark, "unused", target_dir
    )
    report = doubling(spark, "unused", target_dir, restart=True)
    assert collect_sorted_rows(report.table(DOUBLES)) == [(0,), (2,), (4,), (6,)]


def test_run_interrupted_after_publish_is_logged_as_successful(
    spark, target_dir, doubling, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(RunLog, "complete", stop)
        doubling(spark, "unused", target_dir)
    report = doubling(spark, "unused", target_dir, restart=True)
    assert collect_sorted_rows(report.table(NUMBERS)) == [(0,), (1,), (2,)]
    assert collect_run_log(spark, target_dir) == [(True, True), (True, True)]


def test_active_run_is_fenced_off_by_concurrent_restart(spark, target_dir, doubling):
    with pytest.raises(EntryExistsError):
        doubling(
            spark,
            "unused",
            target_dir,
            after_stage=lambda _: doubling(spark, "unused", target_dir, restart=True),
        )
    assert Target(spark, target_dir).snapshot().version == 1


def test_backlog_publishes_each_run_date_exactly_once_despite_interruption(
    spark, tmp_path, target_dir
):
    run_dates = [RUN_DATE + timedelta(days=offset) for offset in range(3)]
    feed_rows = [
        {"run_date": run_date, "id_item": item, "price": str(run_date.day)}
        for run_date in run_dates
        for item in ("always", f"only {run_date.day}")
    ]
    input_dir = write_inputs(
        tmp_path / "in", item_feed=feed_rows, master_setups=[{"price_level": "L"}]
    )
    target = Target(spark, target_dir)

    with pytest.raises(InterruptedError):
        backlog.item_backlog(
            spark,
            input_dir,
            target_dir,
            before_publish=lambda run_date: run_date == run_dates[1] and stop(),
        )
    assert collect_sorted_rows(target.snapshot().read(tables.ITEM), "item_code") == [
        ("always",),
        ("only 3",),
    ]
    assert collect_run_log(spark, target_dir) == [(True, True), (False, False)]
    with pytest.raises(RunPendingError):
        backlog.item_backlog(spark, input_dir, target_dir)

    assert (
        list(backlog.item_backlog(spark, input_dir, target_dir, restart=True))
        == run_dates[1:]
    )
    assert backlog.item_backlog(spark, input_dir, target_dir) == {}
    assert collect_run_log(spark, target_dir) == [
        (True, True),
        (True, False),
        (True, True),
        (True, True),
    ]
    assert [
        snapshot.version for snapshot in backlog.get_published_nights(target).values()
    ] == [1, 2, 3]
    rates = collect_sorted_rows(
        target.snapshot().read(tables.ITEM_PRICE), "item_code", "price_list_rate"
    )
    assert rates == [("always", 5), ("only 3", 3), ("only 4", 4), ("only 5", 5)]


@pytest.mark.parametrize(
    "chain",
    [chains.customer_onboarding, chains.catalog_class_refresh],
    ids=lambda job: job.name,
)
def test_chain_restarted_after_every_stage_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, target_dir, chain
):
    for _ in chain.stages:
        with pytest.raises(InterruptedError):
            chain(spark, odd_dir, target_dir, NOON, restart=True, after_stage=stop)
        assert Target(spark, target_dir).snapshot().version == 0
    restarted = chain(spark, odd_dir, target_dir, NOON, restart=True)

    baseline = chain(spark, odd_dir, str(tmp_path / "undisturbed"), NOON)
    assert restarted.counters == baseline.counters
    assert restarted.snapshot.tables.keys() == baseline.snapshot.tables.keys()
    for table in map(tables.TABLES_BY_NAME.get, baseline.snapshot.tables):
        assert_same_rows(restarted.annotated(table), baseline.annotated(table))
