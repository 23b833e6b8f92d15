"""Publishing tests: snapshot reads after appends, upserts and deletes, and with concurrent or failed runs."""

import random
import shutil
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedwright.jobs.run import Options, Run
from feedwright.scratch import new_scratch_path, scratch_scope, written_out
from feedwright.sinks import target as target_module
from feedwright.sinks.journal import EntryExistsError, Journal
from feedwright.sinks.table import Table
from feedwright.sinks.target import ConcurrentChangeError, Draft, Target
from feedwright.sources.inputs import Inputs
from tests.inputs import NOON, collect_sorted_rows
from tests.scans import recorded_scans

SCORES = Table("scores", "id int, score int", ("id",))
PARTITIONED_TABLE = Table("other", "id int, score int", ("id",), partition_by=("id",))


@pytest.fixture
def target(spark, target_dir) -> Target:
    return Target(spark, target_dir)


def create_draft(target: Target, *changes: tuple[str, Table, dict[int, int]]) -> Draft:
    """Return a draft with the given changes written but not published."""
    draft = Draft(target.snapshot())
    with Run(Inputs(target.spark, "unused"), draft, NOON, Options()) as run:
        for method, table, scores in changes:
            values = ", ".join(map(str, scores.items()))
            getattr(run, method)(
                table,
                target.spark.sql(f"SELECT * FROM VALUES {values} AS t(id, score)"),
            )
        run.settle()
    return draft


def test_journal_finds_last_entry_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    for number in range(1, 11):
        assert journal.last_number() == number - 1
        journal.write(number, {"text": f"año {number}"})
    with pytest.raises(EntryExistsError):
        journal.write(4, {})
    assert journal.read(4) == {"text": "año 4"}


def test_every_version_matches_in_memory_reference(target, monkeypatch):
    monkeypatch.setattr(target_module, "MAX_SUPERSEDING_WRITES", 3)
    rng, states = random.Random(5), [{}]
    for step, method in enumerate(
        ["upsert", "insert", "delete", "upsert", "delete", "upsert", "insert", "upsert"]
        * 2
    ):
        ids = rng.sample(
            [id_ for id_ in range(12) if method != "insert" or id_ not in states[-1]]
            + [100 + step],
            2,
        )
        scores = dict.fromkeys(ids, step)
        create_draft(target, (method, SCORES, scores)).publish()
        unchanged = {id_: score for id_, score in states[-1].items() if id_ not in ids}
        states.append(unchanged if method == "delete" else unchanged | scores)

    for version, state in enumerate(states):
        assert collect_sorted_rows(target.snapshot(version).read(SCORES)) == sorted(
            state.items()
        )
    assert len(target.snapshot().tables[SCORES.name]) <= 6


def test_read_by_key_scans_once_and_handles_null_and_duplicate_keys(
    spark, target, as_if_large
):
    draft = Draft(target.snapshot())
    with Run(Inputs(spark, "unused"), draft, NOON, Options()) as run:
        for write, values in (
            (run.insert, "(1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (NULL, 1)"),
            (run.upsert, "(2, 2), (2, NULL), (5, 2), (NULL, 2)"),
            (run.delete, "(3, 3), (3, 3), (4, 3), (6, 3), (NULL, 3)"),
            (run.insert, "(4, 4)"),
        ):
            write(SCORES, spark.sql(f"SELECT * FROM VALUES {values} AS t(id, score)"))
        run.settle()
    snapshot = draft.publish()

    with recorded_scans() as scans:
        snapshot.read_by_key(SCORES).collect()
    assert len(scans) == 1
    expected = [(None, 1), (None, 2), (1, 1), (1, 1), (2, None), (2, 2), (4, 4), (5, 2)]
    assert (
        collect_sorted_rows(snapshot.read_by_key(SCORES))
        == collect_sorted_rows(snapshot.read(SCORES))
        == expected
    )
    assert snapshot.read_by_key(PARTITIONED_TABLE).isEmpty()


def test_retained_versions_are_readable_after_deleting_obsolete_folders(target):
    for score in range(3):
        create_draft(
            target,
            ("replace", SCORES, {1: score}),
            ("insert", PARTITIONED_TABLE, {score: score}),
        ).publish()
    (obsolete_dir,) = target.obsolete_folders(keep_versions=2)
    shutil.rmtree(obsolete_dir)
    assert [
        collect_sorted_rows(target.snapshot(version).read(SCORES)) for version in (2, 3)
    ] == [[(1, 1)], [(1, 2)]]
    assert collect_sorted_rows(target.snapshot().read(PARTITIONED_TABLE)) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_snapshot_identifies_rows_changed_in_its_version(target):
    create_draft(target, ("insert", SCORES, {1: 1, 2: 2})).publish()
    snapshot = create_draft(target, ("upsert", SCORES, {2: 20, 3: 30})).publish()
    assert collect_sorted_rows(snapshot.changes(SCORES)) == [(2, 20), (3, 30)]
    assert collect_sorted_rows(snapshot.annotated(SCORES)) == [
        (1, 1, False),
        (2, 20, True),
        (3, 30, True),
    ]


def test_writes_are_not_visible_until_published(target):
    draft = create_draft(
        target, ("insert", SCORES, {1: 1}), ("insert", PARTITIONED_TABLE, {2: 2})
    )
    assert target.snapshot().tables == {}
    draft.publish()
    assert [
        collect_sorted_rows(target.snapshot().read(table))
        for table in (SCORES, PARTITIONED_TABLE)
    ] == [[(1, 1)], [(2, 2)]]


def test_failed_write_fails_stage_and_cancels_other_spark_jobs(spark, target):
    failing_df = spark.range(3).withColumn(
        "score", F.expr("IF(id = 2, raise_error('disk on fire'), 0)")
    )
    slow_df = spark.range(0, 3_000, 1, 1).filter(
        "reflect('java.lang.Thread', 'sleep', 100L) IS NOT NULL"
    )
    start = time.monotonic()
    with pytest.raises(Exception, match="disk on fire"):
        with Run(
            Inputs(spark, "unused"), Draft(target.snapshot()), NOON, Options()
        ) as run:
            run.count(slow_df, slept="count(*)")
            while not spark.sparkContext.statusTracker().getActiveJobsIds():
                time.sleep(0.05)
            run.insert(SCORES, failing_df, rows="count(*)")
            run.settle()
    assert time.monotonic() - start < 120


def test_concurrent_runs_conflict_only_on_shared_tables(target):
    first_draft = create_draft(target, ("insert", SCORES, {1: 1}))
    unrelated_draft = create_draft(target, ("insert", PARTITIONED_TABLE, {2: 2}))
    conflicting_draft = create_draft(target, ("insert", SCORES, {1: 9}))
    first_draft.publish()
    unrelated_draft.publish()
    with pytest.raises(ConcurrentChangeError, match="scores"):
        conflicting_draft.publish()
    assert [
        collect_sorted_rows(target.snapshot().read(table))
        for table in (SCORES, PARTITIONED_TABLE)
    ] == [[(1, 1)], [(2, 2)]]


def test_key_filtered_run_reads_only_its_keys_but_compacts_whole_table(
    spark, target, monkeypatch
):
    monkeypatch.setattr("feedwright.jobs.run.has_small_sources", lambda _: False)
    monkeypatch.setattr(target_module, "MAX_SUPERSEDING_WRITES", 2)
    create_draft(target, ("upsert", SCORES, {1: 1, 2: 2, 3: 3})).publish()
    create_draft(target, ("upsert", SCORES, {1: 10, 3: 30})).publish()
    draft = Draft(target.snapshot())
    with Run(Inputs(spark, "unused"), draft, NOON, Options()) as run:
        run.focus_on(spark.sql("SELECT 1 AS id"), SCORES)
        run.upsert(SCORES, run.read(SCORES).withColumn("score", F.col("score") + 1))
        run.settle()
    assert collect_sorted_rows(draft.publish().read(SCORES)) == [
        (1, 11),
        (2, 2),
        (3, 30),
    ]


def publish_large_table(target: Target) -> None:
    draft = Draft(target.snapshot())
    with Run(Inputs(target.spark, "unused"), draft, NOON, Options()) as run:
        df = target.spark.range(1_500_000).selectExpr(
            "id * 7919 % 1500000 AS id", "hash(id) AS score"
        )
        run.focus_on(df.select("id"), SCORES)
        run.upsert(SCORES, df)
        run.settle()
    draft.publish()


def test_key_lookup_scans_small_fraction_of_large_table(spark, target, monkeypatch):
    monkeypatch.setattr("feedwright.jobs.run.has_small_sources", lambda _: False)
    publish_large_table(target)
    with Run(Inputs(spark, "unused"), Draft(target.snapshot()), NOON, Options()) as run:
        run.focus_on(spark.range(0, 1_500_000, 150_000), SCORES)
        df = run.read(SCORES)
        assert len(df.collect()) == 10
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 250_000


def test_small_batches_do_not_rewrite_base_files(target):
    publish_large_table(target)
    (base_write,) = target.snapshot().tables[SCORES.name]
    expected = dict(
        collect_sorted_rows(target.snapshot().read(SCORES).filter("id < 30"))
    )
    for step in range(40):
        method, scores = "delete" if step % 3 == 0 else "upsert", {step * 7 % 23: step}
        snapshot = create_draft(target, (method, SCORES, scores)).publish()
        expected = {
            id_: score
            for id_, score in (expected | scores).items()
            if method == "upsert" or id_ not in scores
        }
        assert (
            snapshot.tables[SCORES.name][0] == base_write
            and len(snapshot.tables[SCORES.name]) < 20
        )
        if step in (16, 29):
            assert collect_sorted_rows(snapshot.changes(SCORES)) == list(scores.items())
    assert collect_sorted_rows(snapshot.read(SCORES).filter("id < 30")) == sorted(
        expected.items()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(written_out(spark.range(3), "outer"))
    with scratch_scope(spark):
        inner_file = get_first_input_file(written_out(spark.range(3), "inner"))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.parent.exists()


def test_scratch_path_on_cluster_uses_and_requires_checkpoint_dir():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert Path(
        new_scratch_path(
            make_cluster_session({"spark.checkpoint.dir": "/shared/"}), "step"
        )
    ).parent == Path("/shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "step")
