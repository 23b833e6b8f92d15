"""Test the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from feedwright import cli
from feedwright.jobs.items import uom_sync
from feedwright.registry import JOBS, QUERIES, STREAMS
from tests.inputs import RUN_DATE, NOON, write_inputs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


@pytest.fixture
def folders(tmp_path, target_dir) -> list[str]:
    feed = [{"base_unit": "box"}, {"base_unit": "kg", "master_name": "S2"}]
    return [
        "--input",
        write_inputs(tmp_path / "in", item_feed=feed),
        "--target",
        target_dir,
    ]


def test_list_prints_all_jobs_streams_and_queries(capsys):
    assert cli.main(["list"]) == 0
    listed_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert sorted(listed_names) == sorted([*JOBS, *STREAMS, *QUERIES])
    assert {
        "item_sync",
        "full_master_sync",
        "item_price_stream",
        "foreign_key_check",
    } <= set(listed_names)


def test_run_prints_counters_and_table_reads_result(
    folders, target_dir, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "run",
                "uom_sync",
                *folders,
                "--setup",
                "S2",
                "--run-at",
                "2025-03-03T12:00:00",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"version": 1, "uom_add": 2}

    assert (
        cli.main(
            [
                "table",
                "uom",
                "--target",
                target_dir,
                "--output",
                str(tmp_path / "units"),
            ]
        )
        == 0
    )
    units = pq.read_table(tmp_path / "units").to_pylist()
    assert sorted((unit["uom_name"], unit["creation"]) for unit in units) == [
        ("INQT", NOON),
        ("KG", NOON),
    ]

    cli.main(
        [
            "table",
            "uom",
            "--target",
            target_dir,
            "--where",
            "uom_name > 'J'",
            "--select",
            "lower(uom_name)",
        ]
    )
    stdout = capsys.readouterr().out
    assert "kg" in stdout and "inqt" not in stdout


def test_exports_target_shared_by_backlog_and_stream(
    folders, target_dir, tmp_path, capsys
):
    assert cli.main(["backlog", *folders]) == 0
    assert json.loads(capsys.readouterr().out)["night"] == RUN_DATE.isoformat()
    assert cli.main(["stream", "item_description_stream", *folders]) == 0

    assert (
        cli.main(
            ["export", *folders, "--version", "2", "--output", str(tmp_path / "next")]
        )
        == 0
    )
    lookup_docs = pq.read_table(
        f"{capsys.readouterr().out.strip()}/lookup_docs.parquet"
    )
    assert sorted(lookup_docs["doc_name"].to_pylist()) == ["BOX", "INQT", "KG"]

    assert cli.main(["run", "compact_tables", *folders]) == 0
    assert cli.main(["obsolete", "--target", target_dir, "--keep", "1"]) == 0
    assert f"{target_dir}/tables/item/" in capsys.readouterr().out


def test_query_runs_on_converted_pages(tmp_path, capsys):
    page_dir = tmp_path / "pages" / f"run_date={RUN_DATE}" / "master_name=S1" / "page=1"
    page_dir.mkdir(parents=True)
    (page_dir / "page.json").write_text(
        json.dumps(
            {"ItemsInfo": [{"IdItem": "twice", "Price": 1}, {"IdItem": "twice"}]}
        )
    )
    assert (
        cli.main(
            [
                "convert",
                "item_feed",
                "--pages",
                str(tmp_path / "pages"),
                "--input",
                str(tmp_path / "in"),
            ]
        )
        == 0
    )
    assert (
        cli.main(["query", "item_feed_conflicts", "--input", str(tmp_path / "in")]) == 0
    )
    assert "[price]" in capsys.readouterr().out


def test_pending_run_returns_dedicated_exit_code(spark, folders, target_dir, capsys):
    def interrupt(_: str) -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        uom_sync(spark, folders[1], target_dir, after_stage=interrupt)
    assert cli.main(["run", "uom_sync", *folders]) == cli.RUN_PENDING
    assert "--restart" in capsys.readouterr().err
    assert cli.main(["run", "uom_sync", *folders, "--restart"]) == 0
    assert cli.main(["log", "--target", target_dir]) == 0
    assert capsys.readouterr().out.count("uom_sync") == 2
