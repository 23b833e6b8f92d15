"""The command line: ``python -m feedwright <command>``, or ``spark-submit`` with the package's main file."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs.backlog import item_backlog
from feedwright.jobs.export import export_master_data
from feedwright.jobs.ingest import convert_pages
from feedwright.jobs.quotes import quote_orders
from feedwright.jobs.run import Options
from feedwright.registry import JOBS, QUERIES, STREAMS
from feedwright.session import build_session
from feedwright.sinks import tables
from feedwright.sinks.run_log import RunPendingError, read_run_log
from feedwright.sinks.target import Target
from feedwright.sources.inputs import Inputs
from feedwright.sources.record_lists import PAGED_FEEDS

# The exit status by which a scheduler can tell a refused start from a failure.
RUN_PENDING = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command, and return the exit status."""
    args = _build_parser().parse_args(arguments)
    try:
        args.command(args)
    except RunPendingError as error:
        print(
            f"{error} If it has stopped, start again with --restart.", file=sys.stderr
        )
        return RUN_PENDING
    return 0


def _list(_: argparse.Namespace) -> None:
    """List all jobs, streams and queries with their purposes."""
    sections = {
        "Jobs": {name: job.purpose for name, job in JOBS.items()},
        "Streams": {name: stream.purpose for name, stream in STREAMS.items()},
        "Queries": {name: inspect.getdoc(query) for name, query in QUERIES.items()},
    }
    for title, purposes in sections.items():
        print(f"{title}:")
        for name, purpose in sorted(purposes.items()):
            print(f"  {name:<30} {purpose.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job, publish its tables and print its counters."""
    report = JOBS[args.name](
        _create_spark_session(args),
        args.input,
        args.target,
        args.run_at,
        _build_options(args),
        restart=args.restart,
    )
    print(json.dumps({"version": report.snapshot.version, **report.counters}))


def _backlog(args: argparse.Namespace) -> None:
    """Apply the item feed's unpublished nights, one version per night."""
    reports = item_backlog(
        _create_spark_session(args),
        args.input,
        args.target,
        args.run_at,
        _build_options(args),
        restart=args.restart,
    )
    for night, report in reports.items():
        print(
            json.dumps(
                {
                    "night": night.isoformat(),
                    "version": report.snapshot.version,
                    **report.counters,
                }
            )
        )


def _stream(args: argparse.Namespace) -> None:
    """Apply newly landed files, once or at an interval."""
    STREAMS[args.name].start(
        _create_spark_session(args),
        args.input,
        args.target,
        _build_options(args),
        every=args.every,
    ).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Compute a report, or try a job out without touching any target."""
    _write_or_show(
        QUERIES[args.name](_create_spark_session(args), args.input), args.output
    )


def _table(args: argparse.Namespace) -> None:
    """Read a published table, or some of its rows and columns."""
    rows = (
        Target(_create_spark_session(args), args.target)
        .snapshot(args.version)
        .read(tables.TABLES_BY_NAME[args.name])
    )
    _write_or_show(rows.filter(args.where).selectExpr(*args.select), args.output)


def _log(args: argparse.Namespace) -> None:
    """Read the log of a target's runs, newest first."""
    _write_or_show(
        read_run_log(Target(_create_spark_session(args), args.target)).orderBy(
            "sync_date", ascending=False
        ),
        args.output,
    )


def _convert(args: argparse.Namespace) -> None:
    """Turn a feed's JSON pages into a table of an input folder."""
    convert_pages(
        _create_spark_session(args),
        args.name,
        args.pages,
        args.input,
        _build_options(args),
    )


def _export(args: argparse.Namespace) -> None:
    """Export the synced master data in the layout of the stored tables, and print the new export's folder."""
    spark = _create_spark_session(args)
    print(
        export_master_data(
            Target(spark, args.target).snapshot(args.version),
            Inputs(spark, args.input),
            args.output,
        )
    )


def _quote(args: argparse.Namespace) -> None:
    """Check, price and stock the input folder's order lines against the published master data."""
    inputs = Inputs(_create_spark_session(args), args.input)
    snapshot = Target(inputs.spark, args.target).snapshot(args.version)
    _write_or_show(quote_orders(snapshot, inputs, inputs.order_lines), args.output)


def _obsolete(args: argparse.Namespace) -> None:
    """Print the folders that the newest versions no longer need."""
    for folder in Target(_create_spark_session(args), args.target).obsolete_folders(
        args.keep
    ):
        print(folder)


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _build_options(args: argparse.Namespace) -> Options:
    given = {field.name: getattr(args, field.name) for field in fields(Options)}
    return Options(
        **{name: value for name, value in given.items() if value is not None}
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedwright", description="Sync a storefront's master data with ERP feeds."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *folders: str, names: Iterable[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        if names:
            added.add_argument("name", choices=sorted(names), metavar="name")
        for folder in folders:
            added.add_argument(
                f"--{folder}", required=True, help=f"the {folder} folder"
            )
        return added

    add(_list)
    run = add(_run, "input", "target", names=JOBS)
    backlog = add(_backlog, "input", "target")
    stream = add(_stream, "input", "target", names=STREAMS)
    query = add(_query, "input", names=QUERIES)
    table = add(_table, "target", names=tables.TABLES_BY_NAME)
    log = add(_log, "target")
    convert = add(_convert, "pages", "input", names=PAGED_FEEDS)
    export = add(_export, "input", "target", "output")
    quote = add(_quote, "input", "target")
    obsolete = add(_obsolete, "target")

    for command in (run, backlog, stream, convert):
        _add_options(command)
    for command in (run, backlog):
        command.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            help="the run timestamp, by default now",
        )
        command.add_argument(
            "--restart",
            action="store_true",
            help="take over from a run that has stopped",
        )
    for command in (query, table, log, quote):
        command.add_argument(
            "--output",
            help="write all rows to this new folder instead of showing the first ones",
        )
    for command in (table, export, quote):
        command.add_argument(
            "--version", type=int, help="an earlier version of the target"
        )
    table.add_argument(
        "--where", default="true", help="an SQL condition that the rows must meet"
    )
    table.add_argument(
        "--select",
        nargs="+",
        default=["*"],
        help="the columns or SQL expressions to return",
    )
    stream.add_argument(
        "--every",
        help="keep running, and look for new files this often, such as '5 minutes'",
    )
    obsolete.add_argument(
        "--keep", type=int, default=10, help="how many versions must stay readable"
    )
    return parser


def _add_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--setup", help="use only the feed rows of this setup")
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first night of the nightly feeds to use",
    )
    command.add_argument(
        "--until",
        type=date.fromisoformat,
        help="the last night of the nightly feeds to use",
    )
    command.add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        help="leave out what has landed since",
    )
    command.add_argument(
        "--pages-dir",
        help="ingest the JSON files in <folder>/<feed> instead of feed_pages",
    )
    command.add_argument(
        "--from-pages",
        action="store_true",
        help="sync customers or methods from ingested pages",
    )
    command.add_argument("--user", help="the owner of inserted rows")
    command.add_argument(
        "--address-suffix", help="how the names of generated addresses end"
    )
    command.add_argument(
        "--contact-suffix", help="how the names of generated contacts end"
    )
    command.add_argument(
        "--strict-classes",
        action="store_true",
        help="a class row without a group blocks all classes",
    )
