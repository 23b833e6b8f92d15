"""Registry of all jobs, streams and queries by name, used by the CLI."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs.backlog import item_night
from feedwright.jobs.job import Job
from feedwright.streaming.stream import Stream


def _iter_public_members(package: str) -> Iterator[object]:
    for module in pkgutil.iter_modules(
        import_module(package).__path__, prefix=f"{package}."
    ):
        yield from (
            member
            for name, member in vars(import_module(module.name)).items()
            if not name.startswith("_")
        )


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]


# Exclude item_night: it is only run by the backlog job, which processes the nightly runs in order.
JOBS = {
    job.name: job
    for job in _iter_public_members("feedwright.jobs")
    if isinstance(job, Job) and job is not item_night
}
STREAMS = {
    stream.name: stream
    for stream in _iter_public_members("feedwright.streaming")
    if isinstance(stream, Stream)
}
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in _iter_public_members("feedwright.queries")
    if _is_query(query)
}
