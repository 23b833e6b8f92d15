"""Maintenance jobs for a target directory."""

from feedwright.jobs.job import job
from feedwright.jobs.run import Run
from feedwright.sinks import tables


@job
def compact_tables(run: Run) -> None:
    """Compact the tables that contain superseded rows, so that reads are a plain scan with no merge step."""
    for table_name, writes in run.draft.base.tables.items():
        if any(write.supersedes for write in writes[1:]):
            run.rewrite(tables.TABLES_BY_NAME[table_name], rows_rewritten="count(*)")
