"""As-of (point-in-time) join: match each row with the version that was in effect on its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.lookup import lookup
from feedwright.operators.totals import union_all


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *,
    tie_break: str,
    spread_by: str
) -> DataFrame:
    """Join each row to the latest version of its key on or before ``date_col``, with nulls if there is none.

    A key may have a few versions on the same date, in which case the greatest ``tie_break`` wins. Each distinct
    key and date is resolved once, in a window whose size depends on the number of dates rather than the number
    of rows, so neither a hot key nor a long history causes row explosion.
    """
    join_keys = [*keys, date_col]
    version_struct = F.struct(
        *(name for name in versions_df.columns if name not in {*join_keys, tie_break})
    )
    key_dates_df = df.select(*join_keys).dropna().distinct()
    timeline_df = union_all(
        [
            key_dates_df,
            versions_df.select(*join_keys, tie_break, version_struct.alias("_version")),
        ]
    )
    date_window = Window.partitionBy(*keys).orderBy(
        date_col, F.expr("_version IS NULL"), tie_break
    )
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    resolved_df = (
        timeline_df.withColumn(
            "_answer", F.last("_version", ignorenulls=True).over(running_window)
        )
        .filter("_version IS NULL AND _answer IS NOT NULL")
        .select(*join_keys, "_answer.*")
    )
    return lookup(df, resolved_df, join_keys, spread_by=spread_by)
