"""Row numbers, lag values, streaks and ordered lists over sequences too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.operators.lookup import lookup
from feedwright.operators.sizing import has_small_sources
from feedwright.operators.skew import build_hot_key_slice_expr, get_slice_count
from feedwright.operators.totals import aggregate_by_keys

SAMPLES_PER_RANGE = 32
FIRST_CELL_WIDTH = 1024
MAX_CELLS = 64


def quantile_range_id(rows: DataFrame, order: str) -> Column:
    """Return an expression that assigns the ``order`` column to numbered ranges of roughly equal size.

    The boundaries are quantiles of ``rows``, so gaps and clusters in the sequence do not cause skew. As in Spark's
    range partitioning, they are estimated from a few samples per range, which affects only how balanced the ranges
    are. The boundaries are then fixed and also valid for any subset of ``rows``, so pass the DataFrame that is
    cheapest to compute.
    """
    row_count = rows.count()
    range_count = get_slice_count(rows.sparkSession, row_count)
    if range_count == 1:
        return F.lit(0)
    sample_df = (
        rows.select(order)
        .dropna()
        .sample(min(SAMPLES_PER_RANGE * range_count / row_count, 1.0), seed=0)
    )
    samples = sorted(value for (value,) in sample_df.collect())
    boundaries = sorted(set(samples[:: max(len(samples) // range_count, 1)]))

    # Binary search for the number of boundaries at or below the value.
    def search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.col(order) >= F.get(F.lit(boundaries), index + stride - 1), index + stride
        ).otherwise(index)

    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return (
        F.aggregate(F.lit(strides), F.lit(0), search_step) if boundaries else F.lit(0)
    )


def skewed_group_range_id(
    rows: DataFrame, group_keys: Sequence[str], order: str
) -> Column | None:
    """Return a ``quantile_range_id`` expression that is null outside skewed groups, or None if no group is skewed."""
    hot_key_slices = (
        None
        if has_small_sources(rows)
        else build_hot_key_slice_expr(rows.select(*group_keys))
    )
    if hot_key_slices is None:
        return None
    is_hot = hot_key_slices.isNotNull()
    return F.when(is_hot, quantile_range_id(rows.filter(is_hot), order))


def with_group_positions(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: str,
    range_id: Column | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position``, its ``group_size``, and ``previous_<name>`` for each ``carry`` column.

    Equivalent to ``row_number``, ``count`` and ``lag``, but scales to groups of any size. Rows are windowed by
    group and range, and a second window over one summary row per range supplies each range's row offset and
    preceding values. A group without a ``range_id`` is processed as one window partition. ``order`` must be unique
    within a group, and ``group_keys`` must not be null.
    """
    range_keys = [*group_keys, "_range"]
    ranged_df = rows.withColumn(
        "_range", F.expr("int(NULL)") if range_id is None else range_id
    )
    last_values = {name: f"max_by({name}, {order})" for name in carry}
    summaries_df = aggregate_by_keys(
        ranged_df.filter("_range IS NOT NULL"),
        range_keys,
        _rows="count(*)",
        **last_values,
    )
    summary_window = Window.partitionBy(*group_keys).orderBy("_range")
    offsets_df = summaries_df.select(
        *range_keys,
        (F.sum("_rows").over(summary_window) - F.col("_rows")).alias("_rows_before"),
        F.sum("_rows").over(Window.partitionBy(*group_keys)).alias("group_size"),
        *(F.lag(name).over(summary_window).alias(f"previous_{name}") for name in carry),
    )

    range_window = Window.partitionBy(*range_keys)
    ordered_window = range_window.orderBy(order)
    row_number = F.row_number().over(ordered_window)
    new_cols = {
        "position": F.expr("coalesce(_rows_before, 0)") + row_number,
        "group_size": F.coalesce("group_size", F.count("*").over(range_window)),
    }
    for name in carry:
        lag_col = f"previous_{name}"
        new_cols[lag_col] = F.when(row_number == 1, F.col(lag_col)).otherwise(
            F.lag(name).over(ordered_window)
        )
    return (
        ranged_df.join(offsets_df, range_keys, "left")
        .withColumns(new_cols)
        .drop("_range", "_rows_before")
    )


def get_last_streak_rows(ordered_df: DataFrame, key: str) -> DataFrame:
    """Return each key's last streak (run of consecutive rows).

    ``ordered_df`` must be the output of ``with_group_positions`` for a single group, with ``key`` in ``carry``.
    Adds ``idx``, the row's 1-based position in the streak, and ``streaks``, the key's number of streaks.
    """
    starts_df = ordered_df.filter(f"NOT {key} <=> previous_{key}")
    last_starts_df = aggregate_by_keys(
        starts_df, [key], streaks="count(*)", _start="max(position)"
    )
    return (
        lookup(ordered_df, last_starts_df, [key], spread_by="position", how="inner")
        .filter("position >= _start")
        .withColumn("idx", F.expr("position - _start + 1"))
        .drop("_start")
    )


def select_adjacent_streaks(
    rows: DataFrame, incoming_df: DataFrame, key: str, order: str, bounds: Sequence[int]
) -> DataFrame:
    """Return a subset of ``rows`` that covers the complete ``key`` streaks on both sides of every incoming position.

    The integer column ``order``, whose minimum and maximum are ``bounds``, is bucketed into fixed-width cells. Cells
    with incoming rows and their neighbours are selected using range predicates that are pushed down to the scan.
    Cells are widened until at most ``MAX_CELLS`` have incoming rows and every neighbour contains a key change or an
    end of the sequence.
    """

    def build_range_predicate(cells: set[int]) -> str:
        ranges = (
            (max(cell * width, bounds[0]), min((cell + 1) * width - 1, bounds[1]))
            for cell in sorted(cells)
        )
        return (
            " OR ".join(
                f"{order} BETWEEN {low} AND {high}"
                for low, high in ranges
                if low <= high
            )
            or "false"
        )

    width = FIRST_CELL_WIDTH
    while width <= (bounds[1] - bounds[0]) // 2:
        cell_expr = F.shiftright(order, width.bit_length() - 1)
        cells = {
            cell
            for (cell,) in incoming_df.select(cell_expr)
            .distinct()
            .limit(MAX_CELLS + 1)
            .collect()
        }
        if len(cells) <= MAX_CELLS:
            neighbours = {cell + offset for cell in cells for offset in (-1, 1)} - cells
            cells_to_check = {
                cell - 1 for cell in cells if cell - 1 > bounds[0] // width
            }
            cells_to_check = (
                cells_to_check
                | {cell + 1 for cell in cells if cell + 1 < bounds[1] // width}
            ) - cells
            key_counts_df = (
                rows.filter(build_range_predicate(cells_to_check))
                .groupBy(cell_expr)
                .agg(F.count_distinct(key).alias("keys"))
            )
            if key_counts_df.filter("keys > 1").count() == len(cells_to_check):
                return rows.filter(build_range_predicate(cells | neighbours))
        width *= 16
    return rows


def collect_ordered_batches(
    ordered_df: DataFrame, group_keys: Sequence[str], value: str, size: int
) -> DataFrame:
    """Split each group into ``batch`` arrays of at most ``size`` values, numbered by ``batch_no``.

    ``ordered_df`` must be the output of ``with_group_positions``.
    """
    if size < 1:
        raise ValueError("A batch must hold at least one value.")
    numbered_df = ordered_df.withColumn(
        "batch_no", F.expr(f"CAST((position - 1) DIV {size} + 1 AS INT)")
    )
    return aggregate_by_keys(
        numbered_df,
        [*group_keys, "batch_no"],
        batch=_sorted_list_sql(value, "position"),
    )


def collect_ordered_lists(
    rows: DataFrame, key: str, order: str, value: str, **aggregates: str
) -> DataFrame:
    """Collect the ``value`` expression into one ``list`` per key, sorted by ``order``.

    Use this when the result has to be a single value. A skewed group is sorted in parallel by range, so its final
    task only concatenates the partial lists. ``aggregates`` maps extra columns to ``"min"``, ``"max"`` or ``"sum"``.
    """
    agg_exprs = {name: f"{agg_func}({name})" for name, agg_func in aggregates.items()}
    range_id = skewed_group_range_id(rows, [key], order)
    if range_id is None:
        return aggregate_by_keys(
            rows, [key], list=_sorted_list_sql(value, order), **agg_exprs
        )
    partial_df = aggregate_by_keys(
        rows.withColumn("_range", range_id),
        [key, "_range"],
        list=_sorted_list_sql(value, order),
        **agg_exprs,
    )
    return aggregate_by_keys(
        partial_df,
        [key],
        list=f"flatten({_sorted_list_sql('list', '_range')})",
        **agg_exprs,
    )


def _sorted_list_sql(value: str, order: str) -> str:
    return f"sort_array(collect_list(struct({order}, {value} AS entry))).entry"
