"""Graph reachability using iterative joins. The number of iterations is logarithmic in the longest path length.

Each iteration is checkpointed to the shared scratch directory, which truncates the lineage and survives executor loss.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedwright.operators.lookup import lookup
from feedwright.operators.totals import aggregate_by_keys
from feedwright.scratch import written_out


def connected_components(
    input_edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node it is connected to.

    The smallest node of each component is omitted from the result. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the number of
    edges, until no edge changes.
    """
    edges_df = input_edges_df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges_df, changed_count = _checkpoint_and_count(edges_df.distinct(), "true")
    while changed_count:
        edges_df, changed_count = _checkpoint_and_count(
            _small_star(_large_star(edges_df)), "moved"
        )
    return edges_df.selectExpr("high AS node", "low AS component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the low endpoint of each edge with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours_df = aggregate_by_keys(
        edges_df, ["high"], smallest="min(low)"
    ).withColumnRenamed("high", "low")
    return lookup(edges_df, min_neighbours_df, ["low"], spread_by="high").selectExpr(
        "high",
        "coalesce(smallest, low) AS low",
        "smallest IS NOT NULL AS moved",
        "low AS origin",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    min_neighbours_df = aggregate_by_keys(edges_df, ["high"], smallest="min(low)")
    rewired_df = lookup(
        edges_df, min_neighbours_df, ["high"], spread_by="origin"
    ).selectExpr(
        "IF(low = smallest, high, low) AS high",
        "smallest AS low",
        "moved OR low <> smallest AS moved",
    )
    return aggregate_by_keys(rewired_df, ["high", "low"], moved="bool_or(moved)")


def roll_up_hierarchy(nodes_df: DataFrame, root: object) -> DataFrame:
    """Add ``depth``, ``in_cycle`` and ``total`` to rows of ``node``, ``parent`` (a node, or null) and ``weight``.

    ``depth`` is the shortest distance up to ``root``, or null if it is unreachable. ``total`` sums the weights of
    the node and all its descendants, each counted once. Uses pointer jumping: every iteration has one row per node
    and doubles the distance of its ``jump`` pointer.
    """
    initial_cols = {
        "jump": F.col("parent"),
        "depth": F.when(F.col("node") == root, 0),
        "least": F.col("node"),
    }
    state_df, active_count = _checkpoint_and_count(
        nodes_df.withColumns(initial_cols | {"total": F.col("weight")}),
        "jump IS NOT NULL",
    )
    jump_distance, previous_active_count = 1, 0
    # Once the active count stops falling, all remaining pointers lead into cycles, which must be fully traversed once.
    while active_count and (
        active_count != previous_active_count or jump_distance < active_count
    ):
        previous_active_count = active_count
        state_df, active_count = _checkpoint_and_count(
            _pointer_jump(state_df, jump_distance), "jump IS NOT NULL"
        )
        jump_distance *= 2

    # A cycle is identified by its smallest node, and all of its nodes have the same total.
    cycles_df = state_df.join(
        state_df.selectExpr("jump AS node").distinct(), "node"
    ).selectExpr("node", "least AS cycle")
    reaches_cycle_df = lookup(
        state_df,
        cycles_df.toDF("jump", "cycle"),
        ["jump"],
        spread_by="node",
        how="inner",
    )
    cycle_totals_df = aggregate_by_keys(
        reaches_cycle_df, ["cycle"], cycle_total="sum(weight)"
    )
    return state_df.join(
        lookup(cycles_df, cycle_totals_df, ["cycle"], spread_by="node"), "node", "left"
    ).selectExpr(
        *nodes_df.columns,
        "depth",
        "cycle IS NOT NULL AS in_cycle",
        "coalesce(cycle_total, total) AS total",
    )


def _pointer_jump(state_df: DataFrame, jump_distance: int) -> DataFrame:
    """Add each node's running total to its ``jump`` ancestor, and advance its pointer to that ancestor's ``jump``."""
    ancestors_df = state_df.selectExpr(
        "node AS jump", "struct(jump, depth, least) AS beyond"
    )
    descendant_totals_df = aggregate_by_keys(
        state_df, ["jump"], from_below="try_sum(total)"
    ).withColumnRenamed("jump", "node")
    updated_cols = {
        "jump": F.col("beyond.jump"),
        "depth": F.expr(f"coalesce(depth, beyond.depth + {jump_distance})"),
        "least": F.least("least", "beyond.least"),
        # Only totals accumulated around a cycle can overflow, and those are never used.
        "total": F.expr("try_add(total, coalesce(from_below, 0))"),
    }
    joined_df = lookup(state_df, ancestors_df, ["jump"], spread_by="node").join(
        descendant_totals_df, "node", "left"
    )
    return joined_df.withColumns(updated_cols).select(*state_df.columns)


def _checkpoint_and_count(df: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Checkpoint ``df``, and return the reloaded DataFrame and the number of rows that match ``condition``."""
    observation = Observation()
    checkpointed_df = written_out(
        df.observe(observation, F.expr(f"count_if({condition}) AS matches")), "graph"
    )
    return checkpointed_df, observation.get["matches"]
