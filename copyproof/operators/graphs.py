"""Iterative graph traversal to arbitrary depth.

Edges are rows of ``node`` and ``parent``, of any orderable type. Pointer jumping resolves a chain
of a million edges in about twenty iterations. Each iteration is checkpointed to shared storage to
truncate the lineage, and joins with ``repeated_lookup`` to handle skew from high-degree nodes.
"""

from pyspark.sql import DataFrame

from copyproof.functions.sql import exprs
from copyproof.operators.joins import repeated_lookup
from copyproof.scratch import Saved

# Cap on path lengths, which double with each iteration in a cycle and would eventually overflow.
_INFINITE_HEIGHT = f"{2**40}L"


def walk_to_roots(edges_df: DataFrame) -> DataFrame:
    """Resolve the root of each node. Expects one row per node, with a null parent for roots.

    ``state`` is rooted, dangling (an ancestor is missing) or cyclic. ``root`` and ``depth`` are
    set only for rooted nodes.
    """
    paths = Saved(
        edges_df.selectExpr(
            "node",
            "coalesce(parent, node) AS reached",
            "if(parent IS NULL, 0L, 1L) AS steps",
            "if(parent IS NULL, 'rooted', NULL) AS state",
        ),
        "count(state) AS ended",
    )
    prev_resolved_count = -1
    # If an iteration resolves no new paths, the remaining ones never terminate.
    while prev_resolved_count < paths.measures["ended"] < paths.count:
        prev_resolved_count = paths.measures["ended"]
        next_hop_df = paths.rows.selectExpr(
            "node AS reached", "struct(reached, steps, state) AS next"
        )
        active_df = paths.rows.filter("state IS NULL")
        extended_df = repeated_lookup(
            active_df, next_hop_df, ["reached"], "left", at_most=paths
        ).selectExpr(
            "node",
            "next.reached",
            "steps + next.steps AS steps",
            "if(next IS NULL, 'dangling', next.state) AS state",
        )
        paths = _checkpoint_iteration(
            paths,
            extended_df.union(paths.rows.filter("state IS NOT NULL")),
            "count(state) AS ended",
        )
    return paths.rows.selectExpr(
        "node",
        "coalesce(state, 'cyclic') AS state",
        "if(state = 'rooted', reached, NULL) AS root",
        "CAST(if(state = 'rooted', steps, NULL) AS INT) AS depth",
    )


def longest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute the longest path length, ``height``, for each node with outgoing edges.

    The height is null if the node reaches a cycle. An edge only jumps over a parent that has a
    single successor, so the edge count never grows.
    """
    # Each edge gives two lower bounds on the height: ``known``, and the parent's height + ``steps``.
    active_count_expr = "count(parent) AS open_links"
    paths = Saved(
        edges_df.selectExpr("node", "parent", "1L AS steps", "0L AS known"),
        active_count_expr,
    )
    prev_active_count = paths.count + 1
    while 0 < paths.measures["open_links"] < prev_active_count:
        prev_active_count = paths.measures["open_links"]
        next_hop_df = (
            paths.rows.groupBy("node")
            .agg(
                *exprs(
                    "max(known) AS next_known",
                    "min(parent) AS next_parent",
                    "max(if(parent IS NULL, 0, steps)) AS next_steps",
                    "min(parent) != max(parent) AS forks",
                )
            )
            .withColumnRenamed("node", "parent")
        )
        active_df = paths.rows.filter("parent IS NOT NULL")
        extended_df = repeated_lookup(
            active_df, next_hop_df, ["parent"], "left", at_most=paths
        ).selectExpr(
            "node",
            "if(forks, parent, next_parent) AS parent",
            f"if(forks, steps, least(steps + coalesce(next_steps, 0), {_INFINITE_HEIGHT})) AS steps",
            f"least(greatest(known, steps + coalesce(next_known, 0)), {_INFINITE_HEIGHT}) AS known",
        )
        paths = _checkpoint_iteration(
            paths,
            extended_df.union(paths.rows.filter("parent IS NULL")),
            active_count_expr,
        )
    height_expr = "CAST(if(count(parent) = 0, max(known), NULL) AS INT) AS height"
    return paths.rows.groupBy("node").agg(*exprs(height_expr))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each connected node with its component's smallest node, the ``leader``.

    Leaders themselves are omitted. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014). Neither increases the edge count.
    """
    edges = Saved(
        edges_df.filter("node != parent").selectExpr(
            "greatest(node, parent) AS high", "least(node, parent) AS low"
        ),
        "count(1) AS moved_edges",
    )
    while edges.measures["moved_edges"]:
        large_star_df = _with_min_neighbour(edges.rows, "low", edges).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star_df = _with_min_neighbour(large_star_df, "high", edges).selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            *exprs("bool_or(moved) AS moved")
        )
        edges = _checkpoint_iteration(
            edges, deduplicated_df, "count_if(moved) AS moved_edges"
        )
    return edges.rows.selectExpr("high AS node", "low AS leader")


def _with_min_neighbour(
    edges_df: DataFrame, endpoint: str, checkpoint: Saved
) -> DataFrame:
    """Add ``least``, the smallest lower neighbour of each edge's ``endpoint``, or null if none.

    ``edges_df`` and ``checkpoint`` must have the same values in the ``endpoint`` column.
    """
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(*exprs("min(low) AS least"))
        .withColumnRenamed("high", endpoint)
    )
    return repeated_lookup(
        edges_df,
        min_neighbour_df,
        [endpoint],
        "left",
        at_most=checkpoint,
        probe=checkpoint.rows,
    )


def _checkpoint_iteration(previous: Saved, df: DataFrame, metric_expr: str) -> Saved:
    current = Saved(df, metric_expr)
    previous.discard()
    return current
