"""Checks on the parent-child hierarchy of a self-referencing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import SIDES, Table, TablePair, agg_per_side, union_tables
from copyproof.operators.graphs import walk_to_roots


def compare_hierarchies(pair: TablePair, parent_column: str) -> DataFrame:
    """Return keys on both sides whose state, root or depth differs, even if their own rows match.

    The state is rooted, dangling or cyclic. For duplicate keys, the smallest parent is used.
    """
    (key,) = pair.keys
    side_aggs = exprs(*agg_per_side("max(struct(state, root, depth))", "place"))
    positions_df = (
        _resolve_hierarchy(pair.tables, key, parent_column)
        .groupBy("id")
        .agg(*side_aggs)
    )
    return positions_df.filter("place_source != place_target").selectExpr(
        f"id AS {quote_identifier(key)}",
        *(
            f"place_{side}.{field} AS {field}_{side}"
            for side in SIDES
            for field in ("state", "root", "depth")
        ),
    )


def roll_up_readiness(
    owners: TablePair, parent_column: str, comparison_df: DataFrame
) -> DataFrame:
    """Aggregate the result of ``compare_by_owner`` by the ``root`` owner of each hierarchy.

    A hierarchy is ``ready`` only if all its members are, because they reference each other and must
    be cut over together. A target-only owner is assigned to its target parent's hierarchy, and
    therefore blocks it. Owners with no reachable root are grouped under a null root.
    """
    (key,) = owners.keys
    source_df, target_df = (
        table.rows.selectExpr(table.column(key), table.column(parent_column)).toDF(
            "id", "above"
        )
        for table in owners.tables
    )
    target_only_df = target_df.distinct().join(
        source_df.select("id").distinct(), "id", "left_anti"
    )
    all_owners = owners.side("source").with_rows(source_df.union(target_only_df))
    members_df = _resolve_hierarchy([all_owners], "id", "above").selectExpr(
        f"id AS {quote_identifier(key)}", "root"
    )
    total_aggs = exprs(
        "count(1) AS members",
        "count_if(NOT ready) AS blocked_members",
        "sum(rows_source) AS rows_source",
        "bool_and(ready) AS ready",
    )
    return members_df.join(comparison_df, key).groupBy("root").agg(*total_aggs)


def _resolve_hierarchy(
    tables: Sequence[Table], key: str, parent_column: str
) -> DataFrame:
    """Return ``state``, ``root`` and ``depth`` for each ``side`` and non-null ``id``."""
    nodes_df = union_tables(
        tables,
        lambda t: [f"{t.column(key)} AS id", f"{t.column(parent_column)} AS above"],
    )
    edges_df = (
        nodes_df.filter("id IS NOT NULL")
        .groupBy("side", "id")
        .agg(*exprs("min(above) AS above"))
        .selectExpr(
            "struct(side, id) AS node",
            "if(above IS NULL, NULL, struct(side, above AS id)) AS parent",
        )
    )
    return walk_to_roots(edges_df).selectExpr(
        "node.*", "state", "root.id AS root", "depth"
    )
