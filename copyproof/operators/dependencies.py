"""Analyze foreign key dependencies between source tables across all schemas.

Per-table results grow with the catalog, so they use sort-merge joins instead of broadcast joins.
"""

from pyspark.sql import DataFrame

from copyproof.functions.sql import exprs
from copyproof.model import Catalog
from copyproof.operators.graphs import connected_components, longest_paths
from copyproof.operators.joins import repeated_lookup
from copyproof.scratch import Saved


def fk_load_order(catalog: Catalog) -> DataFrame:
    """Return each table's number of ``parents`` and the earliest load ``wave`` after all of them.

    The wave is null for a table that is part of a foreign key cycle or depends on one.
    """
    tables, edges = _build_table_graph(catalog)
    parent_counts = edges.groupBy("node").count()
    return (
        tables.join(parent_counts.hint("merge"), "node", "left")
        .join(longest_paths(edges).hint("merge"), "node", "left")
        .selectExpr(
            "node.*",
            "coalesce(count, 0) AS parents",
            "if(count IS NULL, 0, height) AS wave",
        )
    )


def migration_groups(catalog: Catalog) -> DataFrame:
    """Return each table's connected component and its size.

    A component is named after its first table in sort order.
    """
    tables, edges = _build_table_graph(catalog)
    members = Saved(
        tables.join(
            connected_components(edges).hint("merge"), "node", "left"
        ).selectExpr("node", "coalesce(leader, node) AS leader")
    )
    group_sizes = members.rows.groupBy("leader").agg(*exprs("count(1) AS group_size"))
    with_sizes = repeated_lookup(
        members.rows, group_sizes, ["leader"], "inner", at_most=members
    )
    return with_sizes.selectExpr(
        "node.*",
        "leader.schema_name AS group_schema",
        "leader.table_name AS group_table",
        "group_size",
    )


def _build_table_graph(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Return all source tables and the distinct edges between them, excluding self-loops."""
    node_expr = "struct(schema_name, table_name) AS node"
    tables = Saved(catalog.columns_on("source").selectExpr(node_expr).distinct())
    edges = all_edges = catalog.constraints_on("source", "foreign").selectExpr(
        node_expr,
        "struct(ref_schema AS schema_name, ref_table AS table_name) AS parent",
    )
    for endpoint in ("node", "parent"):
        nodes = tables.rows.toDF(endpoint)
        edges = repeated_lookup(
            edges, nodes, [endpoint], "left_semi", at_most=tables, probe=all_edges
        )
    return tables.rows, edges.filter("node != parent").distinct()
