"""Discover tables to compare, their keys and missing tables from both databases' catalogs.

All operations are joins over catalog rows, so they handle any number of schemas at once. A target
table is expected to have its source's schema and table name in lowercase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.functions.sql import exprs
from copyproof.model import DEFAULT_CHUNKS, Catalog

TABLE = ("schema_name", "table_name")


def with_column_names(catalog: Catalog, constraints: DataFrame) -> DataFrame:
    """Resolve the ordinals from ``constraints_on`` to ``key_columns`` and ``parent_columns``.

    A constraint is dropped if a required ordinal list is empty or references an unknown column.
    The parent schema, table and columns are null except for foreign keys.
    """
    id_cols = ["side", *TABLE, "constraint_name", "kind"]
    has_ordinals = (
        "size(key_ordinals) > 0 AND (kind != 'foreign' OR size(ref_ordinals) > 0)"
    )
    ordinals = (
        constraints.filter(has_ordinals)
        .selectExpr(
            *id_cols,
            "if(kind = 'foreign', ref_schema, NULL) AS parent_schema",
            "if(kind = 'foreign', ref_table, NULL) AS parent_table",
            "size(key_ordinals) AS width",
            """posexplode(if(kind = 'foreign', concat(key_ordinals, ref_ordinals), key_ordinals))
                AS (place, ordinal)""",
        )
        .selectExpr(
            "*",
            "if(place < width, schema_name, parent_schema) AS owner_schema",
            "if(place < width, table_name, parent_table) AS owner_table",
        )
    )
    column_names = catalog.columns.selectExpr(
        "side",
        "schema_name AS owner_schema",
        "table_name AS owner_table",
        "ordinal",
        "column_name",
    )
    # Many keys may reference one table. Both join inputs are plain shuffles, so Spark can split
    # skewed partitions.
    resolved = (
        ordinals.join(
            column_names, ["side", "owner_schema", "owner_table", "ordinal"], "left"
        )
        .groupBy(*id_cols, "parent_schema", "parent_table", "width")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(place, column_name))).column_name AS names",
                "count(column_name) = count(1) AS complete",
            )
        )
    )
    return resolved.filter("complete").selectExpr(
        *id_cols,
        "slice(names, 1, width) AS key_columns",
        "parent_schema",
        "parent_table",
        "if(kind = 'foreign', slice(names, width + 1, size(names)), NULL) AS parent_columns",
    )


def discover_tables(
    catalog: Catalog, schema: str | None = None, default_chunks: int = DEFAULT_CHUNKS
) -> DataFrame:
    """List source tables that have a primary key, with key columns and expected target names."""
    catalog = Catalog(*(_filter_by_schema(df, schema) for df in catalog))
    keys = with_column_names(catalog, catalog.constraints_on("source", "primary"))
    tables = keys.groupBy(*TABLE).agg(
        *exprs("min_by(key_columns, constraint_name) AS key_columns")
    )
    return tables.selectExpr(
        "schema_name AS source_schema",
        "table_name AS source_table",
        "lower(schema_name) AS target_schema",
        "lower(table_name) AS target_table",
        "key_columns",
        f"{default_chunks:d} AS chunks",
    )


def discover_foreign_keys(catalog: Catalog, schema: str | None = None) -> DataFrame:
    """List the target's foreign keys, with child and parent columns matched by position."""
    constraints = _filter_by_schema(catalog.constraints_on("target", "foreign"), schema)
    keys = with_column_names(catalog, constraints)
    return keys.filter("size(key_columns) = size(parent_columns)").selectExpr(
        "schema_name AS child_schema",
        "table_name AS child_table",
        "constraint_name AS fk_name",
        "parent_schema",
        "parent_table",
        "key_columns AS child_columns",
        "parent_columns",
    )


def discover_constraints(catalog: Catalog, schema: str | None = None) -> DataFrame:
    """List the target's single-table constraints, with ``kind`` primary, unique or not_null."""
    catalog = Catalog(*(_filter_by_schema(df, schema) for df in catalog))
    constraints = catalog.constraints_on("target", "primary", "unique")
    keys = with_column_names(catalog, constraints).select(*TABLE, "kind", "key_columns")
    non_nullable = catalog.columns_on("target").filter("NOT is_nullable")
    return keys.union(
        non_nullable.selectExpr(*TABLE, "'not_null'", "array(column_name)")
    ).distinct()


def missing_tables(catalog: Catalog) -> DataFrame:
    """Find source tables that have a primary key but no target table with the expected name.

    ``case_variant`` names a target table that differs only in letter case, if there is one.
    """
    target_tables = (
        catalog.columns_on("target")
        .groupBy(
            *exprs("schema_name AS target_schema", "lower(table_name) AS target_table")
        )
        .agg(
            *exprs(
                "min(table_name) AS case_variant",
                "bool_or(table_name = lower(table_name)) AS found",
            )
        )
    )
    tables = discover_tables(catalog).join(
        target_tables, ["target_schema", "target_table"], "left"
    )
    return tables.filter("found IS NOT TRUE").selectExpr(
        "source_schema",
        "source_table",
        "target_schema",
        "target_table",
        "case_variant",
        "concat('table ', target_schema, '.', target_table, ' does not exist') AS error",
    )


def _filter_by_schema(df: DataFrame, schema: str | None) -> DataFrame:
    return df if schema is None else df.filter(F.col("schema_name") == schema)
