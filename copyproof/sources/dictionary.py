"""Read catalog metadata from the system views of live databases.

The source is expected to have the ``ALL_*`` dictionary views, and the target to have
``information_schema`` and ``pg_catalog``. For other systems, build a ``Catalog`` yourself.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.model import Catalog
from copyproof.sources.jdbc import JdbcStore

ViewReader = Callable[[str, list[str]], DataFrame]


def view_reader(store: JdbcStore) -> ViewReader:
    """Return a reader that selects only the given columns, since others have types Spark rejects."""

    def read_view(view: str, columns: list[str]) -> DataFrame:
        return store.query(f"SELECT {', '.join(columns)} FROM {view}").toDF(*columns)

    return read_view


def read_source_catalog(read_view: ViewReader) -> Catalog:
    """Read the source's table columns and constraints, excluding views."""
    table_key = ["owner", "table_name"]
    constraint_key = ["owner", "constraint_name"]
    columns_df = read_view(
        "all_tab_columns",
        [
            *table_key,
            "column_id",
            "column_name",
            "data_type",
            "char_length",
            "nullable",
        ],
    ).join(read_view("all_tables", table_key), table_key, "left_semi")

    sorted_expr = "sort_array(collect_list(struct(position, CAST(column_id AS BIGINT) AS ordinal)))"
    keys_df = (
        read_view(
            "all_cons_columns",
            [*table_key, "constraint_name", "column_name", "position"],
        )
        .join(columns_df, [*table_key, "column_name"])
        .groupBy(*table_key, "constraint_name")
        .agg(F.expr(f"{sorted_expr}.ordinal AS key_ordinals"))
    )
    # A foreign key references the parent's constraint, which provides the referenced columns.
    parents_df = keys_df.toDF(
        "r_owner", "ref_table", "r_constraint_name", "ref_ordinals"
    )
    parent_key = ["r_owner", "r_constraint_name"]
    constraints_df = (
        read_view(
            "all_constraints",
            [*table_key, "constraint_name", "constraint_type", *parent_key],
        )
        .join(keys_df.drop("table_name"), constraint_key)
        .join(parents_df, parent_key, "left")
    )
    return Catalog(
        columns_df.selectExpr(
            "'source' AS side",
            "owner AS schema_name",
            "table_name",
            "CAST(column_id AS BIGINT) AS ordinal",
            "column_name",
            "data_type",
            "CAST(nullif(char_length, 0) AS INT) AS max_length",
            "nullable = 'Y' AS is_nullable",
        ),
        constraints_df.selectExpr(
            "'source' AS side",
            "owner AS schema_name",
            "table_name",
            "constraint_name",
            "constraint_type",
            "key_ordinals",
            "r_owner AS ref_schema",
            "ref_table",
            "ref_ordinals",
        ),
    )


def read_target_catalog(read_view: ViewReader) -> Catalog:
    """Read the target's table columns and constraints."""
    projections = {
        "table_schema": "{} AS schema_name",
        "table_name": "{}",
        "ordinal_position": "CAST({} AS BIGINT) AS ordinal",
        "column_name": "{}",
        "data_type": "{}",
        "character_maximum_length": "CAST({} AS INT) AS max_length",
        "is_nullable": "{} = 'YES' AS is_nullable",
    }
    columns_df = read_view("information_schema.columns", list(projections)).selectExpr(
        "'target' AS side",
        *(template.format(name) for name, template in projections.items()),
    )

    schemas_df = read_view("pg_catalog.pg_namespace", ["oid", "nspname"]).toDF(
        "relnamespace", "nspname"
    )
    tables_df = (
        read_view("pg_catalog.pg_class", ["oid", "relname", "relnamespace"])
        .join(schemas_df, "relnamespace")
        .select("oid", "nspname", "relname")
    )
    constraint_columns = [
        "conname",
        "contype",
        "conrelid",
        "conkey",
        "confrelid",
        "confkey",
    ]
    constraints_df = (
        read_view("pg_catalog.pg_constraint", constraint_columns)
        .join(tables_df.toDF("conrelid", "schema_name", "table_name"), "conrelid")
        .join(
            tables_df.toDF("confrelid", "ref_schema", "ref_table"), "confrelid", "left"
        )
        .selectExpr(
            "'target' AS side",
            "schema_name",
            "table_name",
            "conname AS constraint_name",
            "contype AS constraint_type",
            "CAST(conkey AS ARRAY<BIGINT>) AS key_ordinals",
            "ref_schema",
            "ref_table",
            "CAST(confkey AS ARRAY<BIGINT>) AS ref_ordinals",
        )
    )
    return Catalog(columns_df, constraints_df)
