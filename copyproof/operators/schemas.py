"""Schema differences that can be detected from catalog metadata without loading any rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import union_all
from copyproof.functions.sql import exprs
from copyproof.model import CONSTRAINT_TYPES, SIDES, Catalog
from copyproof.operators.catalog import TABLE, with_column_names

# Map each database's numeric and temporal type names to a normalization rule.
_NORMALIZATION_RULE = """CASE side
    WHEN 'source' THEN CASE
        WHEN data_type IN ('NUMBER', 'FLOAT') THEN 'number'
        WHEN data_type = 'DATE' OR startswith(data_type, 'TIMESTAMP') THEN 'time'
        ELSE 'text' END
    ELSE CASE
        WHEN data_type IN ('numeric', 'integer', 'bigint', 'smallint', 'real', 'double precision')
            THEN 'number'
        WHEN data_type = 'date' OR contains(data_type, 'timestamp') THEN 'time'
        ELSE 'text' END
    END"""

_EXPECTED_TARGET_EXPRS = (
    "schema_name AS source_schema",
    "table_name AS source_table",
    "lower(schema_name) AS schema_name",
    "lower(table_name) AS table_name",
)
_SOURCE_TABLE = ("source_schema", "source_table")

_COLUMN_FINDINGS = {
    "missing": "target IS NULL",
    "extra": "source IS NULL",
    "moved": "source.place != target.place",
    "retyped": "source.rule != target.rule",
    "narrowed": """source IS NOT NULL AND target.max_length IS NOT NULL
        AND (source.max_length <= target.max_length) IS NOT TRUE""",
    "nullability": "source.is_nullable != target.is_nullable",
}


def column_rules(catalog: Catalog) -> DataFrame:
    """Return the normalization rules, in column order, for each source table and its target.

    A table is ``comparable`` by column position only if both rule lists are equal.
    """

    def collect_rules(side: str) -> DataFrame:
        rules_expr = f"sort_array(collect_list(struct(ordinal, {_NORMALIZATION_RULE} AS rule))).rule"
        return (
            catalog.columns_on(side)
            .groupBy(*TABLE)
            .agg(F.expr(f"{rules_expr} AS {side}_rules"))
        )

    source_df = collect_rules("source").selectExpr(
        *_EXPECTED_TARGET_EXPRS, "source_rules"
    )
    return source_df.join(collect_rules("target"), list(TABLE), "left").selectExpr(
        *_SOURCE_TABLE,
        "source_rules",
        "target_rules",
        "source_rules <=> target_rules AS comparable",
    )


def schema_diff(catalog: Catalog) -> DataFrame:
    """Find columns that are missing, extra, moved, retyped, narrowed or differ in nullability."""

    def get_column_metadata(side: str) -> DataFrame:
        position = (
            "row_number() OVER (PARTITION BY schema_name, table_name ORDER BY ordinal)"
        )
        return (
            catalog.columns_on(side)
            .selectExpr(
                *TABLE,
                "lower(column_name) AS column_name",
                f"struct({position} AS place, {_NORMALIZATION_RULE} AS rule, max_length, is_nullable) AS traits",
            )
            .groupBy(*TABLE, "column_name")
            .agg(F.expr(f"min(traits) AS {side}"))
        )

    def get_tables(side: str) -> DataFrame:
        return catalog.columns_on(side).select(*TABLE).distinct()

    common_tables_df = (
        get_tables("source")
        .selectExpr(*_EXPECTED_TARGET_EXPRS)
        .join(get_tables("target"), list(TABLE))
    )
    source_df = get_column_metadata("source").toDF(
        *_SOURCE_TABLE, "column_name", "source"
    )
    source_df = source_df.join(common_tables_df, list(_SOURCE_TABLE), "left_semi")
    target_df = get_column_metadata("target").join(common_tables_df, list(TABLE))
    findings = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in _COLUMN_FINDINGS.items()
    )
    return (
        source_df.join(target_df, [*_SOURCE_TABLE, "column_name"], "full")
        .selectExpr(
            *_SOURCE_TABLE, "column_name", f"explode(array({findings})) AS finding"
        )
        .filter("finding IS NOT NULL")
    )


def constraint_diff(catalog: Catalog) -> DataFrame:
    """Find primary, unique and foreign keys ``only_on`` one side, ignoring constraint names."""
    constraints_df = union_all(
        catalog.constraints_on(side, *CONSTRAINT_TYPES[side]) for side in SIDES
    )
    group_keys = exprs(
        "lower(schema_name) AS schema_name",
        "lower(table_name) AS table_name",
        "kind",
        "transform(key_columns, name -> lower(name)) AS key_columns",
        "lower(parent_schema) AS parent_schema",
        "lower(parent_table) AS parent_table",
        "transform(parent_columns, name -> lower(name)) AS parent_columns",
    )
    only_on = F.expr("if(min(side) = max(side), min(side), NULL) AS only_on")
    grouped_df = (
        with_column_names(catalog, constraints_df).groupBy(*group_keys).agg(only_on)
    )
    return grouped_df.filter("only_on IS NOT NULL")


def manifest_coverage(catalog: Catalog, entries: DataFrame) -> DataFrame:
    """Check parsed manifests against the source catalog, matching names case-insensitively.

    The ``finding`` for a table is unlisted, unknown_table, unknown_key, key_not_unique or ok. Key
    checks use the key column of the table's first manifest entry.
    """
    table_exprs = [
        "lower(schema_name) AS source_schema",
        "lower(table_name) AS source_table",
    ]
    manifest_tables_df = (
        entries.filter("status = 'ok'")
        .groupBy(*exprs(*(f"lower({name}) AS {name}" for name in _SOURCE_TABLE)))
        .agg(
            *exprs(
                "count(1) AS entries",
                "min_by(lower(key_column), struct(manifest, line_no)) AS key_column",
            )
        )
    )
    unique_keys_df = (
        catalog.constraints_on("source", "primary", "unique")
        .filter("size(key_ordinals) = 1")
        .selectExpr(
            *table_exprs, "get(key_ordinals, 0) AS ordinal", "true AS is_unique"
        )
        .distinct()
    )
    columns_df = (
        catalog.columns_on("source")
        .selectExpr(*table_exprs, "ordinal", "lower(column_name) AS column_name")
        .join(unique_keys_df, [*_SOURCE_TABLE, "ordinal"], "left")
    )
    finding_expr = """CASE
        WHEN entries = 0 THEN 'unlisted'
        WHEN count(column_name) = 0 THEN 'unknown_table'
        WHEN count_if(column_name = key_column) = 0 THEN 'unknown_key'
        WHEN count_if(column_name = key_column AND is_unique) = 0 THEN 'key_not_unique'
        ELSE 'ok' END AS finding"""
    return (
        columns_df.join(manifest_tables_df, list(_SOURCE_TABLE), "full")
        .fillna(0, ["entries"])
        .groupBy(*_SOURCE_TABLE, "entries", "key_column")
        .agg(F.expr(finding_expr))
    )
