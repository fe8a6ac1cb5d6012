"""Restart values for the target's key sequences, chosen so that no key is ever reused."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from copyproof.frames import union_all
from copyproof.functions.sql import (
    exprs,
    string_literal,
    explode_records,
    quote_identifier,
)
from copyproof.model import SIDES, ForeignKey, TablePair

_MAX_BIGINT = 2**63 - 1
_ORIGINS = (*SIDES, "feed", "referenced")


def compute_restart_values(
    pairs: Sequence[TablePair], foreign_keys: Sequence[ForeignKey], changes: DataFrame
) -> DataFrame:
    """Compute a ``next_value`` per integer key column that is at least 1 and above all used values.

    A value is used if it appears on either side, in a change feed column of the same name, or in a
    referencing foreign key on either side. The result is null if it would overflow BIGINT.
    """
    dfs_by_table = {
        (p.name, table.side): table.rows for p in pairs for table in p.tables
    }
    dfs_by_table[None, "feed"] = changes
    records_by_table = defaultdict(list)
    for pair in pairs:
        fields = pair.side("source").key_fields
        for key in (
            field.name for field in fields if isinstance(field.dataType, IntegralType)
        ):
            key_usages = [((pair.name, side), key, side) for side in SIDES]
            key_usages += (
                [((None, "feed"), key, "feed")] if key in changes.columns else []
            )
            key_usages += [
                (
                    (fk.child, side),
                    fk.child_columns[fk.parent_columns.index(key)],
                    "referenced",
                )
                for fk in foreign_keys
                if fk.parent == pair.name and key in fk.parent_columns
                for side in SIDES
            ]
            for table, column, origin in key_usages:
                records_by_table[table].append(
                    {
                        "pair": string_literal(pair.name),
                        "key_column": string_literal(key),
                        "origin": string_literal(origin),
                        "value": f"CAST(max({quote_identifier(column)}) AS BIGINT)",
                    }
                )

    max_values_df = union_all(
        dfs_by_table[t].selectExpr(explode_records(records))
        for t, records in records_by_table.items()
    )
    origin_aggs = (
        f"max(value) FILTER (WHERE origin = '{o}') AS max_{o}" for o in _ORIGINS
    )
    max_used = f"greatest(0, {', '.join(f'max_{origin}' for origin in _ORIGINS)})"
    return (
        max_values_df.groupBy("pair", "key_column")
        .agg(*exprs(*origin_aggs))
        .selectExpr("*", f"nullif({max_used}, {_MAX_BIGINT}) + 1 AS next_value")
    )
