"""Migration dry run: load the source into an empty copy under the target's constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from copyproof.frames import run_in_parallel, create_local_df
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import ForeignKey, Table, TablePair
from copyproof.operators.cascade import OrphanCascade
from copyproof.operators.fit import (
    is_altered,
    is_too_long,
    retyped_cells,
    with_conversions,
)
from copyproof.operators.matching import as_target_columns
from copyproof.scratch import Saved, scratch_scope
from copyproof.sources.reports import write_table

_OUTCOME_SCHEMA = "pair string, outcome string, row_count bigint, checksum bigint"


class UnbalancedLoadError(RuntimeError):
    """Raised when the loaded and rejected rows, as read back, don't reconcile with the source."""


@scratch_scope()
def trial_load(
    pairs: Sequence[TablePair],
    max_lengths: Mapping[tuple[str, str], int],
    foreign_keys: Sequence[ForeignKey],
    output_dir: str,
) -> DataFrame:
    """Write ``loaded/<pair>`` and ``rejected/<pair>``, and return their row counts and checksums.

    Loaded rows use the target's types. A rejected row's ``reason`` is the first of too_long,
    altered and orphan that applies. Rejections cascade to child rows at any depth. The target's
    existing rows are never read.
    """
    spark = pairs[0].source.sparkSession

    def add_reject_reason(pair: TablePair) -> DataFrame:
        too_long = [
            is_too_long(c, n)
            for (table, c), n in max_lengths.items()
            if table == pair.name
        ]
        altered = [is_altered(cell) for cell in retyped_cells(pair)]
        return with_conversions(pair).selectExpr(
            *map(quote_identifier, pair.source.columns),
            f"""CASE WHEN {" OR ".join(too_long) or "false"} THEN 'too_long'
                WHEN {" OR ".join(altered) or "false"} THEN 'altered' END AS reason""",
        )

    # Materialize to avoid revalidating the rows for each foreign key and each output.
    saved = run_in_parallel(spark, lambda pair: Saved(add_reject_reason(pair)), pairs)
    flagged_dfs = {pair.name: table.rows for pair, table in zip(pairs, saved)}
    valid_dfs = {
        name: df.filter("reason IS NULL").drop("reason")
        for name, df in flagged_dfs.items()
    }
    cascade = OrphanCascade(valid_dfs, foreign_keys)

    def load_pair(pair: TablePair) -> list[tuple]:
        (source, target), df = pair.tables, cascade.marked(pair.name)
        accepted_df = df.filter("removal_round IS NULL").selectExpr(
            *as_target_columns(pair)
        )
        orphans_df = df.filter("removal_round IS NOT NULL").drop(
            "removal_round", "violated_key"
        )
        invalid_df = flagged_dfs[pair.name].filter("reason IS NOT NULL")
        invalid_df = invalid_df.unionByName(
            orphans_df.selectExpr("*", "'orphan' AS reason")
        )
        loaded_df = write_table(accepted_df, f"{output_dir}/loaded", pair.name)
        rejected_df = write_table(invalid_df, f"{output_dir}/rejected", pair.name)

        loaded_totals, rejected_totals, expected = run_in_parallel(
            spark,
            lambda args: _compute_totals(*args),
            [
                (loaded_df, target, "'loaded'"),
                (rejected_df, source, "reason"),
                (source.rows, source, "'source'"),
            ],
        )
        outcomes = loaded_totals + rejected_totals
        if any(
            sum(o[i] for o in outcomes) != sum(e[i] for e in expected) for i in (1, 2)
        ):
            raise UnbalancedLoadError(
                f"{pair.name}: stored {outcomes}, but the source has {expected}"
            )
        return [(pair.name, *outcome) for outcome in outcomes]

    results = [row for rows in run_in_parallel(spark, load_pair, pairs) for row in rows]
    return create_local_df(spark, results, _OUTCOME_SCHEMA)


def _compute_totals(df: DataFrame, table: Table, outcome_expr: str) -> list[tuple]:
    grouped = df.groupBy(*exprs(f"{outcome_expr} AS _outcome"))
    return list(
        map(tuple, grouped.agg(*exprs("count(1)", f"sum({table.row_hash})")).collect())
    )
