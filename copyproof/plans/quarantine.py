"""Quarantine orphan rows and their dependents until no foreign-key violations remain."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from copyproof.frames import run_in_parallel
from copyproof.functions.sql import exprs
from copyproof.model import ForeignKey, Table, union_tables
from copyproof.operators.cascade import OrphanCascade
from copyproof.scratch import scratch_scope
from copyproof.sources.reports import write_table


class QuarantineResult(NamedTuple):
    """``removals`` counts the removed rows per pair, ``row_key`` and ``removal_round``."""

    cleaned: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    removals: DataFrame


@scratch_scope()
def quarantine_orphans(
    tables: Sequence[Table], foreign_keys: Sequence[ForeignKey], output_dir: str
) -> QuarantineResult:
    """Split each table into ``cleaned/<pair>`` and ``quarantine/<pair>``. Inputs are not modified.

    Each quarantined row includes its ``removal_round`` and the name of the ``violated_key``.
    """
    cascade = OrphanCascade({table.pair: table.rows for table in tables}, foreign_keys)

    def split_and_write(table: Table) -> tuple[DataFrame, DataFrame]:
        marked_df = cascade.marked(table.pair)
        valid_df = marked_df.filter("removal_round IS NULL").drop(
            "removal_round", "violated_key"
        )
        orphans_df = marked_df.filter("removal_round IS NOT NULL")
        return (
            write_table(valid_df, f"{output_dir}/cleaned", table.pair),
            write_table(orphans_df, f"{output_dir}/quarantine", table.pair),
        )

    pair_names = [table.pair for table in tables]
    splits = run_in_parallel(tables[0].rows.sparkSession, split_and_write, tables)
    cleaned, quarantine = (dict(zip(pair_names, dfs)) for dfs in zip(*splits))
    removed_df = union_tables(
        (table.with_rows(quarantine[table.pair]) for table in tables),
        lambda table: [f"{table.row_key} AS row_key", "removal_round"],
    )
    removal_counts_df = removed_df.groupBy("pair", "row_key", "removal_round").agg(
        *exprs("count(1) AS row_count")
    )
    return QuarantineResult(cleaned, quarantine, removal_counts_df)
