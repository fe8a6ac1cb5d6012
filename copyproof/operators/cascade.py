"""Determine which rows must be deleted, and in which round, to enforce a set of foreign keys.

Deleting orphan rows orphans their children in turn. Instead of simulating each round, every
row's ``removal_round`` is computed from the key columns alone: a key value is removed with its
last row, and the rows that reference it are removed in the next round.
"""

from collections.abc import Mapping, Sequence
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame

from copyproof.frames import run_in_parallel
from copyproof.functions.sql import any_null, exprs, string_literal, quote_identifier
from copyproof.model import ForeignKey, find_field
from copyproof.operators.graphs import longest_paths
from copyproof.operators.integrity import as_key_parts, key_parts
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved


class OrphanCascade:
    """Propagate orphan removals across tables. A key containing a null is never a violation."""

    def __init__(
        self, tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
    ) -> None:
        self._tables = tables
        self._foreign_keys = foreign_keys
        # Per foreign key, the orphaned key values and the removal round of their child rows.
        self._doomed: dict[ForeignKey, Saved] = {}

        sorter = TopologicalSorter(
            {
                fk: [] if self._is_hierarchy(fk) else self._keys_of(fk.parent)
                for fk in foreign_keys
            }
        )
        try:
            sorter.prepare()
        except CycleError:
            self._settle_by_repetition()
        else:
            self._settle_parents_first(sorter)

    def marked(self, table: str) -> DataFrame:
        """Return the table with ``removal_round`` and ``violated_key``, null for retained rows."""
        df = self._tables[table]
        causes = ["CAST(NULL AS STRUCT<removal_round: INT, violated_key: STRING>)"]
        for fk in self._keys_of(table):
            if fk not in self._doomed:
                continue
            orphan_keys = self._doomed[fk]
            join_keys = key_parts(fk)
            cause_col = f"_cause_{len(causes)}"
            violations = orphan_keys.rows.selectExpr(
                *join_keys,
                f"struct(removal_round, {string_literal(fk.name)} AS violated_key) AS {cause_col}",
            )
            key_exprs = as_key_parts(df, fk.child_columns)
            df = lookup(
                df.selectExpr("*", *key_exprs),
                violations,
                join_keys,
                "left",
                fits_broadcast=orphan_keys.fits_broadcast,
                probe=self._tables[table].selectExpr(*key_exprs),
            ).drop(*join_keys)
            causes.append(cause_col)
        earliest_cause = f"least({', '.join(causes)})" if len(causes) > 1 else causes[0]
        return df.selectExpr(
            "*",
            f"{earliest_cause}.removal_round AS removal_round",
            f"{earliest_cause}.violated_key AS violated_key",
        ).drop(*causes[1:])

    def _keys_of(self, table: str) -> list[ForeignKey]:
        return [fk for fk in self._foreign_keys if fk.child == table]

    def _is_hierarchy(self, fk: ForeignKey) -> bool:
        """Return whether ``fk`` is self-referencing and is its table's only foreign key."""
        return self._keys_of(fk.parent) == [fk]

    def _settle_parents_first(self, sorter: TopologicalSorter) -> None:
        while sorter.is_active():
            ready = sorter.get_ready()
            spark = self._tables[ready[0].child].sparkSession
            self._doomed.update(
                zip(ready, run_in_parallel(spark, self._doomed_values, ready))
            )
            sorter.done(*ready)

    def _settle_by_repetition(self) -> None:
        """Resolve cyclic dependencies by iterating over all foreign keys to a fixed point."""
        changed = True
        while changed:
            changed = False
            for fk in self._foreign_keys:
                previous = self._doomed.get(fk)
                current = self._doomed_values(fk)
                self._doomed[fk] = current
                changed |= previous is None or previous.measures != current.measures
                if previous:
                    previous.discard()

    def _doomed_values(self, fk: ForeignKey) -> Saved:
        child_df = self._tables[fk.child]
        key_cols = key_parts(fk)
        # A key value with no parent row is treated as removed in round 0.
        child_keys = child_df.selectExpr(
            *as_key_parts(child_df, fk.child_columns), "0 AS gone"
        )
        removal_rounds = (
            child_keys.union(self._parent_fates(fk))
            .filter(f"NOT {any_null(key_cols)}")
            .groupBy(*key_cols)
            .agg(
                *exprs(
                    "max(gone) + 1 AS removal_round",
                    "min(gone) = 0 AND count(gone) = count(1) AS doomed",
                )
            )
        )
        return Saved(
            removal_rounds.filter("doomed").drop("doomed"),
            "sum(removal_round) AS steps",
        )

    def _parent_fates(self, fk: ForeignKey) -> DataFrame:
        """Return parent keys with their removal round, or null for retained rows."""
        parent_df = self._tables[fk.parent]
        if not self._is_hierarchy(fk):
            key_exprs = as_key_parts(parent_df, fk.parent_columns)
            return self.marked(fk.parent).selectExpr(*key_exprs, "removal_round")
        # Spark groups and sorts scalars faster than structs, so only composite keys use a struct.
        is_composite = len(fk.parent_columns) > 1
        node_key, parent_key = (
            (
                f"struct({', '.join(as_key_parts(parent_df, columns))})"
                if is_composite
                else quote_identifier(find_field(parent_df, columns[0]).name)
            )
            for columns in (fk.parent_columns, fk.child_columns)
        )
        # Root rows are never removed, like rows in a cycle, so model them as self-loops.
        edges = parent_df.filter(f"NOT {any_null(fk.parent_columns)}").selectExpr(
            f"{node_key} AS node",
            f"if({any_null(fk.child_columns)}, {node_key}, {parent_key}) AS parent",
        )
        heights = longest_paths(edges.distinct())
        return heights.selectExpr("node.*" if is_composite else "node", "height")
