"""Data model for comparisons: tables, table pairs, foreign keys, change feeds and catalogs."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from copyproof.frames import union_all
from copyproof.functions import canonical, digests, ordering
from copyproof.functions.sql import string_literal, quote_identifier

SIDES = ("source", "target")
DEFAULT_CHUNKS = 100

# Constraint type codes used by each side's catalog.
CONSTRAINT_TYPES = {
    "source": {"primary": "P", "unique": "U", "foreign": "R"},
    "target": {"primary": "p", "unique": "u", "foreign": "f"},
}


class MissingColumn(LookupError):
    """Raised when a check references a column that the table does not have."""


def find_field(df: DataFrame, name: str) -> StructField:
    """Look up a schema field by name, case-insensitively, preferring an exact match."""
    matches = [field for field in df.schema if field.name.lower() == name.lower()]
    if not matches:
        raise MissingColumn(f"no column {name!r} among {', '.join(df.columns)}")
    return next((field for field in matches if field.name == name), matches[0])


@dataclass(frozen=True, eq=False)
class Table:
    """One side of a table pair, with helpers that build SQL expressions over ``rows``."""

    pair: str
    side: str
    rows: DataFrame
    keys: tuple[str, ...] = ()
    chunks: int = DEFAULT_CHUNKS
    text_order: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.keys, str):
            raise TypeError("keys must be a sequence of column names, not one string")
        if self.chunks < 1:
            raise ValueError(f"chunks must be at least 1, not {self.chunks}")

    @property
    def fields(self) -> list[StructField]:
        return self.rows.schema.fields

    @property
    def key_fields(self) -> list[StructField]:
        return [self.field(name) for name in self.keys]

    def field(self, name: str) -> StructField:
        return find_field(self.rows, name)

    def column(self, name: str) -> str:
        """Return a SQL expression for the column's raw value."""
        return quote_identifier(self.field(name).name)

    def text(self, name: str) -> str:
        """Return a SQL expression for the column's canonical text."""
        return canonical.cell_text(self.column(name), self.field(name).dataType)

    def day(self, name: str) -> str:
        """Return a SQL expression for the calendar date of a date or timestamp column."""
        return canonical.as_date(self.column(name), self.field(name).dataType)

    @property
    def row_key(self) -> str:
        """SQL expression for the key's canonical text, which makes key comparisons null-safe."""
        return canonical.concat_canonical_text(self.key_fields)

    @property
    def row_text(self) -> str:
        return canonical.concat_canonical_text(self.fields)

    @property
    def row_hash(self) -> str:
        return digests.row_hash(self.row_text)

    @property
    def sort_key(self) -> str:
        """SQL expression for a string that sorts in key order.

        It is prefixed with a short hash of the pair name, so unioned pairs rarely interleave.
        """
        prefix = f"{zlib.crc32(self.pair.encode()) % 4096:03x}"
        return (
            f"concat('{prefix}', {ordering.sort_key(self.key_fields, self.text_order)})"
        )

    def with_rows(self, rows: DataFrame) -> Table:
        return replace(self, rows=rows)


@dataclass(frozen=True, eq=False)
class TablePair:
    """A source table and its target copy.

    Columns are matched by position; see ``operators.mapping`` for other mappings.
    ``text_order`` sorts keys lexicographically instead of by value when assigning chunks.
    """

    name: str
    source: DataFrame
    target: DataFrame
    keys: tuple[str, ...] = ()
    chunks: int = DEFAULT_CHUNKS
    text_order: bool = False

    def side(self, side: str) -> Table:
        df = {"source": self.source, "target": self.target}[side]
        return Table(self.name, side, df, self.keys, self.chunks, self.text_order)

    @property
    def tables(self) -> list[Table]:
        return [self.side(side) for side in SIDES]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose child and parent columns are matched by position."""

    name: str
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class ChangeFeed:
    """The schema of a change data capture (CDC) feed whose records hold row after-images.

    ``columns`` lists the table's columns in order. Later changes to a row have a higher
    ``position``, and ``operation`` is I, U or D for insert, update or delete.
    """

    key: str
    columns: tuple[str, ...]
    version: str = "row_version"
    position: str = "change_id"
    operation: str = "op"
    committed_at: str = "committed_at"
    arrived_at: str = "arrived_at"


class Catalog(NamedTuple):
    """Catalog metadata for both databases, distinguished by the ``side`` column.

    ``columns``: schema_name, table_name, ordinal, column_name, data_type, max_length, is_nullable.
    ``constraints``: schema_name, table_name, constraint_name, constraint_type, key_ordinals and,
    for foreign keys, ref_schema, ref_table and ref_ordinals.
    """

    columns: DataFrame
    constraints: DataFrame

    def columns_on(self, side: str) -> DataFrame:
        return self.columns.filter(f"side = '{side}'")

    def constraints_on(self, side: str, *kinds: str) -> DataFrame:
        """Filter constraints by side and kind, adding ``kind`` (primary, unique or foreign)."""
        cases = " ".join(
            f"WHEN '{CONSTRAINT_TYPES[side][kind]}' THEN '{kind}'" for kind in kinds
        )
        codes = ", ".join(f"'{CONSTRAINT_TYPES[side][kind]}'" for kind in kinds)
        filtered = self.constraints.filter(
            f"side = '{side}' AND constraint_type IN ({codes})"
        )
        return filtered.selectExpr("*", f"CASE constraint_type {cases} END AS kind")


def flatten_pairs(pairs: Iterable[TablePair]) -> list[Table]:
    return [table for pair in pairs for table in pair.tables]


def union_tables(
    tables: Iterable[Table], build_exprs: Callable[[Table], Iterable[str]]
) -> DataFrame:
    """Union all tables, selecting ``pair``, ``side`` and the expressions from ``build_exprs``.

    Unioning first lets any number of tables share the same shuffles.
    """
    return union_all(
        table.rows.selectExpr(
            f"{string_literal(table.pair)} AS pair",
            f"{string_literal(table.side)} AS side",
            *build_exprs(table),
        )
        for table in tables
    )


def agg_per_side(aggregate: str, name: str, default: str | None = None) -> list[str]:
    """Build per-side aggregates over unioned rows, as ``<name>_source`` and ``<name>_target``."""
    agg_exprs = []
    for side in SIDES:
        expr = f"{aggregate} FILTER (WHERE side = '{side}')"
        if default is not None:
            expr = f"coalesce({expr}, {default})"
        agg_exprs.append(f"{expr} AS {name}_{side}")
    return agg_exprs
