"""Match source and target rows one-to-one by key for cell-level comparison."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.types import DecimalType, IntegralType, StructField

from copyproof.functions import canonical
from copyproof.functions.digests import FINGERPRINT, fingerprint
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import SIDES, Table, TablePair, union_tables
from copyproof.operators.joins import lookup
from copyproof.operators.slice_marks import (
    hash_slice,
    filter_marked_slices,
    build_slice_bitmap,
    null_unless_marked,
)
from copyproof.scratch import Saved

# The bitmap of changed keys has a false positive rate of about 1 / _SLICES_PER_KEY.
_SLICES_PER_KEY = 64
# Caps the bitmap of keys with lossy values at 262,144 rows, regardless of table size.
_LOSSY_SLICES = 2**24


@dataclass(frozen=True)
class Cell:
    """A source column and its target column. Builds SQL expressions for ``matched_rows``."""

    source: StructField
    target: StructField

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def kind(self) -> str:
        """The type family of both columns, or ``other`` if they differ."""
        type_families = {
            canonical.get_type_family(self.field(side).dataType) for side in SIDES
        }
        return type_families.pop() if len(type_families) == 1 else "other"

    def field(self, side: str) -> StructField:
        return self.source if side == "source" else self.target

    def value(self, side: str) -> str:
        return f"any_value({side}, true).{quote_identifier(self.field(side).name)}"

    def text(self, side: str) -> str:
        return canonical.cell_text(self.value(side), self.field(side).dataType)

    @property
    def stored_equal(self) -> str:
        """SQL predicate for equality before normalization. Cheap, and implies equal text."""
        types = [self.field(side).dataType for side in SIDES]
        values = [self.value(side) for side in SIDES]
        if self.kind == "other":
            values = [self.text(side) for side in SIDES]
        elif self.kind == "time":
            values = list(map(canonical.as_timestamp_ntz, values, types))
        elif all(
            isinstance(data_type, canonical.FLOATING_TYPES) for data_type in types
        ):
            values = list(map(canonical.as_double, values, types))
        elif self.kind == "number" and not all(
            isinstance(data_type, (IntegralType, DecimalType)) for data_type in types
        ):
            values = list(map(canonical.exact_number_text, values, types))
        return f"({values[0]} <=> {values[1]})"

    @property
    def differs(self) -> str:
        """SQL predicate that is true if the canonical texts differ."""
        return f"(NOT {self.stored_equal} AND {self.text('source')} != {self.text('target')})"


def cells_of(pair: TablePair, column_names: Iterable[str] | None = None) -> list[Cell]:
    """Pair all source and target columns by position, or only ``column_names`` by name."""
    source, target = pair.tables
    if column_names is not None:
        return [Cell(source.field(name), target.field(name)) for name in column_names]
    if len(source.fields) != len(target.fields):
        raise ValueError(
            f"the sides of {pair.name} differ in width; use align_columns first"
        )
    return list(map(Cell, source.fields, target.fields))


def as_target_columns(pair: TablePair) -> list[str]:
    """Return expressions that cast and rename source columns to the target schema."""
    return [
        f"{canonical.convert_type(quote_identifier(c.name), c.source.dataType, c.target.dataType)} "
        f"AS {quote_identifier(c.target.name)}"
        for c in cells_of(pair)
    ]


class ChangedRows(NamedTuple):
    """The ``pair`` filtered to its changed keys, and the total number of keys ``compared``."""

    pair: TablePair
    compared: int


def filter_changed_rows(pair: TablePair, cells: Sequence[Cell]) -> ChangedRows:
    """Keep the keys with one row on each side whose cells differ in their canonical text.

    Changed keys are detected by fingerprint, so unchanged rows are never compared cell by cell. If
    the keys can be broadcast, those rows are not shuffled either. Otherwise, a bitmap of key hashes
    filters out most of them before the join, although it saturates at tens of millions of keys.
    """

    def key_and_text_exprs(table: Table) -> list[str]:
        row_text = canonical.concat_canonical_text(
            cell.field(table.side) for cell in cells
        )
        return [f"{table.row_key} AS _row_key", f"{row_text} AS text"]

    comparison_aggs = exprs(
        "count(1) = 2 AND count_if(side = 'source') = 1 AS matched",
        f"{' OR '.join(f'bit_xor({half}) != 0' for half in FINGERPRINT)} AS differs",
    )
    observation = Observation()
    changed_keys = Saved(
        union_tables(pair.tables, key_and_text_exprs)
        .selectExpr("side", "_row_key", *fingerprint("text"))
        .groupBy("_row_key")
        .agg(*comparison_aggs)
        .observe(observation, *exprs("count_if(matched) AS compared"))
        .filter("matched AND differs")
        .select("_row_key")
    )
    slice_expr = hash_slice("_row_key", _SLICES_PER_KEY * changed_keys.count)
    bitmap = (
        None
        if changed_keys.fits_broadcast
        else build_slice_bitmap(changed_keys.rows.selectExpr(slice_expr))
    )

    def filter_to_changed_keys(table: Table) -> DataFrame:
        rows = table.rows.selectExpr("*", f"{table.row_key} AS _row_key")
        if bitmap:
            rows = filter_marked_slices(rows, slice_expr, bitmap)
        return lookup(
            rows,
            changed_keys.rows,
            ["_row_key"],
            "left_semi",
            fits_broadcast=changed_keys.fits_broadcast,
        ).drop("_row_key")

    source, target = map(filter_to_changed_keys, pair.tables)
    return ChangedRows(
        replace(pair, source=source, target=target), observation.get["compared"]
    )


def only_lossy(pair: TablePair, cells: Sequence[Cell]) -> tuple[TablePair, list[Cell]]:
    """Keep the rows and cells where normalization could hide a difference in stored values.

    This requires a lossy value on at least one side: one that normalization trims, rounds or
    truncates. These are found by a scan with no shuffle. Columns without lossy values are excluded,
    columns with many are kept in full, and columns with few keep their values only for keys that
    pass a bitmap filter. A key keeps all of its rows or none, so duplicate keys remain detectable.
    """

    def lossy_condition(cell: Cell, side: str) -> str | None:
        field = cell.field(side)
        return canonical.may_lose_precision(
            quote_identifier(field.name), field.dataType
        )

    cells_by_flag = {
        f"_lossy_{index}": cell
        for index, cell in enumerate(cells)
        if cell.kind != "other" and any(lossy_condition(cell, side) for side in SIDES)
    }
    if not cells_by_flag:
        return pair, []
    has_integer_keys = all(
        isinstance(k.dataType, IntegralType) for t in pair.tables for k in t.key_fields
    )

    def slice_expr(table: Table) -> str:
        # Integer keys hash identically on both sides without the cost of converting them to text.
        bigint_keys = [
            f"CAST({table.column(key)} AS BIGINT)"
            for key in table.keys
            if has_integer_keys
        ]
        return hash_slice(", ".join(bigint_keys) or table.row_key, _LOSSY_SLICES)

    def slice_and_flag_exprs(table: Table) -> list[str]:
        flag_exprs = (
            f"{lossy_condition(cell, table.side) or 'false'} AS {flag}"
            for flag, cell in cells_by_flag.items()
        )
        return [slice_expr(table), *flag_exprs]

    observation = Observation()
    flagged = Saved(
        union_tables(pair.tables, slice_and_flag_exprs)
        .select("_slice", *cells_by_flag)
        .observe(observation, *exprs("count(1) AS scanned"))
        .filter(" OR ".join(cells_by_flag))
    )
    lossy_slices = flagged.rows.unpivot(
        "_slice", list(cells_by_flag), "flag", "lossy"
    ).filter("lossy")
    key_counts = dict(
        lossy_slices.groupBy("flag")
        .agg(*exprs("approx_count_distinct(_slice)"))
        .collect()
    )
    lossy_flags = [flag for flag in cells_by_flag if flag in key_counts]
    # Combined, the sparse columns must leave most bitmap bits unset and exclude most keys.
    # The approximate key counts affect only performance, never the result.
    key_budget = min(observation.get["scanned"] // len(SIDES), _LOSSY_SLICES) // 4
    sparse_flags = [
        flag
        for flag in lossy_flags
        if key_counts[flag] * len(lossy_flags) <= key_budget
    ]
    bitmap = (
        build_slice_bitmap(flagged.rows.filter(" OR ".join(sparse_flags)))
        if sparse_flags
        else None
    )
    flagged.discard()

    def apply_bitmap(table: Table) -> DataFrame:
        if not bitmap:
            return table.rows
        if sparse_flags == lossy_flags:
            return filter_marked_slices(table.rows, slice_expr(table), bitmap)
        fields = (cells_by_flag[flag].field(table.side) for flag in sparse_flags)
        names = [field.name for field in fields if field not in table.key_fields]
        return null_unless_marked(table.rows, names, slice_expr(table), bitmap)

    source, target = map(apply_bitmap, pair.tables)
    return replace(pair, source=source, target=target), [
        cells_by_flag[flag] for flag in lossy_flags
    ]


def matched_rows(pair: TablePair, cells: Sequence[Cell], *columns: str) -> DataFrame:
    """Return ``row_key`` and the given cell expressions for keys with one row on each side.

    Unlike a join, grouping pre-aggregates duplicate keys within each task and avoids row fan-out.
    """
    sides = []
    for table in pair.tables:
        names = ", ".join(
            dict.fromkeys(
                quote_identifier(cell.field(table.side).name) for cell in cells
            )
        )
        sides.append(
            table.rows.selectExpr(
                f"{table.row_key} AS row_key", f"struct({names}) AS {table.side}"
            )
        )
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True)
    # Inside the aggregation, the expressions compile into many small methods. A separate
    # projection would compile into one method, too large for the JVM's JIT compiler.
    aggregates = exprs(*columns, "count(source) = 1 AND count(target) = 1 AS _matched")
    return rows.groupBy("row_key").agg(*aggregates).filter("_matched").drop("_matched")
