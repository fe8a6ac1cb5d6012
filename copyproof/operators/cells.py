"""Cell-level comparison of rows that match one-to-one between source and target."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import run_in_parallel, create_local_df, union_all
from copyproof.functions.canonical import DECIMALS, NULL_TOKEN
from copyproof.functions.json_values import find_changed_keys
from copyproof.functions.sql import (
    exprs,
    string_literal,
    explode_records,
    quote_identifier,
    record,
)
from copyproof.model import SIDES, TablePair
from copyproof.operators.joins import lookup
from copyproof.operators.mapping import empty_as_null
from copyproof.operators.matching import (
    Cell,
    cells_of,
    matched_rows,
    filter_changed_rows,
    only_lossy,
)
from copyproof.scratch import Saved


@dataclass(frozen=True)
class Tolerances:
    """Accepted differences, by column name.

    ``within`` is the maximum absolute difference: a Decimal for numbers, a timedelta for times.
    """

    within: Mapping[str, Decimal | timedelta] = field(default_factory=dict)
    ignore: Collection[str] = ()
    ignore_case: Collection[str] = ()
    empty_as_null: bool = False


def changed_cells(pairs: Sequence[TablePair]) -> DataFrame:
    """Return the ``cell_diff`` output with each column's type family as ``kind``."""

    def build_candidate_expr(cell: Cell) -> str:
        return f"if({cell.stored_equal}, NULL, {record(_cell_exprs(cell))})"

    def diff_pair(pair: TablePair) -> DataFrame:
        cells = cells_of(pair)
        candidates_expr = (
            f"array({', '.join(map(build_candidate_expr, cells))}) AS cells"
        )
        changed_pair = filter_changed_rows(pair, cells).pair
        return matched_rows(
            changed_pair, cells, f"{string_literal(pair.name)} AS pair", candidates_expr
        )

    rows = union_all(run_in_parallel(pairs[0].source.sparkSession, diff_pair, pairs))
    cells = rows.selectExpr("pair", "row_key", "inline_outer(cells)")
    return cells.filter("source_text != target_text")


def cell_diff(pairs: Sequence[TablePair]) -> DataFrame:
    """Return every changed cell with its full canonical ``source_text`` and ``target_text``."""
    return changed_cells(pairs).drop("kind")


def count_diff_causes(pairs: Sequence[TablePair]) -> DataFrame:
    """Count changed cells by column and likely migration error, such as truncation or rounding."""
    without_whitespace = [rf"translate({side}_text, ' \t\r\n', '')" for side in SIDES]
    delta = number_delta("source_text", "target_text")
    cause_expr = rf"""CASE
        WHEN target_text = '{NULL_TOKEN}' THEN 'became_null'
        WHEN source_text = '{NULL_TOKEN}' THEN 'was_null'
        WHEN kind = 'string' THEN CASE
            WHEN lower(source_text) = lower(target_text) THEN 'case'
            WHEN {without_whitespace[0]} = {without_whitespace[1]} THEN 'white_space'
            WHEN startswith(source_text, target_text) THEN 'truncated'
            WHEN octet_length(source_text) > length(source_text) THEN 'encoding' END
        WHEN kind = 'number' AND {_try_cast_decimal("source_text", 38)} IS NOT NULL THEN CASE
            WHEN replace(source_text, '-') = replace(target_text, '-') THEN 'sign'
            WHEN abs({delta}) < 1 THEN 'rounding' END
        WHEN kind = 'time' THEN CASE
            WHEN substring_index(source_text, ':', -2) = substring_index(target_text, ':', -2)
                THEN 'time_shift'
            WHEN abs({time_delta("source_text", "target_text")}) < 1 THEN 'time_precision' END
        END"""
    causes = changed_cells(pairs).selectExpr(
        "*", f"coalesce({cause_expr}, 'other') AS cause"
    )
    return causes.groupBy("pair", "column_name", "cause").agg(
        *exprs("count(1) AS cells")
    )


def column_mismatch_rates(pairs: Sequence[TablePair]) -> DataFrame:
    """Compute the mismatch count and rate over the compared rows for each non-key column."""

    def count_mismatches(pair: TablePair) -> DataFrame:
        cells = cells_of(pair)
        key_cols = [key.name for key in pair.side("source").key_fields]
        changed_pair, compared_count = filter_changed_rows(pair, cells)
        counts = _count_per_column(
            changed_pair, cells, [cell.differs for cell in cells], "mismatches"
        )
        counts = counts.withColumn("compared", F.lit(compared_count).cast("long"))
        return counts.filter(~F.col("column_name").isin(key_cols))

    counts = union_all(
        run_in_parallel(pairs[0].source.sparkSession, count_mismatches, pairs)
    )
    return counts.selectExpr("*", "try_divide(mismatches, compared) AS mismatch_rate")


def masked_differences(pairs: Sequence[TablePair]) -> DataFrame:
    """Count cells with different raw values but equal canonical text, which checksums miss."""

    def count_masked_cells(pair: TablePair, cells: Sequence[Cell]) -> DataFrame:
        conditions = [
            f"NOT {cell.stored_equal} AND {cell.text('source')} = {cell.text('target')}"
            for cell in cells
        ]
        return _count_per_column(pair, cells, conditions, "masked_cells").drop(
            "compared"
        )

    spark = pairs[0].source.sparkSession
    lossy_pairs = run_in_parallel(
        spark, lambda pair: only_lossy(pair, cells_of(pair)), pairs
    )
    counts = [count_masked_cells(pair, cells) for pair, cells in lossy_pairs if cells]
    if not counts:
        return create_local_df(
            spark, [], "pair string, column_name string, masked_cells bigint"
        )
    return union_all(counts).filter("masked_cells > 0")


def value_recodings(
    pairs: Sequence[TablePair], code_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find the source-to-target value changes in each pair's code columns.

    ``share`` is the fraction of a source code's matched rows that map to the target code. A value
    near 1 suggests an intentional mapping, and a value near 0 an accidental change.
    """

    def select_codes(pair: TablePair) -> DataFrame:
        cells = cells_of(pair, code_columns[pair.name])
        codes_expr = (
            f"array({', '.join(record(_cell_exprs(cell)) for cell in cells)}) AS cells"
        )
        return matched_rows(
            pair, cells, f"{string_literal(pair.name)} AS pair", codes_expr
        )

    group_cols = ["pair", "column_name", "source_text"]
    mapping_counts = Saved(
        union_all(map(select_codes, pairs))
        .selectExpr("pair", "inline_outer(cells)")
        .groupBy(*group_cols, "target_text")
        .agg(*exprs("count(1) AS row_count"))
    )
    totals = mapping_counts.rows.groupBy(*group_cols).agg(
        *exprs("sum(row_count) AS total")
    )
    changes = mapping_counts.rows.filter("source_text != target_text")
    with_totals = lookup(
        changes,
        totals,
        group_cols,
        "inner",
        fits_broadcast=mapping_counts.fits_broadcast,
    )
    return with_totals.selectExpr("* EXCEPT (total)", "row_count / total AS share")


def tolerant_diff(pair: TablePair, tolerances: Tolerances) -> DataFrame:
    """Return the keys and ``differing_columns`` of rows whose differences exceed the tolerances."""
    source = pair.side("source")
    limits = {
        source.field(name).name: limit for name, limit in tolerances.within.items()
    }
    ignored_cols = {source.field(name).name for name in tolerances.ignore}
    case_insensitive_cols = {source.field(name).name for name in tolerances.ignore_case}

    def build_mismatch_condition(cell: Cell) -> str:
        before = cell.text("source")
        after = cell.text("target")
        limit = limits.get(cell.name)
        if isinstance(limit, timedelta):
            within_tolerance = (
                f"abs({time_delta(before, after)}) <= {limit.total_seconds():f}"
            )
        elif limit is not None:
            within_tolerance = (
                f"abs({number_delta(before, after)}) <= {Decimal(str(limit)):f}"
            )
        elif cell.name in case_insensitive_cols:
            within_tolerance = f"lower({before}) = lower({after})"
        else:
            return cell.differs
        return f"{cell.differs} AND ({within_tolerance}) IS NOT TRUE"

    if tolerances.empty_as_null:
        pair = empty_as_null(pair)
    keys = cells_of(pair, pair.keys)
    cells = [cell for cell in cells_of(pair) if cell.name not in ignored_cols]
    name_exprs = ", ".join(
        f"if({build_mismatch_condition(cell)}, {string_literal(cell.name)}, NULL)"
        for cell in cells
    )
    diff_expr = f"array_compact(array({name_exprs})) AS differing_columns"
    rows = matched_rows(
        filter_changed_rows(pair, cells).pair,
        keys + cells,
        *_key_exprs(keys),
        diff_expr,
    )
    return rows.filter("size(differing_columns) > 0").drop("row_key")


def json_diff(pair: TablePair, column: str) -> DataFrame:
    """Classify JSON documents whose text changed: null_mismatch, invalid, equivalent or different.

    ``changed_members`` lists the top-level keys that differ. Identical strings are never parsed.
    """
    keys = cells_of(pair, pair.keys)
    (json_cell,) = cells_of(pair, [column])
    json_exprs = (f"{json_cell.value(side)} AS {side}_json" for side in SIDES)
    rows = matched_rows(pair, [*keys, json_cell], *_key_exprs(keys), *json_exprs)
    changed_rows = rows.filter("NOT (source_json <=> target_json)")
    changed_keys = find_changed_keys(F.col("source_json"), F.col("target_json"))
    return changed_rows.withColumn("members", changed_keys).selectExpr(
        *(quote_identifier(key.name) for key in keys),
        """CASE
            WHEN source_json IS NULL OR target_json IS NULL THEN 'null_mismatch'
            WHEN members IS NULL THEN 'invalid'
            WHEN size(members) = 0 THEN 'equivalent'
            ELSE 'different' END AS verdict""",
        "coalesce(members, array()) AS changed_members",
    )


def number_delta(before: str, after: str) -> str:
    """Build SQL for ``after - before`` on canonical numbers; null unless both are decimals."""
    # At maximum precision, Spark would reduce the scale by one to make room for a carry digit.
    exact, wide = (
        f"try_subtract({_try_cast_decimal(after, p)}, {_try_cast_decimal(before, p)})"
        for p in (37, 38)
    )
    return f"coalesce({exact}, {_try_cast_decimal(wide, 38)})"


def time_delta(before: str, after: str) -> str:
    """Build SQL for ``after - before`` on canonical timestamps, in seconds to three decimals."""
    interval = (
        f"try_cast({after} AS TIMESTAMP_NTZ) - try_cast({before} AS TIMESTAMP_NTZ)"
    )
    return f"CAST(CAST({interval} AS INTERVAL SECOND) AS DECIMAL(18, 3))"


def _cell_exprs(cell: Cell) -> dict[str, str]:
    text_exprs = {f"{side}_text": cell.text(side) for side in SIDES}
    return {
        "column_name": string_literal(cell.name),
        "kind": string_literal(cell.kind),
        **text_exprs,
    }


def _try_cast_decimal(value: str, precision: int) -> str:
    return f"try_cast({value} AS DECIMAL({precision}, {DECIMALS}))"


def _key_exprs(keys: Sequence[Cell]) -> list[str]:
    return [f"{key.value('source')} AS {quote_identifier(key.name)}" for key in keys]


def _count_per_column(
    pair: TablePair, cells: Sequence[Cell], conditions: Sequence[str], name: str
) -> DataFrame:
    flags = matched_rows(
        pair, cells, *(f"{cond} AS hit_{i}" for i, cond in enumerate(conditions))
    )
    totals = flags.selectExpr(
        "count(1) AS compared",
        *(f"count_if(hit_{i}) AS hits_{i}" for i in range(len(cells))),
    )
    unpivot_expr = explode_records(
        {
            "column_name": string_literal(cell.name),
            "compared": "compared",
            name: f"hits_{i}",
        }
        for i, cell in enumerate(cells)
    )
    return totals.selectExpr(f"{string_literal(pair.name)} AS pair", unpivot_expr)
