"""Cluster changed rows by diff pattern, without a predefined list of error types.

Each changed cell gets several specific candidate explanations, such as "times 100", "plus 3600 s"
or "'\u00e9' became '?'", and one generic fallback. The cell is assigned the candidate that is most
frequent in its column, or the fallback if none has enough support. Rows with the same explanations
in the same columns form a cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.functions.canonical import NULL_TOKEN
from copyproof.functions.sql import exprs
from copyproof.model import TablePair
from copyproof.operators.cells import changed_cells, number_delta, time_delta
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved

_COLUMN_KEYS = ["pair", "column_name"]
_EXPLANATION_KEYS = [*_COLUMN_KEYS, "explanation"]

# Expressions over the output of ``_with_edits``. Ties in support are broken by list order.
_FALLBACK_EXPLANATION = f"""CASE
    WHEN target_text = '{NULL_TOKEN}' THEN 'lost'
    WHEN source_text = '{NULL_TOKEN}' THEN 'filled in'
    WHEN kind = 'time' THEN if(gap < 0, 'earlier', 'later')
    WHEN kind = 'number' THEN if(abs(gap) < 1, 'off by a fraction', 'replaced')
    WHEN added = '' THEN if(tail = 0, 'cut at the end', 'shortened')
    WHEN removed = '' THEN 'extended'
    WHEN octet_length(removed) > length(removed) THEN 'non-ASCII text edited'
    ELSE 'edited' END"""
_SPECIFIC_EXPLANATIONS = [
    f"concat('set to \"', nullif(target_text, '{NULL_TOKEN}'), '\"')",
    "if(ratio = 1, 'last digits changed', concat('times ', ratio))",
    "concat('plus ', gap, if(kind = 'time', ' s', ''))",
    f"""if(kind = 'string' AND '{NULL_TOKEN}' NOT IN (source_text, target_text),
        concat('"', removed, '" became "', added, '"'), NULL)""",
    "if(lower(removed) = lower(added), 'case changed', NULL)",
]


def cluster_diff_patterns(
    pairs: Sequence[TablePair], min_cells: int = 3, min_fraction: float = 0.05
) -> DataFrame:
    """Return the ``changed_columns``, row count and an ``example_key`` per pair and ``pattern``.

    A specific explanation must apply to at least ``min_cells`` and at least ``min_fraction`` of its
    column's changed cells. Every changed row belongs to exactly one cluster.
    """
    candidates_expr = f"posexplode(array({', '.join([_FALLBACK_EXPLANATION, *_SPECIFIC_EXPLANATIONS])})) AS (place, explanation)"
    candidates = Saved(
        _with_edits(changed_cells(pairs))
        .selectExpr(*_COLUMN_KEYS, "row_key", candidates_expr)
        .filter("explanation IS NOT NULL")
    )
    cells_per_column = (
        candidates.rows.filter("place = 0").groupBy(*_COLUMN_KEYS).count()
    )
    frequent_explanations = (
        candidates.rows.filter("place > 0")
        .groupBy(*_EXPLANATION_KEYS)
        .agg(*exprs("count(1) AS support"))
        .filter(f"support >= {min_cells:d}")
        # Safe to broadcast: at most one row per column of the compared tables.
        .join(F.broadcast(cells_per_column), _COLUMN_KEYS)
        .filter(f"support >= count * {min_fraction}")
    )
    scored_candidates = lookup(
        candidates.rows,
        frequent_explanations,
        _EXPLANATION_KEYS,
        "left",
        fits_broadcast=candidates.fits_broadcast,
    )

    best_explanation = "max_by(explanation, struct(coalesce(support, 0), -place))"
    cell_changes = (
        scored_candidates.filter("place = 0 OR support IS NOT NULL")
        .repartition("pair", "row_key")
        .groupBy("pair", "row_key", "column_name")
        .agg(*exprs(f"concat(column_name, ': ', {best_explanation}) AS change"))
    )
    row_patterns = cell_changes.groupBy("pair", "row_key").agg(
        *exprs(
            "array_join(sort_array(collect_list(change)), '; ') AS pattern",
            "sort_array(collect_list(column_name)) AS changed_columns",
        )
    )
    return row_patterns.groupBy("pair", "pattern", "changed_columns").agg(
        *exprs("count(1) AS row_count", "min(row_key) AS example_key")
    )


def _with_edits(cells: DataFrame) -> DataFrame:
    """Add the delta (``gap``) and ``ratio`` of the values, and the ``removed`` and ``added`` text.

    The latter two exclude the common prefix and suffix, whose lengths are ``head`` and ``tail``.
    """
    ratio = (
        "try_divide(try_cast(target_text AS DOUBLE), try_cast(source_text AS DOUBLE))"
    )
    return cells.selectExpr(
        "*",
        f"""CASE kind
            WHEN 'number' THEN CAST({number_delta("source_text", "target_text")} AS DOUBLE)
            WHEN 'time' THEN CAST({time_delta("source_text", "target_text")} AS DOUBLE)
            END AS gap""",
        f"if(kind = 'number', round({ratio}, 6), NULL) AS ratio",
        f"{_common_prefix_length('source_text', 'target_text')} AS head",
        "reverse(substr(source_text, head + 1)) AS old_rest",
        "reverse(substr(target_text, head + 1)) AS new_rest",
        f"{_common_prefix_length('old_rest', 'new_rest')} AS tail",
        "reverse(substr(old_rest, tail + 1)) AS removed",
        "reverse(substr(new_rest, tail + 1)) AS added",
    )


def _common_prefix_length(first: str, second: str) -> str:
    """Return SQL that finds the length of two strings' common prefix by binary search."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(30)))
    return f"""aggregate(array({steps}), 0, (same, step) -> if(
        same + step <= length({first}) AND startswith({second}, left({first}, same + step)),
        same + step, same))"""
