"""Placing rows in ranges without a join or a shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from copyproof.functions.sql import string_literal, quote_identifier


def with_range_number(
    rows: DataFrame, value: str, bounds: Sequence[str] | Sequence[int], name: str
) -> DataFrame:
    """Add the column ``name``: 1 plus the number of ascending ``bounds`` below the expression.

    Null lies above all bounds. This is a binary search written out as one column per step, each
    with the bounds that it can meet, so it runs in generated code, which a lambda would not.
    """
    if not bounds:
        return rows.selectExpr("*", f"1L AS {name}")
    element = "STRING" if isinstance(bounds[0], str) else "BIGINT"
    depth = len(bounds).bit_length()
    steps = []
    for level in range(depth):
        stride = 2 ** (depth - level)
        pivots = string_literal(json.dumps(list(bounds[stride // 2 - 1 :: stride])))
        pivot = f"get(from_json({pivots}, 'ARRAY<{element}>'), _node_{level})"
        steps.append(
            f"2 * _node_{level} + if({pivot} < _sought, 1, 0) AS _node_{level + 1}"
        )
    found = f"1L + if(_sought IS NULL, {len(bounds)}, _node_{depth})"
    # The two one-row generators fence the steps in. The optimizer would otherwise copy all bounds
    # into each branch of a union below, and expand the steps exponentially into a filter above.
    return (
        rows.selectExpr("*", f"posexplode(array({value})) AS (_node_0, _sought)")
        .selectExpr("*", *steps)
        .selectExpr(
            *map(quote_identifier, rows.columns), f"explode(array({found})) AS {name}"
        )
    )
