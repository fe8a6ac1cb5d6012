"""Spark SQL expression builders for per-row array operations."""


def let(body: str, /, **bindings: str) -> str:
    """Bind named values in ``body``. Each is evaluated once and may reference earlier bindings.

    A column alias does not guarantee single evaluation: Spark may inline its expression into a
    filter, or into a lambda where it is re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build an inclusive prefix scan of an array using ``combine_template``, such as ``{} + {}``.

    Uses log n doubling passes, because appending to an accumulator would copy n arrays.
    """
    step_expr = combine_template.format("_total", "_totals[_at - shiftleft(1, _pass)]")
    return let(
        f"""aggregate(
            sequence(0, CAST(log2(greatest(size(_values), 1)) AS INT)), _values,
            (_totals, _pass) -> transform(
                _totals, (_total, _at) -> if(_at >= shiftleft(1, _pass), {step_expr}, _total)))""",
        _values=array_expr,
    )
