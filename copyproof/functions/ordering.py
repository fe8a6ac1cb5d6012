"""Order-preserving string encoding of key columns."""

from collections.abc import Iterable

from pyspark.sql.types import DataType, IntegralType, StructField

from copyproof.functions import canonical
from copyproof.functions.sql import quote_identifier


def sort_key(fields: Iterable[StructField], as_text: bool = False) -> str:
    """Build a string key that sorts by each column's value (strings by code point), nulls last.

    This lets tables whose keys differ in type and width share one plan, and keys from one side be
    compared with range bounds from the other. ``as_text`` sorts by canonical text (10 before 9).
    """
    parts = []
    for field in fields:
        value = quote_identifier(field.name)
        data_type = field.dataType
        parts.append(
            f"if({value} IS NULL, '~', concat('=', {_sort_key_part(value, data_type, as_text)}))"
        )
    return f"concat({', '.join(parts)})"


def _sort_key_part(value: str, data_type: DataType, as_text: bool) -> str:
    """Encode a value, followed by a terminator that sorts before any possible continuation."""
    family = canonical.get_type_family(data_type)
    if family == "time" and not as_text:
        return f"CAST({canonical.as_timestamp_ntz(value, data_type)} AS STRING), ' '"
    if family == "number":
        encode = canonical.value_text if as_text else _sortable_number
        return f"{encode(value, data_type)}, ' '"
    text = (
        value
        if family == "string" and not as_text
        else canonical.value_text(value, data_type)
    )
    return rf"replace({text}, '\u0000', '\u0000\u0001'), '\u0000\u0000'"


def _sortable_number(value: str, data_type: DataType) -> str:
    """Encode a number as sign, integer digit count and digits (nines' complement if negative)."""

    def encode_magnitude(digits: str) -> str:
        is_integral = isinstance(data_type, IntegralType)
        integer_part = digits if is_integral else f"substring_index({digits}, '.', 1)"
        return f"concat(CAST(100 + octet_length({integer_part}) AS STRING), {digits})"

    text = canonical.exact_number_text(value, data_type)
    complement = f"translate({encode_magnitude(f'substr({text}, 2)')}, '0123456789', '9876543210')"
    finite_key = (
        f"if({value} < 0, concat('0', {complement}, '~'), {encode_magnitude(text)})"
    )
    if not isinstance(data_type, canonical.FLOATING_TYPES):
        return finite_key
    # "-Infinity" sorts before the digits; "Infinity" and then "NaN" sort after them.
    return f"if({canonical.is_finite(value)}, {finite_key}, CAST({value} AS STRING))"
