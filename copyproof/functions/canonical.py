"""Canonical text: a single string representation per value, regardless of its database type.

All comparisons use this text. It deliberately ignores harmless differences caused by migrations:
trailing spaces, numeric scale, digits beyond the ninth decimal place and sub-millisecond precision.
It is independent of the session time zone and ANSI mode.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from copyproof.functions.sql import string_literal, quote_identifier

# Canonical row format.
NULL_TOKEN = "∅"
SEPARATOR = "|"
ESCAPE = "\\"
DECIMALS = 9

_WIDEST_DECIMAL = f"DECIMAL(38, {DECIMALS})"
_SCIENTIFIC_THRESHOLD = f"1E{38 - DECIMALS}"

FLOATING_TYPES = (FloatType, DoubleType)


def get_type_family(data_type: DataType) -> str:
    """Return the family that determines how a type is compared: number, time, string or other."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    if isinstance(data_type, (StringType, CharType, VarcharType)):
        return "string"
    return "other"


def concat_canonical_text(fields: Iterable[StructField]) -> str:
    """Concatenate the canonical text of several columns into an unambiguously delimited string."""
    cells = [
        cell_text(quote_identifier(field.name), field.dataType) for field in fields
    ]
    return f"concat_ws({', '.join([string_literal(SEPARATOR), *cells])})"


def cell_text(value: str, data_type: DataType) -> str:
    """Format a value as canonical text, replacing null with the null token."""
    return f"coalesce({value_text(value, data_type)}, '{NULL_TOKEN}')"


def value_text(value: str, data_type: DataType) -> str:
    """Format a value as canonical text, preserving nulls."""
    if isinstance(data_type, (IntegralType, BooleanType)):
        return f"CAST({value} AS STRING)"
    if isinstance(data_type, DecimalType):
        rounded = f"round({value}, {DECIMALS})" if data_type.scale > DECIMALS else value
        return exact_number_text(rounded, data_type)
    if isinstance(data_type, FLOATING_TYPES):
        return _floating_text(value, data_type)
    if get_type_family(data_type) == "time":
        return _time_text(value, data_type)
    if isinstance(data_type, BinaryType):
        return f"hex({value})"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return _nested_text(value, data_type)
    return _escape_chars(
        f"rtrim(CAST({value} AS STRING))", [ESCAPE, SEPARATOR, NULL_TOKEN]
    )


def may_lose_precision(value: str, data_type: DataType) -> str | None:
    """Build a predicate for whether canonicalising a number, time or string may be lossy.

    Return None for types whose canonical text is always lossless.
    """
    if isinstance(data_type, DecimalType) and data_type.scale > DECIMALS:
        return (
            f"{exact_number_text(value, data_type)} != {value_text(value, data_type)}"
        )
    if isinstance(data_type, FLOATING_TYPES):
        number = as_double(value, data_type)
        is_large = f"abs({value}) >= {_integral_threshold(data_type)}"
        return f"(round({number}, {DECIMALS}) != {number} OR {is_large})"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        seconds = f"extract(SECOND FROM {value})"
        return f"round({seconds}, 3) != {seconds}"
    if get_type_family(data_type) == "string":
        return f"rtrim({value}) != {value}"
    return None


def exact_number_text(value: str, data_type: DataType) -> str:
    """Format a number in plain decimal notation, without rounding."""
    if isinstance(data_type, FLOATING_TYPES):
        # 340 decimal places cover the smallest double, and adding zero normalises -0.0 to 0.0.
        digits = f"format_string('%.340f', {as_double(value, data_type)} + 0D)"
        return f"if({value} IS NULL, NULL, {_strip_trailing_zeros(digits)})"
    text = f"try_cast({value} AS STRING)"
    has_decimal_point = isinstance(data_type, DecimalType) and data_type.scale > 0
    return _strip_trailing_zeros(text) if has_decimal_point else text


def as_double(value: str, data_type: DataType) -> str:
    """Cast to double, preserving the decimal form: float 0.1 becomes 0.1, not 0.10000000149."""
    if not isinstance(data_type, FloatType):
        return f"CAST({value} AS DOUBLE)"
    is_large = (
        f"abs({value}) >= {_integral_threshold(data_type)} AND {is_finite(value)}"
    )
    return f"CAST(if({is_large}, {_shortest_scientific_text(value, data_type)}, CAST({value} AS STRING)) AS DOUBLE)"


def as_timestamp_ntz(value: str, data_type: DataType) -> str:
    """Convert to TIMESTAMP_NTZ, using midnight for dates and UTC for zone-aware timestamps."""
    if isinstance(data_type, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({value}), TIMESTAMP_NTZ '1970-01-01')"
    return f"CAST({value} AS TIMESTAMP_NTZ)"


def as_date(value: str, data_type: DataType) -> str:
    """Extract the calendar date from a date or timestamp."""
    if isinstance(data_type, DateType):
        return value
    return f"CAST({as_timestamp_ntz(value, data_type)} AS DATE)"


def convert_type(
    value: str, from_type: DataType, to_type: DataType, cast: str = "CAST"
) -> str:
    """Cast a value, preserving its canonical text as far as the target type allows."""
    if from_type == to_type:
        return value
    if isinstance(from_type, FloatType):
        value = as_double(value, from_type)
    elif get_type_family(from_type) == get_type_family(to_type) == "time":
        value = as_timestamp_ntz(value, from_type)
        if isinstance(to_type, TimestampType):
            value = f"concat(CAST({value} AS STRING), 'Z')"
    return f"{cast}({value} AS {to_type.simpleString()})"


def is_finite(value: str) -> str:
    """Build a predicate that rejects infinities and NaN, which Spark sorts above infinity."""
    return f"abs({value}) < CAST('Infinity' AS DOUBLE)"


def _strip_trailing_zeros(text_with_point: str) -> str:
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {text_with_point}))"


def _floating_text(value: str, data_type: DataType) -> str:
    text = f"CAST({value} AS STRING)"
    scientific = _shortest_scientific_text(value, data_type)
    # Fast path: most values already format as short plain decimals and skip the slow DECIMAL cast.
    no_exponent = f"abs({value}) >= 0.001D AND abs({value}) < 1E7"
    is_plain = f"{no_exponent} AND length({text}) <= {DECIMALS + 2}"
    digits = (
        f"if(abs({value}) < {_integral_threshold(data_type)}, {text}, {scientific})"
    )
    # Unlike CAST, try_cast formats a decimal without an exponent even when ANSI mode is off.
    rounded = f"try_cast(CAST({digits} AS {_WIDEST_DECIMAL}) AS STRING)"
    return rf"""CASE
        WHEN {value} = 0 THEN '0'
        WHEN abs({value}) < {_SCIENTIFIC_THRESHOLD}
            THEN {_strip_trailing_zeros(f"if({is_plain}, {text}, {rounded})")}
        WHEN {is_finite(value)} THEN regexp_replace({scientific}, r'(\.\d+?)0*e\+', '$1E')
        ELSE {text} END"""


def _integral_threshold(data_type: DataType) -> str:
    """Return the magnitude from which a floating-point type can only represent integers."""
    return f"{2**24 if isinstance(data_type, FloatType) else 2**53}D"


def _shortest_scientific_text(value: str, data_type: DataType) -> str:
    """Format a value in the shortest scientific notation that round-trips.

    Java 17 prints some large values with extra digits, such as 2E23 as 1.9999999999999998E23.
    """
    precisions = range(5, 9) if isinstance(data_type, FloatType) else range(14, 17)
    *short_formats, full_format = (f"'%.{precision}e'" for precision in precisions)
    number = f"CAST({value} AS DOUBLE)"
    type_name = data_type.simpleString()
    when_clauses = " ".join(
        f"WHEN CAST(format_string({fmt}, {number}) AS {type_name}) = {value} THEN {fmt}"
        for fmt in short_formats
    )
    return f"format_string(CASE {when_clauses} ELSE {full_format} END, {number})"


def _time_text(value: str, data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return f"concat(CAST({value} AS STRING), 'T00:00:00.000')"
    # Avoid date_format: it shifts times that fall in a DST gap of the session time zone.
    text = f"CAST({as_timestamp_ntz(value, data_type)} AS STRING)"
    seconds = f"replace(substring_index({text}, '.', 1), ' ', 'T')"
    milliseconds = f"rpad(substr(substring_index({text}, ':', -1), 4), 3, '0')"
    return f"concat({seconds}, '.', {milliseconds})"


def _escape_chars(text: str, chars: Iterable[str]) -> str:
    for char in chars:
        text = (
            f"replace({text}, {string_literal(char)}, {string_literal(ESCAPE + char)})"
        )
    return text


def _nested_text(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        members = [
            _member_text(f"{value}.{quote_identifier(f.name)}", f.dataType)
            for f in data_type
        ]
        joined = f"concat_ws(',', array({', '.join(members)}))"
        return f"if({value} IS NULL, NULL, concat('(', {joined}, ')'))"
    if isinstance(data_type, MapType):
        entry_key = _member_text("entry.key", data_type.keyType)
        entry_value = _member_text("entry.value", data_type.valueType)
        entries = f"transform(map_entries({value}), entry -> concat({entry_key}, ':', {entry_value}))"
        return f"concat('{{', array_join(sort_array({entries}), ','), '}}')"
    if isinstance(data_type.elementType, (IntegralType, BooleanType)):
        # A cast supports codegen, whereas a lambda falls back to interpreted evaluation.
        elements = f"CAST({value} AS ARRAY<STRING>)"
    else:
        elements = (
            f"transform({value}, item -> {_member_text('item', data_type.elementType)})"
        )
    return f"concat('[', array_join({elements}, ',', 'null'), ']')"


def _member_text(value: str, data_type: DataType) -> str:
    text = value_text(value, data_type)
    if get_type_family(data_type) == "string":
        quote = '"'
        text = f"concat('{quote}', {_escape_chars(text, [quote])}, '{quote}')"
    return f"coalesce({text}, 'null')"
