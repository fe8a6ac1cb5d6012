"""Test canonical text, row hashes and sort keys against values computed by hand or in Python."""

import math
import random
from bisect import bisect_left
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import permutations

import numpy as np
import pytest

from copyproof import Table
from copyproof.frames import create_local_df
from copyproof.functions.canonical import cell_text, convert_type
from copyproof.operators.range_search import with_range_number
from tests.support import collect_rows


def texts(spark, data_type: str, values: list) -> list[str]:
    table = Table(
        "t", "source", create_local_df(spark, [(v,) for v in values], f"v {data_type}")
    )
    return [text for (text,) in collect_rows(table.rows.selectExpr(table.text("v")))]


def assert_texts(spark, data_type: str, cases: list[tuple]) -> None:
    assert texts(spark, data_type, [value for value, _ in cases]) == [
        text for _, text in cases
    ]


def test_row_text_and_hash_match_known_values(spark):
    rows = [
        (1, Decimal("1.50"), datetime(2024, 2, 29, 23, 59, 59, 999999), "ab  "),
        (2, None, None, None),
        (3, Decimal("100.00"), datetime(2024, 1, 1), None),
        (4, Decimal("-0.25"), datetime(1970, 1, 1), " x"),
    ]
    schema = "id long, amount decimal(12,2), ts timestamp_ntz, `odd.na``me` string"
    table = Table("t", "source", create_local_df(spark, rows, schema))
    assert collect_rows(
        table.rows.selectExpr(f"{table.row_text} a", f"{table.row_hash} b")
    ) == [
        ("1|1.5|2024-02-29T23:59:59.999|ab", 291732780),
        ("2|∅|∅|∅", -1179229687),
        ("3|100|2024-01-01T00:00:00.000|∅", -1301381520),
        ("4|-0.25|1970-01-01T00:00:00.000| x", 2136173034),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_canonicalizes_numbers(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    doubles = [
        (-0.0, "0"),
        (1e-10, "0"),
        (-1e-10, "0"),
        (1e-7, "0.0000001"),
        (2.5e-9, "0.000000003"),
        (-2.5e-9, "-0.000000003"),
        (100.0, "100"),
        (1e7, "10000000"),
        (12345678901.23, "12345678901.23"),
        (2e23, "2" + "0" * 23),
        (1e29, "1.0E29"),
        (-1.25e31, "-1.25E31"),
        (math.nan, "NaN"),
        (-math.inf, "-Infinity"),
        (None, "∅"),
    ]
    assert_texts(spark, "double", doubles)
    assert_texts(
        spark, "float", [(0.1, "0.1"), (1.1e10, "11000000000"), (math.inf, "Infinity")]
    )
    decimals = [
        ("0", "0"),
        ("1E-7", "0.0000001"),
        ("-4E-10", "0"),
        ("9.9999999995", "10"),
    ]
    assert_texts(
        spark, "decimal(18,10)", [(Decimal(value), text) for value, text in decimals]
    )
    assert_texts(spark, "decimal(38,0)", [(Decimal(100), "100")])


@pytest.mark.parametrize(
    ("data_type", "width"), [("double", np.float64), ("float", np.float32)]
)
def test_floats_use_shortest_decimal_representation(spark, data_type, width):
    rng = random.Random(1)
    values = [
        width(f"{rng.uniform(-9, 9):.{rng.randint(0, 17)}f}e{rng.randint(-12, 27)}")
        for _ in range(5000)
    ]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    rounded = (
        context.quantize(Decimal(str(value)), Decimal("1E-9")) for value in values
    )
    expected = [
        f"{context.normalize(number):f}" if number else "0" for number in rounded
    ]
    assert texts(spark, data_type, list(map(float, values))) == expected


def test_timestamps_truncate_to_milliseconds_regardless_of_session_timezone(spark):
    timestamps = [
        (datetime(2024, 3, 10, 2, 30), "2024-03-10T02:30:00.000"),
        (datetime(2024, 1, 1, 0, 0, 0, 500000), "2024-01-01T00:00:00.500"),
        (datetime(1969, 12, 31, 23, 59, 59, 999500), "1969-12-31T23:59:59.999"),
        (datetime(1, 1, 1), "0001-01-01T00:00:00.000"),
    ]
    assert_texts(spark, "timestamp_ntz", timestamps)
    assert_texts(
        spark, "timestamp", [(v.replace(tzinfo=UTC), text) for v, text in timestamps]
    )
    assert_texts(
        spark, "date", [(date(2024, 2, 29), "2024-02-29T00:00:00.000"), (None, "∅")]
    )


def test_datetime_conversions_preserve_canonical_text(spark):
    midnight = datetime(2024, 3, 10)
    row = (midnight.date(), midnight, midnight.replace(tzinfo=UTC))
    df = create_local_df(spark, [row], "a date, b timestamp_ntz, c timestamp")
    conversions = [
        cell_text(
            convert_type(source.name, source.dataType, target.dataType), target.dataType
        )
        for source, target in permutations(df.schema, 2)
    ]
    assert set(df.selectExpr(*conversions).first()) == {"2024-03-10T00:00:00.000"}


def test_escapes_separator_and_null_marker_in_strings(spark):
    cases = [
        ("a|b", "a\\|b"),
        ("∅", "\\∅"),
        ("\\", "\\\\"),
        ("   ", ""),
        (" A\t ", " A\t"),
    ]
    assert_texts(spark, "string", cases)


def test_canonicalizes_boolean_binary_and_nested_types(spark):
    assert_texts(spark, "boolean", [(True, "true"), (None, "∅")])
    assert_texts(spark, "binary", [(b"\x00\xab", "00AB"), (b"", "")])
    assert_texts(
        spark, "array<int>", [([3, None, 12], "[3,null,12]"), ([], "[]"), (None, "∅")]
    )
    assert_texts(
        spark, "array<string>", [(['a","b', "null", None], '["a\\",\\"b","null",null]')]
    )
    assert_texts(spark, "array<array<double>>", [([[1.50], None], "[[1.5],null]")])
    assert_texts(
        spark, "map<string,int>", [([("b", 1), ("a", None)], '{"a":null,"b":1}')]
    )
    assert_texts(
        spark,
        "struct<a:int,b:string>",
        [({"a": 1, "b": "|"}, '(1,"\\|")'), (None, "∅")],
    )


@pytest.mark.parametrize(
    ("data_type", "ascending"),
    [
        ("long", [-(2**63), -100, -99, -10, -9, -1, 0, 9, 10, 2**63 - 1]),
        ("decimal(9,3)", list(map(Decimal, "-10 -1.5 -1 -0.01 0 1 1.001 10".split()))),
        (
            "double",
            [
                -math.inf,
                -1e300,
                -1.5,
                -1e-300,
                0.0,
                1e-300,
                2.0,
                1e30,
                math.inf,
                math.nan,
            ],
        ),
        (
            "string",
            ["", "A", "a", "a\0", "a\0\0", "a ", "ab", "é", "\uffff", "\U0001f600"],
        ),
        (
            "timestamp_ntz",
            [datetime(1969, 1, 1), datetime(1969, 1, 1, 0, 0, 0, 1), datetime.max],
        ),
    ],
)
def test_sort_key_preserves_value_order_with_nulls_last(spark, data_type, ascending):
    keys = [(first, second) for first in [*ascending, None] for second in (-1, 5, None)]
    table = Table(
        "t", "source", create_local_df(spark, keys, f"a {data_type}, b int"), ("a", "b")
    )
    sort_keys = collect_rows(table.rows.selectExpr(f"{table.sort_key} AS key"))
    assert sort_keys == sorted(set(sort_keys))


@pytest.mark.parametrize(
    "bounds", [[], ["m"], ["${x}", "'", "\\", "b", "b", "é", "\U0001f600"]]
)
def test_range_numbers_match_binary_search(spark, bounds):
    values = ["", "a", "c", "zz", *bounds]
    df = create_local_df(spark, [(value,) for value in [*values, None]], "v string")
    expected = [(value, bisect_left(bounds, value) + 1) for value in values]
    expected.append((None, len(bounds) + 1))
    assert collect_rows(with_range_number(df, "v", bounds, "n")) == expected
