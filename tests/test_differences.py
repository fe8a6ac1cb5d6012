"""Tests for row-level and cell-level diffs on small datasets with known results."""

import hashlib
import itertools
import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from copyproof import TablePair
from copyproof.frames import create_local_df
from copyproof.operators import cells, drill_down, mapping, patterns, rows
from tests.support import assert_same_rows, make_pair, row_hash, collect_rows

NOON = datetime(2024, 3, 10, 12)


def test_detects_changed_rows_despite_32_bit_hash_collision(spark):
    notes_by_hash = {}
    for note in map(str, itertools.count()):
        if (
            colliding_note := notes_by_hash.setdefault(row_hash(f"1|{note}"), note)
        ) != note:
            break
    pair = make_pair(spark, "id int, note string", [(1, note)], [(1, colliding_note)])
    assert collect_rows(rows.row_diff([pair])) == [("t", "1", "changed", 1, 1)]
    assert collect_rows(rows.prefiltered_row_diff([pair])) == [
        ("t", "1", "changed", 1, 1)
    ]
    assert collect_rows(rows.compare_by_owner([pair], "id")) == [
        (1, 1, 1, False, False)
    ]


def test_drill_down_skips_bucket_whose_differences_cancel_out(spark):
    def md5_hex(key: int) -> str:
        return hashlib.md5(str(key).encode()).hexdigest()

    seen = {}
    for key in itertools.count():
        colliding_key = seen.setdefault((md5_hex(key)[0], row_hash(f"{key}|x")), key)
        if md5_hex(colliding_key)[1] != md5_hex(key)[1]:
            break
    pair = make_pair(
        spark, "id int, note string", [(key, "x")] * 20, [(colliding_key, "x")] * 20
    )
    assert drill_down.narrow_mismatches([pair]).isEmpty()


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "string",
            # The mis-encoded strings are synthetic test data.
            [
                ("a", None, "became_null"),
                (None, "∅", "was_null"),
                ("Éa", "éA", "case"),
                ("a b\r\n", "ab\n", "white_space"),
                ("abc", "", "truncated"),
                ("né", "nÃ©", "encoding"),
                ("one", "two", "other"),
            ],
        ),
        (
            "double",
            [
                (1.5, -1.5, "sign"),
                (0.0, 0.999999999, "rounding"),
                (math.inf, -math.inf, "other"),
            ],
        ),
        (
            "timestamp_ntz",
            [
                (NOON, NOON - timedelta(hours=12), "time_shift"),
                (NOON, NOON - timedelta(milliseconds=999), "time_precision"),
                (NOON, NOON + timedelta(seconds=1), "other"),
            ],
        ),
    ],
)
def test_classifies_diff_causes(spark, data_type, cases):
    source, target = (
        [(key, case[side]) for key, case in enumerate(cases)] for side in (0, 1)
    )
    result_df = cells.count_diff_causes(
        [make_pair(spark, f"id int, v {data_type}", source, target)]
    )
    assert_same_rows(result_df, [("t", "v", cause, 1) for _, _, cause in cases])


def test_tolerance_bounds_are_inclusive(spark):
    source = [(key, 1.0, NOON, "Open", "", 1) for key in range(3)]
    target = [
        (0, 1.01, NOON + timedelta(seconds=1, microseconds=999), "OPEN ", None, 2),
        (1, 1.010000001, NOON - timedelta(seconds=1.001), "Open", "", 1),
        (2, math.nan, None, "shut", "x", 1),
    ]
    schema = "id int, amount double, at timestamp_ntz, status string, memo string, version int"
    tolerances = cells.Tolerances(
        {"amount": Decimal("0.01"), "at": timedelta(seconds=1)},
        ["version"],
        ["status"],
        True,
    )
    assert_same_rows(
        cells.tolerant_diff(make_pair(spark, schema, source, target), tolerances),
        [(1, ["amount", "at"]), (2, ["amount", "at", "status", "memo"])],
    )


def test_counts_masked_differences_across_data_types(spark):
    price = Decimal("1.50")
    source = [(1, 0.1, price, "a"), (2, 0.0, price, "a "), (3, None, None, None)]
    target = [(1, 0.1, 1.5, "a"), (2, 1e-12, 1.5000000001, "a"), (3, None, None, None)]
    pair = TablePair(
        "t",
        create_local_df(
            spark, source, "id int, rate float, price decimal(5,2), note string"
        ),
        create_local_df(
            spark, target, "id long, rate double, price double, note string"
        ),
        ("id",),
    )
    expected = [("t", column, 1) for column in ("rate", "price", "note")]
    assert_same_rows(cells.masked_differences([pair]), expected)


def test_json_is_compared_semantically(spark):
    nested_template = '{"a":[' * 20_000 + "%s" + "]}" * 20_000
    malformed = ['{"a":01}', '{"a":1.}', '{"a":"\t"}', '{"a":"\\x"}']
    malformed += ['{"a":[}]', '{"a"}', "{1:1}", "{}{}"]
    cases = [
        (
            '{"a":30,"b":{"x":1,"y":2}}',
            '{ "b": {"y":2,"x":1e0}, "a": 30.0 }',
            "equivalent",
            [],
        ),
        ('{"a":"é"}', '{"a":1,"a":"\\u00e9"}', "equivalent", []),
        (
            '{"a":[1,2],"B":true,"c":0}',
            '{"a":[2,1],"B":1,"c":-0}',
            "different",
            ["B", "a"],
        ),
        ('{"a":null}', "{}", "different", ["a"]),
        (
            '{"a":0.1}',
            '{"a":0.1000000000000000000000000000000000000001}',
            "different",
            ["a"],
        ),
        ("{}", "{} x", "invalid", []),
        ("{}", "[]", "invalid", []),
        ("{}", '{"a":NaN}', "invalid", []),
        ("{}", "{'a':1}", "invalid", []),
        ("", "{}", "invalid", []),
        ("{", None, "null_mismatch", []),
        (nested_template % "1", nested_template % "10e-1", "equivalent", []),
        (nested_template % "1", nested_template % "2", "different", ["a"]),
        (nested_template % "1", nested_template % "1,", "invalid", []),
        ('{"a":1e%s}' % ("9" * 5000), '{"a":0.1e1%s}' % ("0" * 5000), "equivalent", []),
        *(("{}", text, "invalid", []) for text in malformed),
    ]
    source, target = (
        [(key, case[side]) for key, case in enumerate(cases)] for side in (0, 1)
    )
    unreported_rows = [(-1, None), (-2, "{"), (-3, "{}")]
    pair = make_pair(
        spark,
        "id int, doc string",
        source + unreported_rows,
        target + unreported_rows + [(-3, "")],
    )
    expected = [(key, *case[2:]) for key, case in enumerate(cases)]
    assert_same_rows(cells.json_diff(pair, "doc"), expected)


def test_input_columns_can_share_names_with_output_columns(spark):
    schema = "row_key decimal(38,10), pair int, side int, source int, `a.b` int"
    source = [(Decimal(7), 1, 2, 3, 4)]
    target = [(Decimal(7), 1, 9, 3, 4)]
    pair = make_pair(spark, schema, source, target, keys=("row_key",))
    assert collect_rows(rows.row_diff([pair])) == [("t", "7", "changed", 1, 1)]
    assert collect_rows(cells.cell_diff([pair])) == [("t", "7", "side", "2", "9")]


def test_aligns_columns_by_name_and_explicit_mapping(spark):
    source_df = create_local_df(
        spark, [(1, 5, 0, 9), (2, 6, 0, 9)], "id int, a int, b int, old int"
    )
    target_df = create_local_df(spark, [(0, 5, 1), (0, 7, 2)], "NEW int, B int, ID int")
    pair = TablePair("t", source_df, target_df, ("id",))
    with pytest.raises(ValueError, match="align_columns"):
        cells.cell_diff([pair])
    aligned = mapping.align_columns(pair, {"a": "b"})
    assert aligned.unpaired == [("source", "b"), ("source", "old"), ("target", "NEW")]
    assert collect_rows(cells.cell_diff([aligned.pair])) == [("t", "2", "a", "6", "7")]


def test_diff_pattern_clustering_identifies_injected_faults(spark):
    source = [
        (n, n + 1.25, NOON + timedelta(minutes=n), f"café {n} of {n}")
        for n in range(60)
    ]
    # All faults, including the mis-encoded text, are synthetic.
    faults = [
        lambda key, amount, ts, name: (key, amount * 100, ts, name),
        lambda key, amount, ts, name: (key, amount, ts + timedelta(hours=2), name),
        lambda key, amount, ts, name: (key, amount, ts, name.replace("é", "?")),
        lambda key, amount, ts, name: (key, None, ts, name.partition(" of")[0]),
        lambda key, amount, ts, name: (key, amount, ts, name),
    ]
    target = [faults[row[0] % 5](*row) for row in source]
    pair = make_pair(
        spark, "id int, amount double, at timestamp_ntz, name string", source, target
    )
    assert_same_rows(
        patterns.cluster_diff_patterns([pair]).select("pattern", "row_count"),
        [
            ("amount: times 100.0", 12),
            ("at: plus 7200.0 s", 12),
            ('name: "é" became "?"', 12),
            ("amount: lost; name: cut at the end", 12),
        ],
    )
