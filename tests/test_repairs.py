"""Tests that repairs restore the source data and are idempotent."""

from dataclasses import replace
from datetime import date, datetime

from copyproof import TablePair
from copyproof.frames import create_local_df
from copyproof.operators.fit import check_type_fit
from copyproof.plans.repair import reload_mismatched_ranges, repair_targets
from tests.support import assert_same_rows, make_pair, read_report_rows, collect_rows

DAY = date(2024, 1, 1)
MIDNIGHT = datetime(2024, 1, 1)
NOON = datetime(2024, 1, 1, 12)


def test_repair_fixes_all_mismatches_except_lossy_casts(spark, tmp_path):
    source = [
        (1, 0.1, MIDNIGHT, "kept  "),
        (2, 0.1, MIDNIGHT, "x"),
        (3, 0.1, NOON, "x"),
    ]
    target = [
        (1, 0.1, DAY, "kept"),
        (2, 0.1, DAY, "x"),
        (2, 0.2, DAY, "x"),
        (None, 0.1, DAY, "x"),
    ]
    pair = TablePair(
        "t",
        create_local_df(
            spark, source, "id int, rate float, day timestamp_ntz, note string"
        ),
        create_local_df(spark, target, "id long, rate double, day date, note string"),
        ("id",),
    )
    expected_rows = [(1, 0.1, DAY, "kept"), (2, 0.1, DAY, "x"), (3, 0.1, DAY, "x")]
    first_run_actions = {"2": "replace", "3": "insert", "∅": "delete"}
    for counts, actions in [
        ((1, 1, 1), first_run_actions),
        ((0, 0, 1), {"3": "replace"}),
    ]:
        result_df = repair_targets([pair], str(tmp_path)).drop("checksum_after")
        assert collect_rows(result_df) == [("t", *counts, 3, 1)]
        assert_same_rows(spark.read.parquet(f"{tmp_path}/repaired/t"), expected_rows)
        corrections = read_report_rows(tmp_path / "corrections" / "t")
        assert {row["row_key"]: row["action"] for row in corrections} == actions


def test_type_fit_check_detects_lossy_casts(spark):
    rows = [(1, MIDNIGHT), (300, NOON), (400, None)]
    source_df = create_local_df(spark, rows, "n int, t timestamp_ntz")
    result_df = check_type_fit(
        [TablePair("t", source_df, create_local_df(spark, [], "n tinyint, t date"))]
    )
    assert_same_rows(
        result_df.select("column_name", "rows_altered"), [("n", 2), ("t", 1)]
    )


def test_reload_overwrites_only_mismatched_ranges_and_is_idempotent(spark, tmp_path):
    # Trailing whitespace identifies source rows without causing a range mismatch.
    source = [(key, "x ") for key in range(30)]
    target = [(key, "x") for key in [*range(1, 30), None]]
    pair = make_pair(spark, "id int, note string", source, target, chunks=3)
    reloaded = reload_mismatched_ranges(pair, str(tmp_path))
    assert collect_rows(reloaded.ranges.drop("chunk_sum_after")) == [
        (1, 9, 10),
        (3, 11, 10),
    ]
    assert_same_rows(reloaded.copy, source[:10] + target[9:19] + source[20:])

    def get_file_mtimes() -> set:
        return {
            (path, path.stat().st_mtime_ns) for path in tmp_path.glob("t/*=*/*.parquet")
        }

    files_before = get_file_mtimes()
    assert reload_mismatched_ranges(pair, str(tmp_path)).ranges.isEmpty()
    assert get_file_mtimes() == files_before

    # Remove the entire middle range from the source. The persisted range bounds still apply.
    filtered_pair = replace(pair, source=pair.source.filter("id NOT BETWEEN 10 AND 19"))
    assert collect_rows(
        reload_mismatched_ranges(filtered_pair, str(tmp_path)).ranges
    ) == [(2, 10, 0, 0)]
    unchanged_files = {
        file for file in files_before if not file[0].parent.name.endswith("=2")
    }
    assert get_file_mtimes() == unchanged_files != files_before


def test_reload_from_empty_source_empties_target_copy(spark, tmp_path):
    reloaded = reload_mismatched_ranges(
        make_pair(spark, "id int", [], [(1,)]), str(tmp_path)
    )
    assert collect_rows(reloaded.ranges) == [(1, 1, 0, 0)]
    assert reloaded.copy.isEmpty()
