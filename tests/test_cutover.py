"""Test migration trial loads, mismatch diagnostics and cutover sign-off."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from copyproof import ForeignKey, Table, TablePair
from copyproof.billing import differences, runs, tables
from copyproof.frames import create_local_df
from copyproof.operators.column_search import infer_column_mapping
from copyproof.operators.fit import check_type_fit
from copyproof.operators.hotspots import damage_hotspots
from copyproof.operators.sequences import compute_restart_values
from copyproof.plans.signoff import sign_off
from copyproof.plans.trial_load import trial_load
from tests.support import assert_same_rows, make_pair, read_report_rows, collect_rows
from tests.tiny_billing import write_tiny_tables

CHILD_SCHEMA = "id long, parent long"


def make_foreign_key(child: str, parent: str) -> ForeignKey:
    return ForeignKey(f"{child}_fk", child, ("parent",), parent, ("id",))


def test_rejected_table_blocks_all_dependent_tables(spark, tmp_path):
    # The source has a null foreign key and a pre-existing orphan; neither affects sign-off.
    rows = [(1, 1), (2, None), (3, 99)]
    pairs = [
        replace(make_pair(spark, CHILD_SCHEMA, rows, rows), name=name)
        for name in "abcd"
    ]
    foreign_keys = [make_foreign_key("b", "a"), make_foreign_key("c", "b")]

    def run_sign_off() -> tuple:
        verdicts = [
            row.verdict
            for row in sign_off(pairs, foreign_keys, str(tmp_path)).collect()
        ]
        return verdicts, read_report_rows(tmp_path / "decision")[0]["decision"]

    assert run_sign_off() == (["ACCEPTED"] * 4, "go")
    pairs[0] = replace(pairs[0], target=pairs[0].target.filter("id != 2"))
    pairs[3] = replace(pairs[3], target=pairs[3].target.drop("id"))
    assert run_sign_off() == (["REJECTED", "BLOCKED", "BLOCKED", "REJECTED"], "no-go")
    assert [
        (r["pair"], r["row_key"]) for r in read_report_rows(tmp_path / "bad_keys")
    ] == [("a", "2")]
    assert read_report_rows(tmp_path / "signoff")[3]["error"].startswith(
        "MissingColumn"
    )


def test_trial_load_rejects_only_invalid_and_orphaned_rows(spark, tmp_path):
    midnight = datetime(2024, 1, 1)
    noon = datetime(2024, 1, 1, 12)
    links = [(1, None), (2, 3), (3, 2), (6, 5), (7, 6)]
    rows = [(*link, "ok  ", midnight) for link in links] + [
        (4, 1, "long", noon),
        (5, 1, "", noon),
    ]
    pair = TablePair(
        "t",
        create_local_df(spark, rows, f"{CHILD_SCHEMA}, code string, day timestamp_ntz"),
        create_local_df(spark, [], f"{CHILD_SCHEMA}, code string, day date"),
    )
    for _ in range(2):
        totals_df = trial_load(
            [pair], {("t", "code"): 2}, [make_foreign_key("t", "t")], str(tmp_path)
        )
        assert totals_df.filter("outcome = 'loaded'").first().row_count == 3
        assert spark.read.parquet(f"{tmp_path}/loaded/t").schema == pair.target.schema
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/rejected/t").select("id", "reason"),
            [(4, "too_long"), (5, "altered"), (6, "orphan"), (7, "orphan")],
        )


def test_trial_load_reads_source_once_to_validate_and_once_to_reconcile(
    spark, tmp_path
):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: read_count.add(1) or str(value), "string")
    source_df = spark.range(20).select(
        "id", F.lit(0).alias("parent"), counting_udf("id").alias("code")
    )
    pair = TablePair("t", source_df, source_df)
    totals_df = trial_load(
        [pair], {("t", "code"): 1}, [make_foreign_key("t", "t")], str(tmp_path)
    )
    assert_same_rows(
        totals_df.select("outcome", "row_count"), [("loaded", 10), ("too_long", 10)]
    )
    assert read_count.value == 2 * 20


def test_rejection_cascades_through_self_referencing_composite_key(spark, tmp_path):
    rows = [
        (1, None, "a", "long"),
        (2, 1, "a", ""),
        (1, None, "b", ""),
        (2, 1, "b", ""),
    ]
    pair = make_pair(
        spark, f"{CHILD_SCHEMA}, zone string, code string", [*rows, (3, 2, "a", "")], []
    )
    fk = ForeignKey("fk", "t", ("zone", "parent"), "t", ("zone", "id"))
    totals_df = trial_load([pair], {("t", "code"): 2}, [fk], str(tmp_path))
    assert_same_rows(
        totals_df.select("outcome", "row_count"),
        [("loaded", 2), ("too_long", 1), ("orphan", 2)],
    )


def test_numeric_cast_alters_values_when_range_or_scale_narrows(spark):
    source_schema = (
        "a int, b int, c decimal(5,2), d decimal(5,2), e decimal(5,2), f float"
    )
    target_schema = (
        "a long, b byte, c decimal(18,10), d decimal(6,4), e decimal(9,1), f double"
    )
    source_df = create_local_df(
        spark, [(300, 300, *[Decimal("999.99")] * 3, 0.1), (None,) * 6], source_schema
    )
    result_df = check_type_fit(
        [TablePair("t", source_df, create_local_df(spark, [], target_schema))]
    )
    altered_counts = dict(collect_rows(result_df.select("column_name", "rows_altered")))
    assert altered_counts == {"a": 0, "b": 1, "c": 0, "d": 1, "e": 1, "f": 0}


def test_sequence_restart_value_is_at_least_one_or_null_if_exhausted(spark):
    rows_by_table = {"empty": [], "negative": [(-7,)], "full": [(2**63 - 1,)]}
    pairs = [
        replace(make_pair(spark, "id long", [], rows), name=name)
        for name, rows in rows_by_table.items()
    ]
    result_df = compute_restart_values(pairs, [], spark.range(5).toDF("other")).select(
        "pair", "next_value"
    )
    assert_same_rows(result_df, [("empty", 1), ("negative", 1), ("full", None)])


def test_reports_only_minimal_hotspot_segments(spark):
    source_df = spark.range(1000).selectExpr(
        "id", "id % 10 AS a", "id DIV 10 % 10 AS b"
    )
    dimensions = {"a": "a", "b": "nullif(b, 7)"}
    pair = TablePair(
        "t", source_df, source_df.filter("a != 1 AND NOT (a = 2 AND b = 7)"), ("id",)
    )
    assert_same_rows(
        damage_hotspots(pair, dimensions),
        [(1, None, 100, 100, 1 / 0.11), (2, None, 10, 10, 1 / 0.11)],
    )
    assert damage_hotspots(replace(pair, target=source_df), dimensions).isEmpty()


def test_maps_columns_by_agreement_then_by_name(spark):
    source_rows = [(n, n, n, "x ", None) for n in range(6)] + [(None, 9, 9, "x", None)]
    target_rows = [
        (n, "x" if n else "X", str(n), None) for n in (0, 1, 2, 3, 4, 5, 5, None)
    ]
    source_df = create_local_df(
        spark, source_rows, "id int, b int, a int, code string, unused int"
    )
    target_df = create_local_df(
        spark, target_rows, "no long, flag string, text string, unused int"
    )
    sides = Table("t", "source", source_df, ("id",)), Table(
        "t", "target", target_df, ("no",)
    )
    assert_same_rows(
        infer_column_mapping(*sides),
        [
            ("a", "text", "paired", 5, 5, 1.0),
            ("code", "flag", "paired", 5, 4, 0.8),
            ("b", None, "source_only", None, None, None),
            ("unused", None, "source_only", None, None, None),
            (None, "unused", "target_only", None, None, None),
        ],
    )


def test_meter_column_mapping_matches_brute_force(spark, data_dir):
    def load_rows_by_key(name: str) -> dict[str, dict]:
        table = Table("meters", "source", tables.read(spark, data_dir, name))
        key, *value_columns = table.rows.columns
        rows = collect_rows(
            table.rows.selectExpr(*map(table.text, [key, *value_columns]))
        )
        keys = [row[0] for row in rows if row[0] != "∅"]
        return {
            row[0]: dict(zip(value_columns, row[1:]))
            for row in rows
            if keys.count(row[0]) == 1
        }

    source = load_rows_by_key("src_meters")
    target = load_rows_by_key("tgt_meters")
    joined_rows = [(source[key], target[key]) for key in source.keys() & target.keys()]
    candidates, expected = [], []
    for src_col in joined_rows[0][0]:
        for tgt_col in joined_rows[0][1]:
            matches = [
                x[src_col] == y[tgt_col]
                for x, y in joined_rows
                if (x[src_col], y[tgt_col]) != ("∅", "∅")
            ]
            if matches and 5 * sum(matches) >= 4 * len(matches):
                candidates.append(
                    (
                        -Fraction(sum(matches), len(matches)),
                        src_col,
                        tgt_col,
                        len(matches),
                        sum(matches),
                    )
                )
    for _, src_col, tgt_col, *counts in sorted(candidates):
        if not any(src_col == row[0] or tgt_col == row[1] for row in expected):
            expected.append((src_col, tgt_col, *counts))
    result_df = differences.infer_column_mapping(spark, data_dir).filter(
        "status = 'paired'"
    )
    assert len(expected) > 50
    assert_same_rows(result_df.drop("status", "agreement"), expected)


def test_settings_apply_to_entire_run(spark, tiny_dir, tmp_path):
    rows = runs.reconcile_from_settings(
        spark, tiny_dir, output_dir=str(tmp_path)
    ).collect()
    checksums = {
        (row.side, row.chunk_id): row.chunk_sum for row in rows if row.line_no == 3
    }
    # Target key 27 sorts third lexicographically, which moves account 4 from chunk 4 to chunk 5.
    assert len(checksums) == 9 and checksums["source", 4] == checksums["target", 5]
    assert {row.schema_name for row in rows} == {"BILLING", "cutover"}
    assert [row[4:] for row in rows if row.line_no == 2] == [
        ("MISSING", *[None] * 4)
    ] * 2
    (missing,) = read_report_rows(tmp_path / "missing_tables")
    assert (missing["target_schema"], missing["side"]) == ("cutover", "source")
    (audit,) = read_report_rows(tmp_path / "fk_orphans_cutover")
    assert "PATH_NOT_FOUND" in audit["error"]

    summary_columns = list(read_report_rows(tmp_path / "recon_summary")[0])
    runs.compare_counts(spark, tiny_dir, str(tmp_path))
    assert list(read_report_rows(tmp_path / "recon_summary")[0]) == summary_columns


def test_failed_audit_overwrites_its_report_without_affecting_others(
    spark, data_dir, tmp_path
):
    write_tiny_tables(data_dir, tmp_path)
    # Deliberately corrupt the catalog and create a fake report from a previous run.
    (tmp_path / "catalog_constraints.parquet").write_text("not a table")
    report_dir = tmp_path / "out" / "fk_orphans_billing"
    report_dir.mkdir(parents=True)
    (report_dir / "old.csv").write_text("fk_name,orphan_rows\nall_fine,0\n")
    result_df = runs.reconcile_with_fk_reports(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    )
    expected_reports = {
        "recon_summary",
        "recon_chunks",
        "mismatched_chunks",
        "missing_tables",
    }
    assert {row.report for row in result_df.collect()} == expected_reports
    (failure,) = read_report_rows(report_dir)
    assert failure["error"] and not failure["fk_name"]
