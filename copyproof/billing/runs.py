"""End-to-end reconciliation runs and their initial row count checks."""

from contextlib import suppress
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyproof.billing import tables
from copyproof.frames import run_in_parallel, create_local_df, union_all
from copyproof.functions.sql import string_literal
from copyproof.model import DEFAULT_CHUNKS, SIDES, flatten_pairs
from copyproof.operators import counts
from copyproof.plans.audit import attempt_audit, audit_report_name
from copyproof.plans.configured_run import run_with_settings
from copyproof.plans.outcomes import PairSpec
from copyproof.plans.reconcile import Reconciler, RunStopped
from copyproof.plans.run_reports import count_summary
from copyproof.scratch import new_scratch_path
from copyproof.settings import Settings
from copyproof.sources.reports import read_report, write_report

MAX_CHECKSUM_ROWS = 50_000

_SUMMARY_COLUMNS = (
    "rows_source",
    "rows_target",
    "checksum_source",
    "checksum_target",
    "mismatched_chunks",
    "status",
)
_PAIRS = [
    PairSpec(name, tables.SOURCE_SCHEMA, name.upper(), tables.TARGET_SCHEMA, name, keys)
    for name, keys in sorted(tables.KEYS.items())
]

_REPORT_ROW_SCHEMA = (
    "report string, line_no bigint, side string, subject string, chunk_id bigint, "
    "chunk_sum bigint, row_count bigint, other_sum bigint, other_count bigint"
)
_REPORT_SELECT_EXPRS = {
    "recon_summary": [
        "line_no",
        "side",
        "table_name AS subject",
        "rows_exact AS row_count",
    ],
    "recon_chunks": [
        "line_no",
        "side",
        "table_name AS subject",
        "chunk_id",
        "chunk_sum",
        "rows_in_chunk AS row_count",
    ],
    "mismatched_chunks": [
        "line_no",
        "table_name AS subject",
        "chunk_id",
        "chunk_sum_source AS chunk_sum",
        "rows_source AS row_count",
        "chunk_sum_target AS other_sum",
        "rows_target AS other_count",
    ],
    "missing_tables": ["line_no", "source_table AS subject"],
}
_AUDIT_SELECT_EXPRS = ["fk_name AS subject", "orphan_rows AS row_count"]


def reconcile(
    spark: SparkSession,
    data_dir: str,
    source_schema: str = tables.SOURCE_SCHEMA,
    target_schema: str = tables.TARGET_SCHEMA,
    default_chunks: int = DEFAULT_CHUNKS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare row counts and checksums for every keyed table in a schema, and write the reports."""
    result = _build_reconciler(spark, data_dir).run_schema(
        tables.catalog(spark, data_dir),
        source_schema.upper(),
        target_schema,
        output_dir or new_scratch_path(spark, "reports"),
        default_chunks,
    )
    return result.pairs.select("source_table", *_SUMMARY_COLUMNS)


def reconcile_manifest(
    spark: SparkSession,
    data_dir: str,
    manifest: str = tables.MANIFEST,
    default_chunks: int = DEFAULT_CHUNKS,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reconcile each manifest entry using its configured key and chunk count."""
    result = _build_reconciler(spark, data_dir).run_manifest(
        _read_manifest_lines(spark, data_dir, manifest),
        output_dir or new_scratch_path(spark, "reports"),
        default_chunks,
        strict,
    )
    return result.pairs.select(
        "line_no", "source_table", "target_table", "chunks", *_SUMMARY_COLUMNS
    )


def reconcile_with_fk_reports(
    spark: SparkSession,
    data_dir: str,
    manifest: str = tables.MANIFEST,
    output_dir: str | None = None,
    fk_schema: str | None = tables.TARGET_SCHEMA,
) -> DataFrame:
    """Reconcile a manifest and audit foreign keys, then read back and return all report rows.

    The two tasks run in parallel and write separate reports, so an audit failure does not affect
    the other reports. A failed audit records the error in its own report and contributes no rows.
    """
    output_dir = output_dir or new_scratch_path(spark, "reports")

    def run_manifest() -> dict[str, DataFrame]:
        lines = _read_manifest_lines(spark, data_dir, manifest)
        return (
            _build_reconciler(spark, data_dir).run_manifest(lines, output_dir).reports
        )

    def run_audit() -> dict[str, DataFrame]:
        if fk_schema is None:
            return {}
        load_catalog = partial(tables.catalog, spark, data_dir)
        target_store = tables.store(spark, data_dir, "target")
        report = attempt_audit(spark, load_catalog, target_store, fk_schema, output_dir)
        return {audit_report_name(fk_schema): report}

    reports, audits = run_in_parallel(
        spark, lambda task: task(), [run_manifest, run_audit]
    )
    combined_df = create_local_df(spark, [], _REPORT_ROW_SCHEMA)
    for name, select_exprs in (
        _REPORT_SELECT_EXPRS | dict.fromkeys(audits, _AUDIT_SELECT_EXPRS)
    ).items():
        report_df = read_report(
            spark, output_dir, name, (reports | audits)[name].schema
        )
        projected_df = report_df.selectExpr(
            f"{string_literal(name)} AS report", *select_exprs
        )
        combined_df = combined_df.unionByName(projected_df, allowMissingColumns=True)
    return combined_df.filter("subject IS NOT NULL")


def reconcile_from_settings(
    spark: SparkSession,
    data_dir: str,
    manifest: str = tables.MANIFEST,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile a manifest using ``cutover.toml`` and list each entry's source and target chunks.

    A side with no chunks, such as for a missing or failed entry, has one row with null metrics.
    """
    settings = Settings.parse(
        files(__package__).joinpath("cutover.toml").read_text(encoding="utf-8"),
        data_dir=data_dir,
        output_dir=output_dir or new_scratch_path(spark, "reports"),
    )
    result, _ = run_with_settings(
        spark, settings, _read_manifest_lines(spark, data_dir, manifest)
    )
    sides_df = result.pairs.selectExpr(
        "line_no",
        """stack(2,
            'source', source_schema, source_table, status, rows_source,
            'target', target_schema, target_table, status, rows_target
        ) AS (side, schema_name, table_name, status, rows_exact)""",
    )
    chunks_df = result.reports["recon_chunks"].drop("pair", "schema_name", "table_name")
    return sides_df.join(chunks_df, ["line_no", "side"], "left")


def reconcile_with_size_limit(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = MAX_CHECKSUM_ROWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count rows in every table, but checksum only those with at most ``max_rows`` source rows."""
    reconciler = _build_reconciler(spark, data_dir, max_rows=max_rows)
    return reconciler.run(
        _PAIRS, output_dir or new_scratch_path(spark, "reports")
    ).pairs.selectExpr(
        "pair",
        "rows_source",
        "rows_target",
        "if(rows_source = rows_target, 'MATCH', 'DIFF') AS count_verdict",
        "status AS checksum_verdict",
        "mismatched_chunks",
    )


def reconcile_with_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at_pair: str = "invoices",
    state_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart by stopping partway through one table pair and resuming in a second run.

    Pairs are processed in name order. ``finished_in_run`` shows that none was processed twice.
    """
    state_dir = state_dir or new_scratch_path(spark, "progress")
    output_dir = output_dir or new_scratch_path(spark, "reports")

    def should_continue(spec: PairSpec, step: str) -> bool:
        return spec.name < stop_at_pair or (spec.name, step) == (stop_at_pair, "begin")

    with suppress(RunStopped):
        reconciler = _build_reconciler(
            spark, data_dir, state_dir=state_dir, may_continue=should_continue
        )
        reconciler.run(_PAIRS, output_dir)
    result = _build_reconciler(spark, data_dir, state_dir=state_dir).run(
        _PAIRS, output_dir
    )
    return result.pairs.select("pair", "finished_in_run", *_SUMMARY_COLUMNS)


def write_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile all four table pairs, then read back each report and return its row count."""
    output_dir = output_dir or new_scratch_path(spark, "reports")
    reports = _build_reconciler(spark, data_dir).run(_PAIRS, output_dir).reports
    return union_all(
        read_report(spark, output_dir, name, report.schema).selectExpr(
            f"{string_literal(name)} AS report", "count(1) AS row_count"
        )
        for name, report in reports.items()
    )


def read_table(
    spark: SparkSession, data_dir: str, side: str = "source", table: str = "invoices"
) -> DataFrame:
    """Read a table by name with its stored schema, exactly as a reconciliation run does."""
    return tables.store(spark, data_dir, side).open(tables.TARGET_SCHEMA, table).rows


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of every source and target table."""
    return counts.row_counts(flatten_pairs(tables.pairs(spark, data_dir)))


def compare_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare source and target row counts for each pair and write the ``recon_summary`` report."""
    row_counts = {
        (pair, side): count
        for pair, side, count in count_rows(spark, data_dir).collect()
    }
    summary = count_summary(spark, _PAIRS, row_counts)
    write_report(
        summary, output_dir or new_scratch_path(spark, "reports"), "recon_summary"
    )
    return counts.compare_counts(summary)


def preview_checksum_eligibility(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_CHECKSUM_ROWS
) -> DataFrame:
    """Preview which table pairs would be checksummed under the ``max_rows`` limit."""
    return counts.checksum_eligibility(
        counts.compare_counts(count_rows(spark, data_dir)), max_rows
    )


def _build_reconciler(spark: SparkSession, data_dir: str, **options) -> Reconciler:
    return Reconciler(
        spark, *(tables.store(spark, data_dir, side) for side in SIDES), **options
    )


def _read_manifest_lines(
    spark: SparkSession, data_dir: str, manifest: str
) -> DataFrame:
    return tables.read(spark, data_dir, "manifest_lines").filter(
        F.col("manifest") == manifest
    )
