"""Run a full reconciliation and an optional foreign-key audit from a settings file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from copyproof.operators.mapping import empty_as_null
from copyproof.plans.audit import attempt_audit, foreign_keys_hold
from copyproof.plans.reconcile import Reconciler, RunResult
from copyproof.settings import Settings


class ConfiguredRun(NamedTuple):
    """A run's result, ``accepted`` if all tables match and any configured audit passes."""

    result: RunResult
    accepted: bool


def run_with_settings(
    spark: SparkSession,
    settings: Settings,
    manifest_lines: DataFrame | None = None,
    state_dir: str | None = None,
    strict: bool = False,
) -> ConfiguredRun:
    """Reconcile a manifest's entries, or else the source schema's keyed tables, and write reports.

    A target schema in the settings applies to every table. An error while running the audit
    produces a warning instead of raising.
    """
    reconciler = Reconciler(
        spark,
        settings.source.store(spark),
        settings.target.store(spark),
        max_rows=settings.max_rows,
        state_dir=state_dir,
        concurrency=settings.concurrency,
        prepare=empty_as_null if settings.empty_as_null else None,
        text_order=settings.key_order == "text",
    )
    run_options = {
        "target_schema": settings.target.schema,
        "output_dir": settings.output_dir,
        "default_chunks": settings.default_chunks,
    }
    if manifest_lines is None:
        catalog = settings.catalog(spark, "source")
        result = reconciler.run_schema(catalog, settings.source.schema, **run_options)
    else:
        result = reconciler.run_manifest(manifest_lines, strict=strict, **run_options)
    if settings.fk_schema is None:
        return ConfiguredRun(result, result.accepted)

    audit = attempt_audit(
        spark,
        lambda: settings.catalog(spark, "target"),
        reconciler.target,
        settings.fk_schema,
        settings.output_dir,
        nulls_are_orphans=settings.nulls_are_orphans,
        concurrency=settings.concurrency,
    )
    audit_passed = foreign_keys_hold(audit, settings.nulls_are_orphans)
    return ConfiguredRun(result, result.accepted and audit_passed)
