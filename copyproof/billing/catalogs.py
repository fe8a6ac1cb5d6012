"""Schema and catalog checks that can run before any data is loaded into the target."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.billing import tables
from copyproof.operators import catalog, dependencies, fit, schemas
from copyproof.scratch import Saved, new_scratch_path
from copyproof.sources import manifest
from copyproof.sources.reports import write_report


def parse_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all manifest entries and write invalid ones to the ``rejected_lines`` report."""
    entries = manifest.parse_manifest(tables.read(spark, data_dir, "manifest_lines"))
    output_dir = output_dir or new_scratch_path(spark, "reports")
    write_report(manifest.rejected_lines(entries), output_dir, "rejected_lines")
    return entries.drop("line_text")


def discover_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source tables that have a primary key, with their expected target table names."""
    return catalog.discover_tables(tables.catalog(spark, data_dir))


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys declared in the target, with their column names."""
    return catalog.discover_foreign_keys(tables.catalog(spark, data_dir))


def missing_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find keyed source tables missing from the target and write the ``missing_tables`` report."""
    missing_df = Saved(catalog.missing_tables(tables.catalog(spark, data_dir))).rows
    write_report(
        missing_df, output_dir or new_scratch_path(spark, "reports"), "missing_tables"
    )
    return missing_df


def get_normalization_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's source and target column normalization rules and whether they match."""
    return schemas.column_rules(tables.catalog(spark, data_dir))


def diff_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns that were dropped, added or redefined by the migration."""
    return schemas.schema_diff(tables.catalog(spark, data_dir))


def diff_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key constraints declared on only one side."""
    return schemas.constraint_diff(tables.catalog(spark, data_dir))


def check_manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the manifests list every source table and specify a unique key for each."""
    entries = manifest.parse_manifest(tables.read(spark, data_dir, "manifest_lines"))
    return schemas.manifest_coverage(tables.catalog(spark, data_dir), entries)


def check_length_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source strings that exceed the target column lengths."""
    source_tables = tables.read_side_tables(spark, data_dir, "source")
    return fit.check_length_fit(
        tables.catalog(spark, data_dir), tables.TARGET_SCHEMA, source_tables
    )


def check_type_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source values that cannot be cast losslessly to the target column types."""
    return fit.check_type_fit(tables.pairs(spark, data_dir))


def compute_fk_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table to a load wave so that its parent tables are loaded first."""
    return dependencies.fk_load_order(tables.catalog(spark, data_dir))


def find_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that must be cut over together because of foreign key dependencies."""
    return dependencies.migration_groups(tables.catalog(spark, data_dir))
