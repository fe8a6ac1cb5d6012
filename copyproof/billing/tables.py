"""Metadata and readers for the billing Parquet tables: ``src_*`` (source) and ``tgt_*`` (target)."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.frames import run_in_parallel
from copyproof.model import (
    DEFAULT_CHUNKS,
    SIDES,
    Catalog,
    ChangeFeed,
    ForeignKey,
    Table,
    TablePair,
)
from copyproof.sources.stores import FolderStore

SOURCE_SCHEMA = "BILLING"
TARGET_SCHEMA = "billing"
MANIFEST = "billing"
PREFIXES = {"source": "src_", "target": "tgt_"}

KEYS = {
    "tariffs": ("tariff_code",),
    "accounts": ("account_id",),
    "invoices": ("invoice_id",),
    "charges": ("invoice_id", "line_no"),
}
CODE_COLUMNS = {
    "accounts": ("zone_code",),
    "invoices": ("status", "currency"),
    "charges": ("tariff_code", "tax_rate"),
}

_INVOICE_FK_COLUMNS = ("invoice_id", "account_id")
FOREIGN_KEYS = (
    ForeignKey(
        "accounts_parent_fk", "accounts", ("parent_id",), "accounts", ("account_id",)
    ),
    ForeignKey(
        "invoices_account_fk", "invoices", ("account_id",), "accounts", ("account_id",)
    ),
    ForeignKey(
        "charges_account_fk", "charges", ("account_id",), "accounts", ("account_id",)
    ),
    ForeignKey(
        "charges_invoice_fk",
        "charges",
        _INVOICE_FK_COLUMNS,
        "invoices",
        _INVOICE_FK_COLUMNS,
    ),
    ForeignKey(
        "charges_tariff_fk", "charges", ("tariff_code",), "tariffs", ("tariff_code",)
    ),
)

INVOICE_FEED = ChangeFeed(
    key="invoice_id",
    columns=(
        "invoice_id",
        "account_id",
        "status",
        "currency",
        "amount",
        "fx_rate",
        "issued_at",
        "due_on",
        "memo",
        "row_version",
        "updated_at",
    ),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables in parallel, since each requires file listing and schema inference."""
    return run_in_parallel(spark, lambda name: read(spark, data_dir, name), names)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table as a file stream. Using a glob lets the path be a file or a directory."""
    return spark.readStream.schema(schema).parquet(f"{data_dir}/{{{name}}}.parquet")


def pairs(
    spark: SparkSession, data_dir: str, *names: str, chunks: int = DEFAULT_CHUNKS
) -> list[TablePair]:
    """Read the named source/target table pairs, or all four if no names are given."""
    names = names or tuple(KEYS)
    prefixed_names = [PREFIXES[side] + name for name in names for side in SIDES]
    dfs = read_all(spark, data_dir, *prefixed_names)
    return [
        TablePair(name, source, target, KEYS[name], chunks)
        for name, source, target in zip(names, dfs[::2], dfs[1::2])
    ]


def pair(
    spark: SparkSession, data_dir: str, name: str, chunks: int = DEFAULT_CHUNKS
) -> TablePair:
    return pairs(spark, data_dir, name, chunks=chunks)[0]


def read_side_tables(spark: SparkSession, data_dir: str, side: str) -> list[Table]:
    """Read all four tables from either the source or the target."""
    dfs = read_all(spark, data_dir, *(PREFIXES[side] + name for name in KEYS))
    return [Table(name, side, df, KEYS[name]) for name, df in zip(KEYS, dfs)]


def catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(*read_all(spark, data_dir, "catalog_columns", "catalog_constraints"))


def store(spark: SparkSession, data_dir: str, side: str) -> FolderStore:
    """Return one side's table store. As in the databases, only target names are case-sensitive."""
    path_template = PREFIXES[side] + "{table}.parquet"
    fold_case = str.lower if side == "source" else str
    return FolderStore(
        spark, data_dir, path_template, fold_case=fold_case, only_schema=TARGET_SCHEMA
    )
