"""The settings file of a command-line run. ``examples/settings.toml`` shows every entry."""

import json
import os
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from copyproof.frames import DEFAULT_CONCURRENCY
from copyproof.model import DEFAULT_CHUNKS, Catalog
from copyproof.sources import dictionary
from copyproof.sources.jdbc import Connection, JdbcStore
from copyproof.sources.stores import CatalogStore, FolderStore, TableStore

_NAME_CASES = {"exact": str, "upper": str.upper, "lower": str.lower}


@dataclass(frozen=True, repr=False)
class SideSettings:
    """Location of the source or target tables: a JDBC ``url``, a ``folder``, or else a catalog."""

    schema: str | None = None
    name_case: str = "exact"
    url: str | None = None
    password_variable: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    connections: int = 16
    folder: str | None = None
    layout: str = "{schema}/{table}"
    storage: str = "parquet"
    only_schema: str | None = None
    spark_catalog: str | None = None

    def store(self, spark: SparkSession) -> TableStore:
        fold_case = _NAME_CASES[self.name_case]
        if self.url:
            options = {name: str(value) for name, value in self.options.items()}
            if self.password_variable:
                options["password"] = os.environ[self.password_variable]
            return JdbcStore(
                spark, Connection(self.url, options), fold_case, self.connections
            )
        if self.folder:
            return FolderStore(
                spark,
                self.folder,
                self.layout,
                self.storage,
                fold_case,
                self.only_schema,
            )
        return CatalogStore(spark, self.spark_catalog)


@dataclass(frozen=True)
class Settings:
    source: SideSettings
    target: SideSettings
    output_dir: str
    default_chunks: int = DEFAULT_CHUNKS
    max_rows: int | None = None
    concurrency: int = DEFAULT_CONCURRENCY
    empty_as_null: bool = False
    key_order: str = "value"
    fk_schema: str | None = None
    nulls_are_orphans: bool = True
    catalog_columns: str | None = None
    catalog_constraints: str | None = None

    def __post_init__(self) -> None:
        if self.key_order not in ("value", "text"):
            raise ValueError(f"key_order must be value or text, not {self.key_order!r}")

    @classmethod
    def load(cls, path: str) -> "Settings":
        return cls.parse(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def parse(cls, text: str, **substitutions: str) -> "Settings":
        """Parse TOML settings. Unknown keys raise an error so that typos aren't silently ignored.

        ``${name}`` placeholders in quoted strings are replaced with values from ``substitutions``.
        """
        for name, value in substitutions.items():
            text = text.replace(
                f"${{{name}}}", json.dumps(value, ensure_ascii=False)[1:-1]
            )
        config = tomllib.loads(text)
        source, target = (
            SideSettings(**config.pop(side)) for side in ("source", "target")
        )
        return cls(source, target, **config)

    def catalog(self, spark: SparkSession, side: str) -> Catalog:
        """Load the catalog from the Parquet exports if both are set, else from the side's database."""
        export_paths = (self.catalog_columns, self.catalog_constraints)
        if all(export_paths):
            return Catalog(*map(spark.read.parquet, export_paths))
        store = (self.source if side == "source" else self.target).store(spark)
        if not isinstance(store, JdbcStore):
            raise ValueError(
                f"the {side} has no url; set catalog_columns and catalog_constraints"
            )
        read = (
            dictionary.read_source_catalog
            if side == "source"
            else dictionary.read_target_catalog
        )
        return read(dictionary.view_reader(store))
