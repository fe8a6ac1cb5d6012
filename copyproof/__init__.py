"""Validate with Spark that a migrated or replicated database matches its source."""

from copyproof.model import Catalog, ChangeFeed, ForeignKey, Table, TablePair

__all__ = ["Catalog", "ChangeFeed", "ForeignKey", "Table", "TablePair"]
