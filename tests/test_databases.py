"""Tests for JDBC reads and checksums, using an in-memory Derby database in the test JVM."""

import uuid
from datetime import date

import pytest

from copyproof import Table
from copyproof.frames import create_local_df
from copyproof.operators.catalog import discover_foreign_keys, discover_tables
from copyproof.sources import dictionary
from tests.support import row_hash, collect_rows


def test_reads_target_catalog_from_system_tables(spark):
    views = {
        "information_schema.columns": (
            [
                ("s", "head", 1, "id", "bigint", None, "NO"),
                ("t", "line", 3, "up", "bigint", None, "YES"),
            ],
            ["string", "string", "int", "string", "string", "int", "string"],
        ),
        "pg_catalog.pg_namespace": ([(1, "s"), (2, "t")], ["long", "string"]),
        "pg_catalog.pg_class": (
            [(10, "head", 1), (11, "line", 2)],
            ["long", "string", "long"],
        ),
        "pg_catalog.pg_constraint": (
            [("pk", "p", 10, [1], 0, None), ("fk", "f", 11, [3], 10, [1])],
            ["string", "string", "long", "array<short>", "long", "array<short>"],
        ),
    }

    def read_view(view: str, columns: list[str]):
        rows, types = views[view]
        return create_local_df(
            spark, rows, ", ".join(map(" ".join, zip(columns, types, strict=True)))
        )

    foreign_keys_df = discover_foreign_keys(dictionary.read_target_catalog(read_view))
    assert collect_rows(foreign_keys_df) == [
        ("t", "line", "fk", "s", "head", ["up"], ["id"])
    ]
