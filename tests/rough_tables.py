"""Inject synthetic data quality issues into the billing database, well beyond its existing ones.

The target tables and change feed get random nulls, duplicate rows and a hot key. The source gets
valid edge-case keys. The catalogs get case variants, duplicate names and ordinal lists that
reference no column.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from copyproof.billing.tables import KEYS

_NON_NULL_COLUMNS = {"change_id", "committed_at", "arrived_at"}
_EDGE_CASE_KEYS = {
    "tariff_code": ["", "Z", "Z ", "a|b", "∅", "\\", "é", "\U0001f600"],
    "account_id": [-(2**63), -10, -9, 0, 2**63 - 1],
    "invoice_id": [-(2**63), -10, -9, 0, 2**63 - 1],
}


def write_dirty_tables(data_dir: str, folder: Path) -> None:
    rng = random.Random(7)

    def rewrite_table(name: str, transform, *args) -> None:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = transform(table.to_pylist(), rng, *args)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )

    for name, keys in KEYS.items():
        rewrite_table(f"src_{name}", _with_edge_case_keys, keys[0])
        rewrite_table(f"tgt_{name}", _corrupt_target, keys)
    rewrite_table("invoice_changes", _corrupt_feed)
    rewrite_table("catalog_columns", _with_edge_case_columns)
    rewrite_table("catalog_constraints", _with_edge_case_constraints)
    rewrite_table("manifest_lines", _with_edge_case_entries)


def _with_edge_case_keys(rows: list[dict], rng: random.Random, key: str) -> list[dict]:
    return rows + [
        rows[0] | {key: value} for value in _EDGE_CASE_KEYS[key] if rng.random() < 0.8
    ]


def _with_nulls_and_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    nullable_columns = [column for column in rows[0] if column not in _NON_NULL_COLUMNS]
    for row in rng.sample(rows, len(rows) // 8):
        row[rng.choice(nullable_columns)] = None
    return rows + rng.sample(rows, len(rows) // 20) + [rows[3]] * (len(rows) // 5)


def _corrupt_target(
    rows: list[dict], rng: random.Random, keys: tuple[str, ...]
) -> list[dict]:
    hot_key = {key: rows[5][key] for key in keys}
    hot_key_rows = [row | hot_key for row in rng.sample(rows, len(rows) // 3)]
    rows = _with_edge_case_keys(rows, rng, keys[0])
    return _with_nulls_and_duplicates(rows, rng) + hot_key_rows


def _corrupt_feed(rows: list[dict], rng: random.Random) -> list[dict]:
    # Deduplicate before injecting nulls, since redeliveries of a change must stay identical.
    return _with_nulls_and_duplicates(
        list({row["change_id"]: row for row in rows}.values()), rng
    )


def _exclude_billing_schema(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["schema_name"].lower() != "billing"]


def _with_edge_case_columns(rows: list[dict], rng: random.Random) -> list[dict]:
    non_billing_rows = _exclude_billing_schema(rows)
    column_case_variants = [
        row | {"ordinal": -row["ordinal"], "column_name": row["column_name"].swapcase()}
        for row in rng.sample(non_billing_rows, 15)
    ]
    table_case_variants = [
        row | {"table_name": row["table_name"].title().swapcase()}
        for row in rng.sample(non_billing_rows, 15)
    ]
    return rows + column_case_variants + table_case_variants


def _with_edge_case_constraints(rows: list[dict], rng: random.Random) -> list[dict]:
    ordinal_lists = [None, [], [999], [1, None], [2, 1], [2], [1, 1]]
    extra_constraints = [
        row
        | {"constraint_name": rng.choice("!~") + row["constraint_name"]}
        | {rng.choice(["key_ordinals", "ref_ordinals"]): rng.choice(ordinal_lists)}
        for row in rng.sample(_exclude_billing_schema(rows), 80)
    ]
    return rows + extra_constraints


def _with_edge_case_entries(rows: list[dict], _: random.Random) -> list[dict]:
    entries = [
        "billing,Tariffs,BILLING,tariffs,Unit_Factor,7",
        "BILLING,TARIFFS,billing,Tariffs,tariff_code",
        "OTHER,TARIFFS,billing,tariffs,tariff_code",
        "BILLING,TARIFFS,billing,tariffs,tariff_code",
        "BILLING,TARIFFS,billing,tariffs,",
        ",,,,",
    ]
    return rows + [
        {"manifest": "billing", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(entries, 1000)
    ]
