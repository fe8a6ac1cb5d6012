"""A synthetic billing database small enough to calculate all expected results by hand."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

JANUARY = datetime(2024, 1, 5, 12)
FEBRUARY = datetime(2024, 2, 1)

_ACCOUNT_COLUMNS = "account_id parent_id account_name zone_code opened_on"
_INVOICE_COLUMNS = "invoice_id account_id status currency amount issued_at row_version"
_CHARGE_COLUMNS = "invoice_id line_no account_id tariff_code amount service_on"
_CURRENT_INVOICE = (10, 3, "OPEN ", "EUR", Decimal(10), JANUARY, 2)
_STALE_INVOICE = (10, 3, "NEW", "EUR", Decimal(1000), JANUARY, 1)

# Maps each table name to its populated columns and rows. All other columns are null.
_TABLES = {
    "src_tariffs": ("tariff_code", [("A",)]),
    "tgt_tariffs": ("tariff_code", []),
    "src_accounts": (
        _ACCOUNT_COLUMNS,
        [
            (1, None, "Ann", "N  ", datetime(2024, 1, 2)),
            (2, 1, "Bob", "S  ", datetime(2024, 1, 1)),
            (3, None, "Cyrus", "S  ", datetime(2024, 1, 1)),
            (4, None, "Ann", "N  ", datetime(2024, 1, 3)),
        ],
    ),
    "tgt_accounts": (
        _ACCOUNT_COLUMNS,
        [
            (1, None, "Ann", "N", date(2024, 1, 2)),
            (2, 1, "Bob", "S", date(2024, 1, 1)),
            (3, None, "Cyrus", "s", date(2024, 1, 1)),
            (4, None, "Ann", "N", date(2024, 1, 3)),
            (27, 1, "Zed", None, None),
        ],
    ),
    "src_invoices": (
        _INVOICE_COLUMNS,
        [
            _CURRENT_INVOICE,
            (11, 3, "OPEN ", "EUR", Decimal(20), JANUARY, 1),
            (12, 3, "PAID ", None, Decimal(5), FEBRUARY, 1),
            (13, 3, "PAID ", "USD", Decimal(7), FEBRUARY, 1),
        ],
    ),
    "tgt_invoices": (
        _INVOICE_COLUMNS,
        [
            _STALE_INVOICE,
            (11, 3, "OPEN", "EUR", Decimal(2000), JANUARY, 1),
            *[(12, 3, "PAID", None, Decimal(5), FEBRUARY, 1)] * 2,
            (None, 7),
        ],
    ),
    "src_charges": (
        _CHARGE_COLUMNS,
        [
            (10, 1, 3, "A", Decimal(10), date(2024, 1, 6)),
            (11, 1, 3, "A", Decimal(15), date(2024, 1, 5)),
            (11, 2, 3, "A", Decimal(5), date(2024, 1, 5)),
        ],
    ),
    "tgt_charges": (
        _CHARGE_COLUMNS,
        [
            (10, 1, 3, "A", Decimal(10), date(2024, 1, 6)),
            (11, 1, 3, "A", Decimal(15), date(2024, 1, 5)),
            (11, 1, 3, "A", Decimal(16), date(2024, 1, 5)),
        ],
    ),
    "invoice_changes": (
        f"change_id op {_INVOICE_COLUMNS}",
        [
            *[(2, "U", *_CURRENT_INVOICE)] * 2,
            (1, "I", *_STALE_INVOICE),
            (3, "X", 11, *[None] * 5, 2),
            (4, "D", 12, *[None] * 5, 2),
        ],
    ),
    "catalog_columns": (
        "side schema_name table_name ordinal column_name data_type max_length is_nullable",
        [
            ("source", "BILLING", "ACCOUNTS", 1, "ACCOUNT_ID", "NUMBER", None, False),
            ("source", "BILLING", "ACCOUNTS", 2, "ACCOUNT_NAME", "VARCHAR2", 10, True),
            ("source", "BILLING", "ACCOUNTS", 4, "OPENED_ON", "DATE", None, True),
            ("source", "BILLING", "ACCOUNTS", 5, "FAX", "VARCHAR2", 20, True),
            ("source", "BILLING", "NOTES", 1, "ID", "NUMBER", None, False),
            ("target", "billing", "accounts", 1, "account_id", "bigint", None, False),
            ("target", "billing", "accounts", 2, "opened_on", "text", None, True),
            (
                "target",
                "billing",
                "accounts",
                3,
                "account_name",
                "character varying",
                3,
                True,
            ),
            ("target", "billing", "accounts", 4, "zone_code", "character", 1, False),
            ("target", "billing", "NOTES", 1, "id", "bigint", None, True),
        ],
    ),
    "catalog_constraints": (
        "side schema_name table_name constraint_name constraint_type key_ordinals",
        [
            ("source", "BILLING", "ACCOUNTS", "PK1", "P", [1]),
            ("source", "BILLING", "NOTES", "PK2", "P", [1]),
            ("target", "billing", "accounts", "renamed", "p", [1]),
            ("target", "billing", "accounts", "added", "u", [3]),
        ],
    ),
    "manifest_lines": (
        "manifest line_no line_text",
        [
            ("billing", 1, "BILLING,ACCOUNTS,billing,accounts,ACCOUNT_NAME"),
            ("billing", 2, "BILLING,GONE,billing,gone,id"),
            ("billing", 3, "BILLING,ACCOUNTS,elsewhere,accounts,account_id,5"),
        ],
    ),
}


def write_tiny_tables(data_dir: str, folder: Path) -> None:
    """Write the test tables to ``folder`` as Parquet, using the schemas from ``data_dir``."""
    for name, (columns, rows) in _TABLES.items():
        records = [dict(zip(columns.split(), row)) for row in rows]
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
