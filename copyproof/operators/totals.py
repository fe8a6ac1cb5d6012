"""Monetary control totals for auditing the source and target. All sums are exact decimals."""

from pyspark.sql import DataFrame

from copyproof.frames import create_local_df
from copyproof.functions.sql import exprs, quote_identifier
from copyproof.model import SIDES, Table, TablePair, agg_per_side, union_tables

MONEY_TYPE = "DECIMAL(38, 4)"


def control_totals(
    pair: TablePair, amount_column: str, currency_column: str, date_column: str
) -> DataFrame:
    """Roll up row counts and amounts by ``currency`` and ``month``, including a grand total.

    ``total_level`` (month, currency or all) distinguishes a subtotal from a group with a null key.
    """
    combined_df = union_tables(
        pair.tables,
        lambda table: [
            f"rtrim({table.column(currency_column)}) AS currency",
            f"trunc({table.day(date_column)}, 'MONTH') AS month",
            f"{table.column(amount_column)} AS amount",
        ],
    )
    # Pre-aggregate by month, because a rollup over the raw rows would triple the whole table.
    monthly_df = combined_df.groupBy("side", "currency", "month").agg(
        *exprs("count(1) AS size", f"CAST(sum(amount) AS {MONEY_TYPE}) AS total")
    )
    placeholder_df = create_local_df(combined_df.sparkSession, [(0,)], "size bigint")
    totals_df = (
        monthly_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("currency", "month")
        .agg(
            *exprs(
                """CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'currency' ELSE 'all' END
                    AS total_level""",
                *agg_per_side("sum(size)", "rows", "0"),
                *agg_per_side("sum(total)", "amount", "0"),
                "coalesce(sum(if(side = 'target', total, -total)), 0) AS difference",
            )
        )
    )
    # The placeholder row gives empty tables a grand total and must not appear as its own group.
    filtered_df = totals_df.filter(
        "total_level = 'all' OR rows_source + rows_target > 0"
    )
    return filtered_df.selectExpr("total_level", "* EXCEPT (total_level)")


def check_balances(
    headers: TablePair, lines: TablePair, key_column: str, amount_column: str
) -> DataFrame:
    """Find headers present on both sides whose amount differs from their line total on either side.

    The ``finding`` is inherited if both sides have the same discrepancy, introduced if only the
    target has one, and altered otherwise.
    """

    def get_signed_amounts(pair: TablePair, is_header: bool) -> DataFrame:
        def build_projection(table: Table) -> list[str]:
            signed_amount = f"{'' if is_header else '-'}{table.column(amount_column)}"
            return [
                f"{table.column(key_column)} AS key",
                f"{signed_amount} AS amount",
                f"{is_header} AS header",
            ]

        return union_tables(pair.tables, build_projection)

    balances_df = (
        get_signed_amounts(headers, is_header=True)
        .union(get_signed_amounts(lines, is_header=False))
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            *exprs(
                *agg_per_side("sum(amount)", "gap", "0"),
                *agg_per_side("bool_or(header)", "in"),
            )
        )
    )
    unbalanced_df = balances_df.filter(
        "in_source AND in_target AND (gap_source != 0 OR gap_target != 0)"
    )
    return unbalanced_df.selectExpr(
        f"key AS {quote_identifier(key_column)}",
        *(f"CAST(gap_{side} AS {MONEY_TYPE}) AS gap_{side}" for side in SIDES),
        """CASE
            WHEN gap_source = gap_target THEN 'inherited'
            WHEN gap_source = 0 THEN 'introduced'
            ELSE 'altered' END AS finding""",
    )
