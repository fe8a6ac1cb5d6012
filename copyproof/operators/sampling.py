"""Deterministic sampling by key hash, so every run and both sides select the same rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from copyproof.frames import create_local_df
from copyproof.functions.sql import exprs, string_literal, quote_identifier
from copyproof.model import TablePair, flatten_pairs
from copyproof.operators.joins import lookup
from copyproof.operators.rows import key_statuses
from copyproof.scratch import Saved


def audit_sample(
    pair: TablePair, strata: Sequence[str], rows_per_stratum: int = 10
) -> DataFrame:
    """Sample source rows, stratified by the ``strata`` columns, and join them to their target rows.

    ``rows_target`` counts the key's target rows, and ``target_row`` is the minimum canonical row.
    """
    source, target = pair.tables
    keys = [source.column(name) for name in pair.keys]
    # Spark applies the per-stratum limit within each task, which avoids shuffling entire strata.
    ranked = source.rows.selectExpr(
        "*",
        f"""row_number() OVER (
            PARTITION BY {", ".join(map(source.text, strata))}
            ORDER BY md5({source.row_key}), {", ".join(keys)}) AS _place""",
    )
    sample = Saved(
        ranked.filter(f"_place <= {rows_per_stratum:d}").selectExpr(
            f"{source.row_key} AS _row_key",
            *keys,
            *(
                f"{source.text(name)} AS {quote_identifier(f'{name}_text')}"
                for name in strata
            ),
            f"{source.row_text} AS source_row",
        )
    )
    target_rows = lookup(
        target.rows.selectExpr("*", f"{target.row_key} AS _row_key"),
        sample.rows.select("_row_key"),
        ["_row_key"],
        "left_semi",
        fits_broadcast=sample.fits_broadcast,
    )
    target_by_key = target_rows.groupBy("_row_key").agg(
        *exprs(f"min({target.row_text}) AS target_row", "count(1) AS _copies")
    )
    return sample.rows.join(target_by_key, "_row_key", "left").selectExpr(
        "* EXCEPT (_row_key, _copies)",
        "coalesce(_copies, 0) AS rows_target",
        "_copies <=> 1 AND source_row <=> target_row AS intact",
    )


def sampled_mismatch_rate(
    pairs: Sequence[TablePair], digest_prefix: str = "0", z: float = 1.96
) -> DataFrame:
    """Estimate the mismatch rate from the keys whose MD5 digest starts with ``digest_prefix``.

    ``rate_upper`` is the upper Wilson bound for the whole table at ``z`` standard deviations.
    """
    samples = [
        table.with_rows(
            table.rows.filter(
                f"startswith(md5({table.row_key}), {string_literal(digest_prefix)})"
            )
        )
        for table in flatten_pairs(pairs)
    ]
    sampled_keys = key_statuses(samples).selectExpr("pair", "status IS NOT NULL AS bad")
    pair_placeholders = create_local_df(
        sampled_keys.sparkSession,
        [(pair.name, None) for pair in pairs],
        "pair string, bad boolean",
    )
    counts = (
        sampled_keys.union(pair_placeholders)
        .groupBy("pair")
        .agg(
            *exprs(
                "count(bad) AS n",
                "count_if(bad) AS bad_keys",
                "avg(CAST(bad AS INT)) AS p",
            )
        )
    )
    z_squared = f"{z * z}D"
    margin = f"{z}D * sqrt(p * (1 - p) / n + {z_squared} / (4D * n * n))"
    return counts.selectExpr(
        "pair",
        "n AS sampled_keys",
        "bad_keys",
        "p AS mismatch_rate",
        f"if(n = 0, NULL, (p + {z_squared} / (2 * n) + {margin}) / (1 + {z_squared} / n)) AS rate_upper",
    )
