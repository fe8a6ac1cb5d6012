"""Exact deduplication that avoids shuffle skew from very frequent texts.

Each task builds a Misra-Gries summary of its digests. The merged summaries contain every digest
that occurs in more than ``1 / (counters + 1)`` of the rows. These heavy hitters are counted exactly
and their surviving rows are broadcast, so their duplicates are resolved without a shuffle. All
other digests are shuffled.

Texts are duplicates if they are identical after lower-casing A-Z, with null treated as empty. Each
duplicate group keeps exactly one row: the one with the largest ``doc_id``. Null ids rank last.
Ties, such as repeated rows, are broken arbitrarily.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copyproof.functions.sql import exprs
from copyproof.llm.corpus import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    make_importable,
    materialize,
    unique_column_name,
)
from copyproof.scratch import Saved

DEFAULT_COUNTERS = 4096

_DIGEST_EXPR = f"unhex(sha2(translate({TEXT_EXPR}, '{ascii_uppercase}', '{ascii_lowercase}'), 256))"
_SURVIVOR_EXPR = "max(struct(doc_id, row_no))"


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary SHA-256 ``digest``.

    ``counters`` limits the size of the summaries and the broadcast. It does not affect the result.
    """
    digests = _compute_digests(docs)
    joined_df = digests.rows.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter("group_size IS NULL").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.expr(_SURVIVOR_EXPR).over(digest_window),
        }
    )
    return (
        joined_df.filter("group_size IS NOT NULL")
        .unionByName(infrequent_df)
        .selectExpr(
            "doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            "row_no = winner.row_no AS kept",
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Heavy hitters are filtered before the shuffle."""
    digest_col, survivor_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    digests = _compute_digests(docs)
    survivors_df = (
        find_heavy_hitters(digests, counters)
        .select("digest", "winner")
        .toDF(digest_col, survivor_col)
    )
    digests.discard()
    dedup_window = Window.partitionBy(digest_col).orderBy(F.expr(DOC_ID_EXPR).desc())
    return (
        docs.withColumn(digest_col, F.expr(_DIGEST_EXPR))
        .join(F.broadcast(survivors_df), digest_col, "left")
        .filter(f"{survivor_col} IS NULL OR {DOC_ID_EXPR} <=> {survivor_col}.doc_id")
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(f"{rank_col} = 1")
        .drop(digest_col, survivor_col, rank_col)
    )


def find_heavy_hitters(digests: Saved, counters: int) -> DataFrame:
    """Return up to ``counters`` frequent digests with their exact ``group_size`` and ``winner``."""
    candidates_df = (
        digests.rows.select("digest")
        .mapInArrow(
            partial(misra_gries, counters=counters), "digest binary, weight long"
        )
        .groupBy("digest")
        .agg(F.sum("weight").alias("weight"))
        .orderBy(F.desc("weight"), "digest")
        .limit(counters)
    )
    heavy_hitters_df = (
        digests.rows.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(*exprs("count(1) AS group_size", f"{_SURVIVOR_EXPR} AS winner"))
        .filter(F.col("group_size") > max(1, digests.count // (counters + 1)))
    )
    return materialize(heavy_hitters_df).rows


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests whose weights undercount by at most rows / (counters + 1)."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        batch_table = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        totals = (
            pa.concat_tables([summary, batch_table])
            .group_by("digest", use_threads=False)
            .aggregate([("weight", "sum")])
        )
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], schema=summary.schema)
        summary = summary.filter(pc.greater(summary["weight"], 0))
    yield from summary.to_batches()


def _compute_digests(docs: DataFrame) -> Saved:
    make_importable(docs.sparkSession)
    return materialize(
        docs.selectExpr(
            f"{DOC_ID_EXPR} AS doc_id",
            f"{_DIGEST_EXPR} AS digest",
            "monotonically_increasing_id() AS row_no",
        )
    )
