"""Comparisons that report differences as key ranges, which can be inspected or reloaded in bulk."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame

from copyproof.frames import union_all
from copyproof.functions.sql import exprs, string_literal
from copyproof.model import Table, TablePair, agg_per_side, union_tables
from copyproof.operators.checksums import CHUNK_MISMATCH_CONDITION
from copyproof.operators.chunking import cut_into_pieces, locate_rows
from copyproof.operators.key_buckets import with_key_buckets
from copyproof.operators.range_search import with_range_number
from copyproof.scratch import Saved

# Boundaries become literals in the query plan, so tables are batched to about this many ranges.
RANGES_PER_PLAN = 50_000


class SourceRanges:
    """Key ranges from equal-count chunks of the source tables, reusable against any target."""

    def __init__(self, sources: Sequence[Table]) -> None:
        located_rows = locate_rows(
            sources, lambda t: [f"{t.row_hash} AS row_hash", f"{t.row_key} AS row_key"]
        )
        chunk_aggs = exprs(
            "sum(piece_sum) AS total",
            "sum(piece_rows) AS size",
            "max(if(closes_chunk, row_key, NULL)) AS last_key",
            "max(if(closes_chunk, sort_key, NULL)) AS bound",
        )
        partial_chunks_df = cut_into_pieces(located_rows, ["row_key"])
        self._ranges = Saved(
            partial_chunks_df.groupBy("pair", "chunk_id").agg(*chunk_aggs)
        )

    @cached_property
    def bounds(self) -> Mapping[str, list[str]]:
        """The upper-bound sort key of every range except the last, by pair."""
        bounds_by_pair = defaultdict(list)
        range_rows = self._ranges.rows.select("pair", "chunk_id", "bound").collect()
        for pair, _, bound in sorted(range_rows):
            bounds_by_pair[pair].append(bound)
        return defaultdict(
            list, {pair: bounds[:-1] for pair, bounds in bounds_by_pair.items()}
        )

    def compare(self, targets: Sequence[Table]) -> DataFrame:
        """Return each range's ``last_key``, per-side checksums and row counts, and ``verdict``."""

        def hash_rows(table: Table) -> DataFrame:
            bounds = self.bounds[table.pair]
            return with_range_number(
                table.rows, table.sort_key, bounds, "_range"
            ).selectExpr(
                f"{string_literal(table.pair)} AS pair",
                "_range AS chunk_id",
                f"{table.row_hash} AS hash",
            )

        target_totals_df = (
            union_all(map(hash_rows, targets))
            .groupBy("pair", "chunk_id")
            .agg(*exprs("sum(hash)", "count(1)", "CAST(NULL AS STRING)", "'target'"))
        )
        source_totals_df = self._ranges.rows.selectExpr(
            "* EXCEPT (bound)", "'source' AS side"
        )
        side_aggs = exprs(
            "max(last_key) AS last_key",
            *agg_per_side("sum(total)", "chunk_sum", "0"),
            *agg_per_side("sum(size)", "rows", "0"),
        )
        ranges_df = (
            source_totals_df.union(target_totals_df)
            .groupBy("pair", "chunk_id")
            .agg(*side_aggs)
        )
        return ranges_df.selectExpr(
            "*", f"if({CHUNK_MISMATCH_CONDITION}, 'DIFF', 'MATCH') AS verdict"
        )

    def discard(self) -> None:
        self._ranges.discard()


def range_chunk_compare(pairs: Sequence[TablePair]) -> DataFrame:
    """Compare both sides over the source's key ranges. A missing row affects only its own range."""

    def compare_batch(batch: Sequence[TablePair]) -> DataFrame:
        ranges = SourceRanges([pair.side("source") for pair in batch])
        results = Saved(ranges.compare([pair.side("target") for pair in batch]))
        ranges.discard()
        return results.rows

    batch_size = max(1, RANGES_PER_PLAN // max(pair.chunks for pair in pairs))
    return union_all(map(compare_batch, batched(pairs, batch_size)))


def missing_key_ranges(pairs: Sequence[TablePair]) -> DataFrame:
    """Find ranges of consecutive source rows, in key order, that are missing from the target.

    Each has ``first_key``, ``last_key`` and ``missing_rows``. A long range suggests a failed batch.
    """
    sources = [pair.side("source") for pair in pairs]
    source_keys_df = union_tables(
        sources, lambda t: [f"{t.row_key} AS row_key", f"{t.sort_key} AS sort_key"]
    )
    target_keys_df = union_tables(
        [pair.side("target") for pair in pairs], lambda t: [f"{t.row_key} AS row_key"]
    )
    joined_df = source_keys_df.drop("side").join(
        target_keys_df.distinct(), ["row_key", "pair"], "left"
    )
    joined_df = with_key_buckets(
        joined_df.selectExpr("*", "side IS NULL AS lost"), sources
    )

    # Gaps and islands: within a bucket, each matched row starts a new island (``stretch``).
    # Island 0 holds the rows before the first match.
    bucket_window = "PARTITION BY bucket, pair ORDER BY sort_key"
    numbered_df = joined_df.selectExpr(
        "*",
        f"count(side) OVER ({bucket_window} ROWS UNBOUNDED PRECEDING) AS stretch",
        f"lead(lost) OVER ({bucket_window}) IS NULL AS ends_bucket",
    )
    islands_df = (
        numbered_df.filter("lost OR ends_bucket")
        .groupBy("pair", "bucket", "stretch")
        .agg(
            *exprs(
                "count_if(lost) AS missing_rows",
                "min(struct(sort_key, row_key)) FILTER (WHERE lost) AS lowest",
                "max(struct(sort_key, row_key)) FILTER (WHERE lost) AS highest",
                "bool_or(ends_bucket) AS ends_bucket",
            )
        )
    )

    # Only a bucket's first and last islands can merge across buckets, so only they go to the
    # shared window partition (``lane`` -1).
    partitioned_df = islands_df.selectExpr(
        "*", "if(stretch = 0 OR ends_bucket, -1, bucket) AS lane"
    )
    runs_df = partitioned_df.selectExpr(
        "*",
        "count_if(stretch > 0) OVER (PARTITION BY pair, lane ORDER BY bucket, stretch) AS run",
    )
    range_aggs = exprs(
        "min(lowest).row_key AS first_key",
        "max(highest).row_key AS last_key",
        "sum(missing_rows) AS missing_rows",
    )
    ranges_df = runs_df.groupBy("pair", "lane", "run").agg(*range_aggs)
    return ranges_df.filter("missing_rows > 0").drop("lane", "run")
