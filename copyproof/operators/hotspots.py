"""Find the most general data segments with a mismatch rate well above the table's average."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from copyproof.frames import run_in_parallel
from copyproof.functions.sql import exprs, quote_identifier, record
from copyproof.model import TablePair
from copyproof.operators.joins import lookup
from copyproof.operators.rows import row_diff
from copyproof.scratch import Saved

# Approximate maximum number of segments aggregated per task, regardless of table size.
SEGMENTS_PER_TASK = 500_000

_SUMS = ("sum(row_count) AS row_count", "sum(damaged_rows) AS damaged_rows")


def damage_hotspots(
    pair: TablePair,
    features: Mapping[str, str],
    min_mismatches: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Return the mismatch hotspots that are not contained in a more general hotspot.

    ``features`` maps names to expressions over a source row. A segment fixes the values of some
    features and leaves the others null. It is a hotspot if it has at least ``min_mismatches``
    mismatched rows and a mismatch rate of at least ``min_lift`` times the table's. Values with
    fewer mismatches in the whole table are rare: they cannot define a hotspot, so their segments
    are pruned up front.
    """
    source = pair.side("source")
    feature_columns = list(map(quote_identifier, features))
    features_df = source.rows.selectExpr(
        f"{source.row_key} AS row_key",
        *(f"{features[name]} AS {quote_identifier(name)}" for name in features),
    )
    feature_counts = _count_by_features(
        features_df, row_diff([pair]), feature_columns, min_mismatches
    )
    total_rows, total_mismatches = (
        f"{feature_counts.measures[name]}BD" for name in ("total", "damaged")
    )

    def mask_features(wildcard_mask: str) -> dict[str, str]:
        """Build expressions that null out features whose bit is set. Bit 0 is the last feature."""
        bit_positions = enumerate(reversed(feature_columns))
        return {
            name: f"if(getbit({wildcard_mask}, {bit}) = 0, {name}, NULL)"
            for bit, name in bit_positions
        }

    def build_segment_key(wildcard_mask: str) -> str:
        return record({"_free": wildcard_mask, **mask_features(wildcard_mask)})

    num_partitions = (
        feature_counts.count * 2 ** len(feature_columns) // SEGMENTS_PER_TASK + 1
    )
    grouping_exprs = exprs(
        *(f"{value} AS {name}" for name, value in mask_features("_free").items())
    )
    # Adjacent feature combinations share most segments, so range partitioning lets partial
    # aggregation combine them before the shuffle.
    hotspots = Saved(
        feature_counts.rows.repartitionByRange(
            num_partitions, "_rare", *feature_columns
        )
        .selectExpr(
            "*", f"explode(sequence(0L, {2 ** len(feature_columns) - 1})) AS _free"
        )
        .filter(f"_free < {2 ** len(feature_columns) - 1} AND (_free & _rare) = _rare")
        .groupBy("_free", *grouping_exprs)
        .agg(*exprs(*_SUMS))
        .filter(f"damaged_rows >= {min_mismatches:d}")
        .filter(
            f"damaged_rows * {total_rows} >= {min_lift:d} * {total_mismatches} * row_count"
        )
    )
    feature_counts.discard()

    ancestors_df = (
        hotspots.rows.selectExpr(
            "*", f"explode(sequence(1L, {2 ** len(feature_columns) - 1})) AS _freer"
        )
        .filter("_freer != _free AND (_freer & _free) = _free")
        .selectExpr(
            f"{build_segment_key('_free')} AS _own",
            f"{build_segment_key('_freer')} AS _segment",
        )
    )
    hotspot_keys_df = hotspots.rows.selectExpr(
        f"{build_segment_key('_free')} AS _segment"
    )
    redundant_df = lookup(
        ancestors_df,
        hotspot_keys_df,
        ["_segment"],
        "left_semi",
        fits_broadcast=hotspots.fits_broadcast,
    )
    lift_expr = f"damaged_rows / row_count / (CAST({total_mismatches} AS DOUBLE) / {total_rows}) AS lift"
    return (
        hotspots.rows.selectExpr("*", f"{build_segment_key('_free')} AS _own")
        .join(redundant_df, "_own", "left_anti")
        .selectExpr(*feature_columns, "row_count", "damaged_rows", lift_expr)
    )


def _count_by_features(
    features_df: DataFrame,
    diff_df: DataFrame,
    feature_columns: Sequence[str],
    min_mismatches: int,
) -> Saved:
    """Compute ``row_count`` and ``damaged_rows`` per feature combination, merging rare values.

    A rare value becomes null and sets its feature's bit in ``_rare``, which distinguishes it from
    an actual null.
    """
    mismatches = Saved(
        features_df.join(diff_df, "row_key", "left_semi").select(*feature_columns)
    )

    def with_hash(df: DataFrame, name: str) -> DataFrame:
        # Nulls are hashed too, and a collision can only prevent values from being marked rare.
        # Strings that are equal under a collation would hash differently, so collated columns use
        # a constant hash.
        is_collated = " collate " in features_df.select(name).schema.simpleString()
        return df.selectExpr(
            "*", f"xxhash64({'NULL' if is_collated else name}) AS _hash"
        )

    def find_frequent_values(name: str) -> Saved:
        counts_df = with_hash(mismatches.rows, name).groupBy("_hash").count()
        return Saved(
            counts_df.filter(f"count >= {min_mismatches:d}").toDF("_hash", "_damaged")
        )

    frequent_values = run_in_parallel(
        features_df.sparkSession, find_frequent_values, reversed(feature_columns)
    )
    combined_df = features_df.selectExpr(
        *feature_columns, "1 AS row_count", "0 AS damaged_rows"
    )
    combined_df = combined_df.union(
        mismatches.rows.selectExpr(*feature_columns, "0", "1")
    ).selectExpr("*", "0L AS _rare")
    is_rare = f"coalesce(_damaged, 0) < {min_mismatches:d}"
    for bit, (name, values) in enumerate(
        zip(reversed(feature_columns), frequent_values)
    ):
        combined_df = lookup(
            with_hash(combined_df, name),
            values.rows,
            ["_hash"],
            "left",
            fits_broadcast=values.fits_broadcast,
            probe=with_hash(features_df, name),
        ).selectExpr(
            f"* EXCEPT ({name}, _rare, _hash, _damaged)",
            f"if({is_rare}, NULL, {name}) AS {name}",
            f"_rare + if({is_rare}, {2**bit}, 0) AS _rare",
        )
    feature_counts = Saved(
        combined_df.groupBy("_rare", *feature_columns).agg(*exprs(*_SUMS)),
        "coalesce(sum(row_count), 0) AS total",
        "coalesce(sum(damaged_rows), 0) AS damaged",
    )
    for checkpoint in (mismatches, *frequent_values):
        checkpoint.discard()
    return feature_counts
