"""Fuzzy name matching between two sides, using exact edit distance within each block.

Both searches take DataFrames with distinct ``block`` and ``name`` pairs. They return ``block``,
``name`` and ``distance``, along with columns from the matching row of ``other_names``.
"""

from pyspark.sql import DataFrame

from copyproof.frames import union_all
from copyproof.functions.sql import exprs
from copyproof.operators.joins import tiled_join
from copyproof.scratch import Saved

_RADIUS_STEP = 8


def find_similar_names(
    names: DataFrame, other_names: DataFrame, max_distance: int
) -> DataFrame:
    """Find all pairs within ``max_distance`` edits, using an index to avoid comparing every pair.

    When a name is split into ``max_distance + 1`` segments, at least one segment is left unedited
    and its position shifts by a bounded amount (Li et al., "Pass-Join", 2011). A tiled join handles
    the skew from names that all share a segment, such as a common prefix.
    """
    num_segments = max_distance + 1

    def with_signatures(
        df: DataFrame, segment_specs: list[tuple[int, int, int]]
    ) -> DataFrame:
        """Emit one signature row per name and (segment index, shift, length difference) spec."""
        base_length = "(length(name) - growth)"
        start, end = (
            f"CAST({base_length} * (segment + {n}) DIV {num_segments} AS INT)"
            for n in (0, 1)
        )
        substring = f"substr(name, {start} + shift + 1, {end} - {start})"
        spec_structs = ", ".join(f"struct{spec}" for spec in segment_specs)
        explode_expr = f"inline(array({spec_structs})) AS (segment, shift, growth)"
        return df.selectExpr("*", explode_expr).selectExpr(
            *df.columns, f"xxhash64({base_length}, segment, {substring}) AS signature"
        )

    probes = [
        (segment, shift, length_diff)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        for length_diff in range(-max_distance, max_distance + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    index_df = with_signatures(
        other_names, [(segment, 0, 0) for segment in range(num_segments)]
    )
    index_df = index_df.withColumnRenamed("name", "other_name")
    distance_expr = f"levenshtein(name, other_name, {max_distance:d}) AS distance"
    return (
        tiled_join(with_signatures(names, probes), index_df, ["block", "signature"])
        .selectExpr("* EXCEPT (signature)", distance_expr)
        .filter("distance >= 0")
        .distinct()
    )


def find_nearest_names(
    names: DataFrame, other_names: DataFrame, tie_break: str
) -> DataFrame:
    """Find each name's nearest match at any distance, breaking ties by the lowest ``tie_break``.

    No index can bound this search, so use it for names that ``find_similar_names`` left unmatched.
    Each iteration widens the radius for the names that still have no match. It skips pairs whose
    lengths differ too much, and stops computing a distance as soon as it exceeds the radius.
    """
    candidates_df = other_names.withColumnRenamed("name", "other_name")
    query_names = Saved(
        names.join(other_names.select("block").distinct(), "block", "left_semi")
    )
    unmatched_df = query_names.rows
    unmatched_count = query_names.count
    radius = 1
    match_dfs = []
    while unmatched_count or not match_dfs:
        radius *= _RADIUS_STEP
        distance_expr = f"levenshtein(name, other_name, {radius}) AS distance"
        # Group by distance first to get a hash aggregation; min(struct) would sort all pairs.
        nearest = Saved(
            tiled_join(unmatched_df, candidates_df, ["block"])
            .filter(f"abs(length(name) - length(other_name)) <= {radius}")
            .groupBy("block", "name", *exprs(distance_expr))
            .agg(*exprs(f"min({tie_break}) AS {tie_break}"))
            .groupBy("block", "name")
            .agg(
                *exprs(
                    f"min(struct(distance, {tie_break})) FILTER (WHERE distance >= 0) AS best"
                )
            )
            .filter("best IS NOT NULL")
            .select("block", "name", "best.*")
        )
        match_dfs.append(nearest.rows)
        unmatched_df = unmatched_df.join(nearest.rows, ["block", "name"], "left_anti")
        unmatched_count -= nearest.count
    query_names.discard()
    return union_all(match_dfs)
