"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each tree node selects one MinHash token and partitions its sets by that token's value. Two sets go
to the same child with probability equal to their similarity. Splitting stops at small nodes, where
sketches are compared pairwise. In nodes that are still oversized at the maximum depth, all sets
that consist mostly of frequent tokens become candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, count
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import union_all
from copyproof.functions.sql import exprs
from copyproof.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    iter_row_ranges,
)
from copyproof.llm.corpus import materialize
from copyproof.llm.shingles import N_TOKENS, least_linked
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved

# Depths at which node sizes are checked. Each check costs a shuffle, so skip every other level.
DEPTHS = (2, 4, 6)

_PAIR_BATCH_SIZE = 2**16


class SearchPlan(NamedTuple):
    """Candidate search parameters.

    Sketches match if they share at least ``min_shared`` tokens. Sets in oversized nodes need at
    least ``min_frequent`` frequent tokens to become candidates.
    """

    trees: int
    min_shared: int
    min_frequent: int


def plan_search(threshold: float, recall: float) -> SearchPlan:
    """Return the cheapest plan that achieves ``recall`` even for pairs exactly at the threshold."""
    fractions = np.arange(N_TOKENS + 1) / N_TOKENS
    overlap_probs = [
        comb(N_TOKENS, n_shared)
        * threshold**n_shared
        * (1 - threshold) ** (N_TOKENS - n_shared)
        for n_shared in range(N_TOKENS + 1)
    ]
    min_shared = sum(cdf <= (1 - recall) / 1000 for cdf in accumulate(overlap_probs))

    def meets_recall(n_trees: int, per_tree_probs: np.ndarray) -> bool:
        return np.dot(overlap_probs, (1 - per_tree_probs) ** n_trees) <= 0.999 * (
            1 - recall
        )

    def compute_leaf_probs(frequent_fraction: float) -> np.ndarray:
        """Return the probability of selecting a shared rare token before any unshared token."""
        oversized_weight = sum(frequent_fraction**depth for depth in (0, *DEPTHS[:-1]))
        return (
            np.maximum(fractions ** DEPTHS[0] - frequent_fraction ** DEPTHS[0], 0)
            * oversized_weight
        )

    n_trees = next(n for n in count(1) if meets_recall(n, fractions ** DEPTHS[-1]))
    return SearchPlan(
        n_trees,
        min_shared,
        int(sum(meets_recall(n_trees, compute_leaf_probs(f)) for f in fractions)),
    )


def find_candidate_groups(sets: DataFrame, plan: SearchPlan, leaf_size: int) -> Saved:
    """Count each set's candidate groups (``meetings``) per ``hub``.

    ``sets`` has columns ``set_id``, ``tokens`` and ``sketch``. A candidate group is an oversized
    node or a cluster of similar sets within a leaf. Its hub is its minimum set id.
    """
    n_trees, min_shared, min_frequent = plan
    paths = _compute_path_nodes(sets, n_trees)
    leaf_dfs = []
    oversized_dfs = []
    intermediates = []
    for depth in DEPTHS:
        paths = paths.drop("hub", "node").withColumnRenamed(f"node_{depth}", "node")
        oversized_nodes = materialize(
            paths.groupBy("node")
            .agg(*exprs("count(1) AS size", "min(set_id) AS hub"))
            .filter(F.col("size") > leaf_size)
            .drop("size")
        )
        join = partial(
            lookup,
            paths,
            oversized_nodes.rows,
            ["node"],
            fits_broadcast=oversized_nodes.fits_broadcast,
        )
        leaf_dfs.append(join("left_anti").select("node", "set_id"))
        active_paths = materialize(join("inner"))
        paths = active_paths.rows
        oversized_dfs.append(paths.select("set_id"))
        intermediates += [oversized_nodes, active_paths]
        if not active_paths.count:
            break
    else:
        oversized_node_members = materialize(oversized_dfs[0].distinct())
        tokens = _explode_tokens(sets, oversized_node_members)
        frequent_tokens = materialize(
            tokens.groupBy("token").count().filter(F.col("count") > leaf_size)
        )
        intermediates += [oversized_node_members, frequent_tokens]
        paths = paths.join(
            _find_frequent_token_sets(tokens, frequent_tokens, min_frequent),
            "set_id",
            "left_semi",
        )

    leaves = (
        union_all(leaf_dfs)
        .withColumn("size", F.expr("count(1) OVER (PARTITION BY node)"))
        .filter("size > 1")
        .groupBy("node")
        .agg(*exprs("sort_array(collect_list(set_id)) AS members"))
        .select("members")
        .distinct()
    )
    leaf_matches = (
        leaves.selectExpr("xxhash64(members) AS leaf", "explode(members) AS set_id")
        .join(sets.select("set_id", "sketch"), "set_id")
        .groupBy("leaf")
        .agg(*exprs("sort_array(collect_list(struct(set_id, sketch))) AS members"))
        .mapInArrow(
            partial(_compare_sketches, min_shared=min_shared), "hub long, set_id long"
        )
    )
    grouped = leaf_matches.union(paths.select("hub", "set_id")).groupBy("hub", "set_id")
    candidates = materialize(grouped.agg(*exprs("count(1) AS meetings")))
    for intermediate in intermediates:
        intermediate.discard()
    return candidates


def _compute_path_nodes(sets: DataFrame, n_trees: int) -> DataFrame:
    """Compute each set's node ids at ``DEPTHS`` in every tree. A node id is a hash of its path."""
    paths = sets.selectExpr(
        "set_id", "tokens", f"explode(sequence(1, {n_trees})) AS tree"
    )
    paths = paths.withColumn("node_0", F.xxhash64("tree"))
    for depth in range(DEPTHS[-1]):
        token = (
            f"substring(tokens, CAST(4 * pmod(node_{depth}, {N_TOKENS}) + 1 AS INT), 4)"
        )
        paths = paths.withColumn(
            f"node_{depth + 1}", F.expr(f"xxhash64(node_{depth}, {token})")
        )
    return paths.select("set_id", *(f"node_{depth}" for depth in DEPTHS))


def _explode_tokens(sets: DataFrame, set_ids: Saved) -> DataFrame:
    sets = lookup(
        sets,
        set_ids.rows,
        ["set_id"],
        "left_semi",
        fits_broadcast=set_ids.fits_broadcast,
    )
    positions = sets.selectExpr(
        "set_id", "tokens", f"explode(sequence(1, {4 * N_TOKENS}, 4)) AS at"
    )
    return positions.selectExpr(
        "set_id", "xxhash64(at, substring(tokens, at, 4)) AS token"
    )


def _find_frequent_token_sets(
    tokens: DataFrame, frequent_tokens: Saved, min_frequent: int
) -> DataFrame:
    """Return the sets that could match another set on frequent tokens alone.

    Any other set shares rare tokens with each of its matches, and a path that selects one ends in
    a small node. So boilerplate in millions of otherwise different texts produces no candidates.
    """
    occurrences = lookup(
        tokens,
        frequent_tokens.rows,
        ["token"],
        "left_semi",
        fits_broadcast=frequent_tokens.fits_broadcast,
    )
    return occurrences.groupBy("set_id").count().filter(F.col("count") >= min_frequent)


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], min_shared: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for start, stop in iter_row_ranges(
            sizes_to_offsets(sizes**2 // 2), _PAIR_BATCH_SIZE
        ):
            members = batch["members"][start:stop].flatten()
            set_ids = members.field("set_id").to_numpy()
            sketches = RaggedArray.of_bytes(members.field("sketch")).values.reshape(
                -1, N_TOKENS
            )
            ranks = ranges(0, sizes[start:stop])
            left = sizes_to_row_indices(ranks)
            right = ranges(np.arange(len(ranks)) - ranks, ranks)
            is_similar = (
                np.count_nonzero(sketches[left] == sketches[right], axis=1)
                >= min_shared
            )
            hubs = least_linked(len(set_ids), left[is_similar], right[is_similar])
            has_match = np.bincount(hubs)[hubs] > 1
            yield pa.record_batch(
                {"hub": set_ids[hubs[has_match]], "set_id": set_ids[has_match]}
            )
