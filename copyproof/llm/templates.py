"""Prune candidates that share only boilerplate with their group, using a Jaccard upper bound.

Pages built from one template are similar enough to land in the same candidate group, but not
enough to match, and comparing all pairs would be quadratic. Counting the group's shingles is
linear and bounds a set's similarity to all other members at once:

- A shingle unique to this set cannot be in any intersection.
- Every union includes the other set's rare shingles, which can overlap only with this set's
  non-unique rare shingles.

Hash collisions only loosen the bound, so there are no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.functions.sql import exprs
from copyproof.llm.arrays import split_text_batches
from copyproof.llm.corpus import materialize
from copyproof.llm.shingles import SLICE_BYTES, ShingleSets
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved


def find_linkable_members(
    members: DataFrame, width: int, threshold: Fraction, max_rare: int
) -> Saved:
    """Return the ``hub`` and ``set_id`` of members that could meet the similarity threshold.

    ``members`` must have ``hub``, ``set_id`` and ``text`` columns. A shingle is rare if it occurs
    in at most ``max_rare`` of the hub's sets.
    """
    sets = members.select("hub", "set_id", "text").mapInArrow(
        partial(_hash_shingles, width=width),
        "hub long, set_id long, size long, hashes array<long>",
    )
    shingles = sets.selectExpr(
        "* EXCEPT (hashes)", "explode(array_distinct(hashes)) AS shingle"
    )
    frequent = materialize(
        shingles.groupBy("hub", "shingle").count().filter(F.col("count") > max_rare)
    )
    rare = lookup(
        shingles,
        frequent.rows,
        ["hub", "shingle"],
        "left_anti",
        fits_broadcast=frequent.fits_broadcast,
    ).selectExpr(
        "hub", "set_id", "size", "count(1) OVER (PARTITION BY hub, shingle) AS holders"
    )
    set_stats = materialize(
        rare.union(sets.selectExpr("hub", "set_id", "size", "NULL"))
        .groupBy("hub", "set_id", "size")
        .agg(*exprs("count(holders) AS n_rare", "count_if(holders = 1) AS n_own"))
    )
    hub_stats = materialize(
        set_stats.rows.groupBy("hub").agg(*exprs("min(n_rare) AS fewest_rare"))
    )

    max_intersection = F.expr("size - n_own")
    min_union = F.expr("size + greatest(fewest_rare - (n_rare - n_own), 0)")
    candidates = materialize(
        lookup(
            set_stats.rows,
            hub_stats.rows,
            ["hub"],
            "inner",
            fits_broadcast=hub_stats.fits_broadcast,
        )
        .filter(
            max_intersection * threshold.denominator >= min_union * threshold.numerator
        )
        .select("hub", "set_id")
    )
    for intermediate in (frequent, set_stats, hub_stats):
        intermediate.discard()
    return candidates


def _hash_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        sets = ShingleSets(batch["text"], width)
        yield pa.record_batch(
            {
                "hub": batch["hub"],
                "set_id": batch["set_id"],
                "size": sets.sizes,
                "hashes": sets.hashes().to_lists(),
            }
        )
