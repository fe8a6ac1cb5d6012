"""Near-duplicate detection using the Jaccard similarity of word shingles.

Identical texts are deduplicated first. Chosen-path trees then generate candidate groups, and links
are verified on the full shingle sets, so there are no false positives. Tasks emit only enough links
to connect their local components, rather than all matching pairs.

A group too large for one task is partitioned into tiles, and its most central set is replicated to
each tile. Sets connected to that centre need no further comparison, so a large cluster of near
duplicates takes linear work. Only the unmatched sets (``is_stray``) are compared with every tile,
which loses no links. If they span several tiles, those that only share a template with the group
are pruned first.

Texts without words, including null and empty texts, are never linked. Rows that share an id are
separate documents. ``component_id`` is null only if the component has no non-null id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.functions.sql import exprs, string_literal
from copyproof.llm.arrays import RaggedArray, split_text_batches
from copyproof.llm.chosen_paths import find_candidate_groups, plan_search
from copyproof.llm.corpus import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    select_id_and_text,
    materialize,
    unique_column_name,
)
from copyproof.llm.shingles import N_TOKENS, SLICE_BYTES, ShingleSets, least_linked
from copyproof.llm.templates import find_linkable_members
from copyproof.operators.graphs import connected_components
from copyproof.operators.joins import lookup
from copyproof.scratch import Saved

# A tile's cost also grows with its number of sets, so each set counts as at least this many shingles.
_MIN_WEIGHT = 256
# Composite document key that sorts by id, nulls last.
_KEY_EXPR = f"""named_struct(
    'no_id', {DOC_ID_EXPR} IS NULL, 'doc_id', {DOC_ID_EXPR}, 'digest', unhex(sha2({TEXT_EXPR}, 256)))"""
_KEY_TYPE = "struct<no_id: boolean, doc_id: long, digest: binary>"
_SKETCH_SCHEMA = f"key {_KEY_TYPE}, n_shingles long, tokens binary, sketch binary"
_LINK_SCHEMA = f"hub long, node {_KEY_TYPE}, parent {_KEY_TYPE}, is_stray boolean"
_ASSIGNED_TILE_EXPR = "pmod(xxhash64(set_id), coalesce(tiles, 1)) AS tile"
_ALL_TILES_EXPR = "explode(sequence(0, tiles - 1)) AS tile"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the worst-case recall required for a matching pair.

    ``leaf_size`` is the maximum number of sets in a leaf node, and ``tile_shingles`` is the
    approximate maximum number of shingles compared per task. Both only affect load balancing.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.999
    seed: int = 1
    leaf_size: int = 256
    tile_shingles: int = 2**18

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(
                "needs a word or more, a threshold in (0, 1] and a recall in (0, 1)"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component. Rows with that id are kept.
    """
    sketches, components_df = _find_connected_components(docs, similarity)
    doc_stats_df = sketches.rows.select("key.doc_id", "key.digest", "n_shingles")
    labels_df = components_df.selectExpr("key.digest", "leader.doc_id AS component_id")
    return (
        lookup(doc_stats_df, labels_df, ["digest"], "left", fits_broadcast=False)
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each component, keeping all columns."""
    sketches, components_df = _find_connected_components(docs, similarity)
    sketches.discard()
    key_col = unique_column_name(docs, "row_key")
    roots_df = components_df.filter("key = leader").select(F.col("key").alias(key_col))
    deduped_df = (
        docs.withColumn(key_col, F.expr(_KEY_EXPR))
        .join(roots_df, key_col, "left_semi")
        .dropDuplicates([key_col])
    )
    blank_df = docs.filter(
        f"NOT {TEXT_EXPR} RLIKE {string_literal(r'[^\x20\x09-\x0D]')}"
    )
    return deduped_df.drop(key_col).union(blank_df)


def _find_connected_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[Saved, DataFrame]:
    """Return sketches for all rows, and the ``key`` and ``leader`` of each distinct non-blank text."""
    texts_df = select_id_and_text(docs).selectExpr(f"{_KEY_EXPR} AS key", "text")
    sketches = materialize(
        texts_df.mapInArrow(
            partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    distinct_sets = materialize(
        sketches.rows.filter("n_shingles > 0")
        .groupBy("key.digest")
        .agg(*exprs("min(struct(key, n_shingles, tokens, sketch)) AS first"))
        .selectExpr("first.*", "monotonically_increasing_id() AS set_id")
    )
    search_plan = plan_search(similarity.threshold, similarity.recall)
    candidates = find_candidate_groups(
        distinct_sets.rows, search_plan, similarity.leaf_size
    )
    weight_expr = f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight"
    members = materialize(
        _merge_hubs(candidates)
        .join(distinct_sets.rows.selectExpr("set_id", "key", weight_expr), "set_id")
        .join(texts_df, "key")
        .dropDuplicates(["hub", "set_id"])
    )
    candidates.discard()
    components_df = connected_components(_confirm_links(members.rows, similarity))
    members.discard()
    return sketches, (
        distinct_sets.rows.select("key")
        .join(components_df.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("leader", F.coalesce("leader", "key"))
    )


def _merge_hubs(candidates: Saved) -> DataFrame:
    """Reassign each group to its hub's smallest hub, so a cluster's texts are shuffled about once.

    A group whose hub is not itself a candidate keeps its hub.
    """
    hub_mapping_df = (
        candidates.rows.groupBy("set_id").agg(F.min("hub")).toDF("hub", "least_hub")
    )
    return (
        lookup(
            candidates.rows,
            hub_mapping_df,
            ["hub"],
            "left",
            fits_broadcast=candidates.fits_broadcast,
        )
        .groupBy(F.coalesce("least_hub", "hub").alias("hub"), "set_id")
        .agg(F.sum("meetings").alias("meetings"))
    )


def _confirm_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node``/``parent`` links with the same connectivity as all matching pairs in the groups."""
    n_tiles_expr = f"ceil(sum(weight) / {similarity.tile_shingles})"
    large_groups = materialize(
        members.groupBy("hub")
        .agg(*exprs(f"{n_tiles_expr} AS tiles", "max_by(set_id, meetings) AS centre"))
        .filter("tiles > 1")
    )
    tiled_df = _join_on_hub(members, large_groups, "left")
    intra_tile_links = materialize(
        _select_tile_columns(
            tiled_df.filter("NOT set_id <=> centre"),
            _ASSIGNED_TILE_EXPR,
            "false AS is_centre",
        )
        .union(
            _select_tile_columns(
                tiled_df.filter("set_id = centre"), _ALL_TILES_EXPR, "true"
            )
        )
        .groupBy("hub", "tile")
        .applyInArrow(lambda tile: _link_tile(tile, similarity), _LINK_SCHEMA),
        "count_if(is_stray) AS strays",
    )
    links_df = intra_tile_links.rows
    if intra_tile_links.measures["strays"]:
        unmatched_keys_df = links_df.filter("is_stray").selectExpr("hub", "node AS key")
        unmatched_df = materialize(
            members.join(unmatched_keys_df, ["hub", "key"], "left_semi")
        ).rows
        unmatched_df, candidates_df = _prune_template_candidates(
            unmatched_df, members, similarity
        )
        links_df = links_df.union(
            _across_tiles(unmatched_df, candidates_df, similarity)
        )
    return links_df.select("node", "parent")


def _prune_template_candidates(
    strays: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Filter ``strays`` and ``members`` to the rows that may have a link.

    Groups whose unmatched rows fit in one tile are not pruned.
    """
    group_weights_df = strays.groupBy("hub").agg(F.sum("weight").alias("total"))
    large_groups = materialize(
        group_weights_df.filter(F.col("total") > similarity.tile_shingles)
    )
    if not large_groups.count:
        return strays, members
    linkable = find_linkable_members(
        _join_on_hub(members, large_groups, "left_semi"),
        similarity.shingle_words,
        similarity.exact_threshold,
        similarity.leaf_size,
    )

    def prune(rows: DataFrame) -> DataFrame:
        pruned_df = _join_on_hub(rows, large_groups, "left_semi").join(
            linkable.rows, ["hub", "set_id"], "left_semi"
        )
        return _join_on_hub(rows, large_groups, "left_anti").unionByName(pruned_df)

    return prune(strays), prune(members)


def _across_tiles(
    strays: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links by comparing each batch of a group's unmatched rows with each tile of its candidates."""

    def count_partitions(rows: DataFrame, output_col: str) -> DataFrame:
        n_partitions = F.ceil(F.sum("weight") / similarity.tile_shingles)
        return rows.groupBy("hub").agg(n_partitions.alias(output_col))

    grid = materialize(
        count_partitions(strays, "batches").join(
            count_partitions(candidates_df, "tiles"), "hub"
        )
    )
    strays, candidates_df = (
        _join_on_hub(df, grid, "inner") for df in (strays, candidates_df)
    )
    return (
        _select_tile_columns(
            strays,
            _ALL_TILES_EXPR,
            "pmod(hash(set_id), batches) AS batch",
            "true AS is_stray",
        )
        .union(
            _select_tile_columns(
                candidates_df,
                _ASSIGNED_TILE_EXPR,
                "explode(sequence(0, batches - 1))",
                "false",
            )
        )
        .groupBy("hub", "tile", "batch")
        .applyInArrow(lambda tile: _link_unmatched(tile, similarity), _LINK_SCHEMA)
    )


def _join_on_hub(rows: DataFrame, hub_stats: Saved, how: str) -> DataFrame:
    return lookup(
        rows, hub_stats.rows, ["hub"], how, fits_broadcast=hub_stats.fits_broadcast
    )


def _select_tile_columns(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.selectExpr("hub", "key", "text", *columns)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
        tokens = shingle_sets.minwise_tokens(similarity.seed).reshape(-1)
        offsets = N_TOKENS * np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": shingle_sets.sizes,
                "tokens": RaggedArray(tokens, offsets).to_binary(),
                "sketch": RaggedArray(
                    (tokens >> 1).astype(np.uint8), offsets
                ).to_binary(),
            }
        )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.take(pc.sort_indices(pc.struct_field(tile["key"], "doc_id")))
    roots = _find_tile_components(tile, len(tile), similarity)
    centre_roots = roots[tile["is_centre"].to_numpy()]
    return _build_link_rows(
        tile, roots, roots != centre_roots[0] if len(centre_roots) else roots < 0
    )


def _link_unmatched(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by([("is_stray", "descending")])
    roots = _find_tile_components(tile, pc.sum(tile["is_stray"]).as_py(), similarity)
    return _build_link_rows(tile, roots, np.zeros(len(tile), bool))


def _find_tile_components(
    tile: pa.Table, n_query_rows: int, similarity: SimilarityConfig
) -> np.ndarray:
    shingle_sets = ShingleSets(tile["text"], similarity.shingle_words)
    return least_linked(
        len(tile), *shingle_sets.links(n_query_rows, similarity.exact_threshold)
    )


def _build_link_rows(
    tile: pa.Table, roots: np.ndarray, is_stray: np.ndarray
) -> pa.Table:
    keys = tile["key"]
    links = pa.table(
        {
            "hub": tile["hub"],
            "node": keys,
            "parent": keys.take(roots),
            "is_stray": is_stray,
        }
    )
    return links.filter(is_stray | (roots != np.arange(len(tile))))
