"""Fuzzy matching for rows that were migrated under a new key, possibly with minor changes."""

from functools import partial

from pyspark.sql import DataFrame

from copyproof.frames import union_all
from copyproof.functions.sql import exprs
from copyproof.model import SIDES, Table, TablePair, union_tables
from copyproof.operators.joins import lookup, tiled_join
from copyproof.operators.similar_names import find_similar_names, find_nearest_names
from copyproof.scratch import Saved

_MATCH_COLUMNS = ["contact", "day", "name"]


def match_rekeyed(
    pair: TablePair,
    name_col: str,
    contact_col: str,
    created_col: str,
    max_distance: int = 2,
) -> DataFrame:
    """Match each source-only key to the most similar target-only row.

    A row is a candidate if it has the same ``contact_col``, such as an email address, or has the
    same ``created_col`` date and a ``name_col`` within ``max_distance`` edits. Case and padding are
    ignored. ``target_id`` and ``distance`` come from the candidate with the nearest name, and
    ``candidates`` is the number of distinct candidate keys.

    Rows are first reduced to distinct names and counts, so a placeholder contact or name shared by
    many rows on both sides never produces a Cartesian product.
    """
    unmatched = _unmatched_rows(pair, name_col, contact_col, created_col)
    source_only, target_only = (
        unmatched.rows.filter(f"side = '{side}'") for side in SIDES
    )
    # Each lookup table below has at most two rows per unmatched row.
    left_join = partial(
        lookup, how="left", fits_broadcast=unmatched.fits_broadcast, probe=source_only
    )

    source_names = (
        _explode_blocking_keys(source_only).select("block", "name").distinct()
    )
    target_names = (
        _explode_blocking_keys(target_only)
        .groupBy("block", "name")
        .agg(*exprs("min(id) AS target_id"))
    )
    similar_names = Saved(
        find_similar_names(source_names, target_names, max_distance)
    ).rows
    by_contact, by_name = _build_candidate_sets(target_only, similar_names)

    contact_counts = by_contact.groupBy("contact").agg(
        *exprs("count(1) AS with_contact", "min(stray) AS least_with_contact")
    )
    name_counts = by_name.groupBy("day", "name").agg(*exprs("count(1) AS with_name"))
    best_matches = similar_names.groupBy("block", "name").agg(
        *exprs("min(struct(distance, target_id))")
    )
    for lookup_table, join_keys in [
        (contact_counts, ["contact"]),
        (name_counts, ["day", "name"]),
        (best_matches.toDF("contact", "name", "near_by_contact"), ["contact", "name"]),
        (best_matches.toDF("day", "name", "near_by_day"), ["day", "name"]),
    ]:
        source_only = left_join(source_only, lookup_table, join_keys)
    source_only = Saved(
        source_only.selectExpr("*", "least(near_by_contact, near_by_day) AS near")
    ).rows

    # Only rows with no match within max_distance need a full search of their contact's names.
    fallback_names = source_only.filter("near IS NULL AND with_contact > 0").selectExpr(
        "contact AS block", "name"
    )
    fallback_matches = find_nearest_names(
        fallback_names.dropna().distinct(), target_names, "target_id"
    ).selectExpr("block AS contact", "name", "struct(distance, target_id) AS far")
    overlaps = _count_overlaps(source_only, by_contact, by_name)
    return left_join(
        left_join(source_only, fallback_matches, ["contact", "name"]),
        overlaps,
        _MATCH_COLUMNS,
    ).selectExpr(
        "id AS source_id",
        "coalesce(near.target_id, far.target_id, least_with_contact) AS target_id",
        "coalesce(near.distance, far.distance) AS distance",
        "coalesce(with_contact, 0) + coalesce(with_name, 0) - coalesce(in_both, 0) AS candidates",
    )


def _unmatched_rows(
    pair: TablePair, name_col: str, contact_col: str, created_col: str
) -> Saved:
    """Return distinct rows whose key is on one side only. Contact and day are blocking keys."""
    (key,) = pair.keys

    def match_exprs(table: Table) -> list[str]:
        return [
            f"{table.column(key)} AS id",
            f"concat('contact ', nullif(lower(rtrim({table.column(contact_col)})), '')) AS contact",
            f"concat('day ', CAST({table.day(created_col)} AS STRING)) AS day",
            f"lower(rtrim({table.column(name_col)})) AS name",
        ]

    source, target = (
        union_tables([table], match_exprs).filter("id IS NOT NULL")
        for table in pair.tables
    )
    source_only = source.join(target.select("id").distinct(), "id", "left_anti")
    target_only = lookup(
        target, source.select("id"), ["id"], "left_anti", fits_broadcast=False
    )
    return Saved(source_only.union(target_only).drop("pair").distinct())


def _explode_blocking_keys(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "explode(array(contact, day)) AS block", "name", "id"
    ).dropna()


def _build_candidate_sets(
    target_only: DataFrame, similar_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate target keys (``stray``) per contact, and per day and source name."""
    target_names = target_only.selectExpr(
        "day AS block", "name AS other_name", "id AS stray"
    )
    candidate_pairs = tiled_join(
        similar_names, target_names.distinct(), ["block", "other_name"]
    )
    by_name = Saved(
        candidate_pairs.selectExpr("block AS day", "name", "stray").distinct()
    ).rows
    return target_only.selectExpr("contact", "id AS stray").dropna().distinct(), by_name


def _count_overlaps(
    source_only: DataFrame, by_contact: DataFrame, by_name: DataFrame
) -> DataFrame:
    """Count the keys in both candidate sets by looking up the smaller set in the larger."""
    match_keys = source_only.selectExpr(
        *_MATCH_COLUMNS, "with_contact <= with_name AS few_contacts"
    ).distinct()
    overlaps = union_all(
        tiled_join(match_keys.filter(condition), smaller_set, smaller_set.columns[:-1])
        .join(larger_set, larger_set.columns, "left_semi")
        .select(*_MATCH_COLUMNS)
        for condition, smaller_set, larger_set in [
            ("few_contacts", by_contact, by_name),
            ("NOT few_contacts", by_name, by_contact),
        ]
    )
    return overlaps.groupBy(*_MATCH_COLUMNS).agg(*exprs("count(1) AS in_both"))
