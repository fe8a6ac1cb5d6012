import random
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from copyproof.frames import create_local_df
from copyproof.llm import near_dedup, queries
from copyproof.llm.chosen_paths import plan_search
from copyproof.llm.corpus import make_importable
from copyproof.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from copyproof.llm.templates import find_linkable_members
from copyproof.scratch import Saved
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


ROWS = [
    *((i, apply_random_edits(generate_text(1, 150), i, 1 + i % 7)) for i in range(120)),
    *(
        (200 + i, f"{generate_text(2, 100)} {generate_text(200 + i, 10 + i)}")
        for i in range(40)
    ),
    *((400 - i, numbered_words("chain", 10 * i, 10 * i + 80)) for i in range(30)),
    *(
        (500 + i, numbered_words(f"at{i // 2}x", 0, 44 if i % 2 else 34))
        for i in range(40)
    ),
    *(
        (600 + i, numbered_words(f"below{i // 2}x", 0, 45 if i % 2 else 34))
        for i in range(20)
    ),
    *((700 + i, generate_text(3, 50)) for i in range(30)),
    (800, "Short  TEXT"),
    (801, "short\ntext"),
    (802, "short text text"),
    (803, "É"),
    (804, "é"),
    (805, "a " * 5),
    (806, "a " * 5000),
    (807, generate_text(4, 70_000)),
    (808, apply_random_edits(generate_text(4, 70_000), 1, 500)),
    (None, apply_random_edits(generate_text(3, 50), 1, 1)),
    *EDGE_CASE_ROWS,
]


def brute_force_components(rows):
    """Return each row's id, distinct shingle count and the row indices of its component."""
    words = [split_words(ascii_lower(text)) for _, text in rows]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    components = [{idx} for idx in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            for idx in merged:
                components[idx] = merged
    return [
        (rows[idx][0], len(shingles[idx]), frozenset(components[idx]))
        for idx in range(len(rows))
    ]


def min_doc_id(rows, component):
    return min(
        (rows[idx][0] for idx in component if rows[idx][0] is not None), default=None
    )


def expected_report(rows):
    labelled = (
        (doc_id, size, min_doc_id(rows, component))
        for doc_id, size, component in brute_force_components(rows)
    )
    return [
        (doc_id, size, min_id, doc_id == min_id) for doc_id, size, min_id in labelled
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(leaf_size=4, tile_shingles=4000)],
)
def test_components_match_brute_force(spark, similarity):
    assert_same_rows(
        find_near_duplicates(make_corpus(spark, ROWS), similarity),
        expected_report(ROWS),
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = make_corpus(spark, ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    components = {component for _, _, component in brute_force_components(ROWS)}
    assert_same_rows(
        deduplicated.select("doc_id", "row_key"),
        [(min_doc_id(ROWS, component), "row_key") for component in components],
    )


def test_shared_boilerplate_does_not_inflate_candidates_or_hide_duplicates(
    spark, monkeypatch
):
    rows = [
        (i, f"{generate_text(0, 70)} {generate_text(1 + i, 100)}") for i in range(1500)
    ]
    rows += [(2000 + i, apply_random_edits(rows[i][1], i, 4)) for i in range(50)]
    candidate_counts = []
    original_fn = near_dedup._confirm_links
    monkeypatch.setattr(
        near_dedup,
        "_confirm_links",
        lambda *args: candidate_counts.append(args[0].count()) or original_fn(*args),
    )
    result = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(leaf_size=4)
    )
    duplicates = result.filter("NOT kept").select("doc_id", "component_id")
    assert_same_rows(duplicates, [(2000 + i, i) for i in range(50)])
    assert 100 <= candidate_counts[0] < 110


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rows = [
        (i, f"{generate_text(0, 160)} {numbered_words(f'own{i}x', 0, 40)}")
        for i in range(400)
    ]
    rows += [(1000 + i, apply_random_edits(rows[i][1], i, 2)) for i in range(10)]
    candidate_counts = []
    original_fn = near_dedup._across_tiles
    monkeypatch.setattr(
        near_dedup,
        "_across_tiles",
        lambda *args: candidate_counts.append(args[1].count()) or original_fn(*args),
    )
    result = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(leaf_size=8, tile_shingles=8000)
    )
    assert_same_rows(result, expected_report(rows))
    assert 20 <= candidate_counts[0] <= 40


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_template_pruning_keeps_all_linkable_sets(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    make_importable(spark)
    # With 60 shared shingles, two pages are linked if they have at most 20 other shingles in total.
    rows = [
        (hub, n, f"{numbered_words('all', 0, 64)} {numbered_words(f'own{n}x', 0, n)}")
        for hub, min_unique_words in [(1, 0), (2, 5), (3, 11)]
        for n in range(min_unique_words, 30)
    ]
    members = create_local_df(spark, rows, "hub long, set_id long, text string")
    assert_same_rows(
        find_linkable_members(members, 5, Fraction(3, 4), max_rare=4).rows,
        [*((1, n) for n in range(21)), *((2, n) for n in range(5, 16))],
    )


def test_merge_hubs_keeps_members_when_hub_is_not_a_candidate(spark):
    rows = [(1, 2, 3), (1, 3, 3), (2, 2, 1), (2, 4, 1)]
    collision_counts = Saved(
        create_local_df(spark, rows, "hub long, set_id long, meetings long")
    )
    assert_same_rows(
        near_dedup._merge_hubs(collision_counts), [(1, 2, 4), (1, 3, 3), (1, 4, 1)]
    )


def test_higher_recall_requires_more_trees():
    assert (
        plan_search(0.75, 0.9)[0]
        < plan_search(0.75, 0.999)[0]
        < plan_search(0.6, 0.999)[0]
    )
    assert plan_search(1, 0.999)[:2] == (1, 128)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        queries.report_near_duplicates(spark, data_dir), expected_report(rows)
    )
