"""Tests for fuzzy matching of source-only and target-only rows against a brute-force reference."""

import random
from datetime import date
from copyproof.frames import create_local_df
from copyproof.operators import joins, similar_names
from copyproof.operators.rekeying import match_rekeyed
from tests.support import assert_same_rows, make_pair, collect_rows


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def match_by_brute_force(source: list[tuple], target: list[tuple]) -> list[tuple]:
    def normalize(rows: list[tuple]) -> list[tuple]:
        return [
            (key, *(text and text.rstrip(" ").lower() for text in (name, email)), day)
            for key, name, email, day in rows
        ]

    source_keys, target_keys = ({row[0] for row in rows} for rows in (source, target))
    target_only_rows = [
        row for row in normalize(target) if row[0] not in source_keys | {None}
    ]
    matches = []
    for key, name, email, day in (
        row for row in normalize(source) if row[0] not in target_keys
    ):
        candidates = []
        for target_key, target_name, target_email, target_day in target_only_rows:
            distance = None if target_name is None else edit_distance(name, target_name)
            is_similar = day and day == target_day and distance in (0, 1, 2)
            if is_similar or (email and email == target_email):
                candidates.append((target_key, distance))
        best_match = min(
            candidates,
            key=lambda c: (c[1] is None, c[1] or 0, c[0]),
            default=(None, None),
        )
        matches.append((key, *best_match, len(dict(candidates))))
    return matches


def generate_random_name(rng: random.Random) -> str:
    return "".join(rng.choices("aBé\U0001f600", k=rng.randint(0, 8)))


def test_similar_name_search_matches_brute_force(spark):
    rng = random.Random(4)
    left_names, right_names = (
        {generate_random_name(rng) for _ in range(250)} for _ in range(2)
    )
    dfs = (
        create_local_df(spark, [(1, name) for name in names], "block int, name string")
        for names in (left_names, right_names)
    )
    expected = [
        (1, a, b, d)
        for a in left_names
        for b in right_names
        if (d := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(similar_names.find_similar_names(*dfs, 2), expected)


def test_names_with_same_prefix_and_block_are_spread_across_partitions(
    spark, monkeypatch
):
    joined_dfs = []

    def spy_tiled_join(*args):
        joined_dfs.append(joins.tiled_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    monkeypatch.setattr(similar_names, "tiled_join", spy_tiled_join)
    left_df, right_df = (
        spark.range(*bounds).selectExpr(
            "1 AS block", "'customer ' || left(md5(hex(id)), 12) AS name"
        )
        for bounds in [(0, 200), (199, 400)]
    )
    assert similar_names.find_similar_names(left_df, right_df, 2).count() == 1
    partition_sizes_df = (
        joined_dfs[0].selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    pair_counts = [count for _, count in collect_rows(partition_sizes_df)]
    assert sum(pair_counts) >= 40_000 and max(pair_counts) < sum(pair_counts) / 3


def test_search_radius_expands_until_nearest_name_is_found(spark):
    query_rows = [(1, "a" * n) for n in (1, 30, 700)] + [(2, "alone")]
    candidate_rows = [(1, "ab", 5), (1, "ba", 4), (1, "c" * 100, 3)]
    result_df = similar_names.find_nearest_names(
        create_local_df(spark, query_rows, "block int, name string"),
        create_local_df(spark, candidate_rows, "block int, name string, id int"),
        "id",
    )
    assert_same_rows(result_df.select("distance", "id"), [(1, 4), (29, 4), (699, 4)])


def test_match_rekeyed_handles_shared_emails_duplicate_keys_and_nulls(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    rng = random.Random(5)

    def make_person(key: int | None, name: str | None) -> tuple:
        # The email addresses are synthetic test data.
        rare_email = f"{rng.randint(0, 30)}@x.example"
        emails = [None, "  ", "hot@x.example", "HOT@x.example ", rare_email]
        days = [None, date(2020, 1, 1), date(2020, 1, rng.randint(2, 20))]
        return key, name, rng.choice(emails), rng.choice(days)

    source = [make_person(key, generate_random_name(rng)) for key in range(200)]
    target_keys = [None, 3, 4, *range(1000, 1100), *[2000] * 40]
    target_names = [None] * 30 + [generate_random_name(rng) for _ in range(170)]
    target = [make_person(rng.choice(target_keys), name) for name in target_names]
    pair = make_pair(
        spark, "id long, name string, email string, day date", source, target
    )
    result_df = match_rekeyed(pair, "name", "email", "day")
    assert_same_rows(result_df, match_by_brute_force(source, target))
