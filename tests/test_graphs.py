"""Tests for graph algorithms and cascading orphan quarantine against Python reference implementations."""

import random

import pytest

from copyproof import ForeignKey, Table
from copyproof.billing import tables
from copyproof.frames import create_local_df
from copyproof.model import Catalog
from copyproof.operators import dependencies, graphs
from copyproof.plans.quarantine import quarantine_orphans
from tests.support import assert_same_rows, collect_rows, collect_stage_metrics

EDGE_SCHEMA = "node int, parent int"


def generate_random_edges(seed: int) -> list[tuple[int, int]]:
    """Generate a long chain, a hub, a cycle and extra random edges, with shuffled node IDs."""
    rng = random.Random(seed)
    edges = [(n + 1, n) for n in range(150)] + [(n, 200) for n in range(201, 300)]
    edges += [(300, 301), (301, 302), (302, 300), (303, 302), (304, 303), (304, 20)]
    edges += [(rng.randint(310, 400), rng.randint(0, 400)) for _ in range(70)]
    node_ids = rng.sample(range(401), 401)
    return [(node_ids[node], node_ids[parent]) for node, parent in edges]


def test_walk_to_roots(spark):
    parents = dict(generate_random_edges(1))
    parents |= {n: None for n in range(0, 401, 2) if n not in parents} | {999: 999}

    def find_root(node: int) -> tuple:
        for depth in range(len(parents) + 1):
            if node not in parents:
                return "dangling", None, None
            if parents[node] is None:
                return "rooted", node, depth
            node = parents[node]
        return "cyclic", None, None

    expected = [(node, *find_root(node)) for node in parents]
    assert {row[1] for row in expected} == {"rooted", "dangling", "cyclic"}
    assert_same_rows(
        graphs.walk_to_roots(create_local_df(spark, parents.items(), EDGE_SCHEMA)),
        expected,
    )


def test_longest_paths(spark):
    edges = generate_random_edges(2)
    parents = {node: [p for n, p in edges if n == node] for node, _ in edges}
    path_lengths = {parent: 0 for _, parent in edges if parent not in parents}
    for _ in parents:
        for node, node_parents in parents.items():
            if all(parent in path_lengths for parent in node_parents):
                path_lengths[node] = 1 + max(map(path_lengths.get, node_parents))
    result_df = graphs.longest_paths(create_local_df(spark, edges, EDGE_SCHEMA))
    assert_same_rows(result_df, [(node, path_lengths.get(node)) for node in parents])


def test_connected_components(spark):
    edges = generate_random_edges(3)
    components = {node: {node} for edge in edges for node in edge}
    for node, parent in edges:
        merged = components[node] | components[parent]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(create_local_df(spark, edges, EDGE_SCHEMA)),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (dependencies.migration_groups, "group_size", [(20_000, 20_000), (2, 20_000)]),
        (dependencies.fk_load_order, "wave", [(0, 10_001), (1, 29_999)]),
    ],
    ids=["groups", "order"],
)
def test_large_catalog_is_not_collected_to_driver(spark, job, column, expected):
    # Half of the tables reference a single hub table; the rest are linked in pairs.
    catalog_df = spark.range(40_000).selectExpr(
        "'source' AS side",
        "'S' AS schema_name",
        "sha2(hex(id), 256) AS table_name",
        "'R' AS constraint_type",
        "'S' AS ref_schema",
        "sha2(hex(if(id < 20000, 0, id - id % 2)), 256) AS ref_table",
    )
    catalog = Catalog(catalog_df, catalog_df)
    actual = []
    metrics = collect_stage_metrics(
        spark, lambda: actual.extend(collect_rows(job(catalog).groupBy(column).count()))
    )
    assert_same_rows(actual, expected)
    assert metrics["bytes_returned"] < 40_000 * 64


def remove_orphans(
    rows_by_table: dict[str, list[dict]], foreign_keys
) -> list[tuple[str, dict, int]]:
    """Iteratively remove orphan rows in place and return (table, row, iteration) for each removal."""

    def get_key(row: dict, columns) -> tuple:
        return tuple(row[column] for column in columns)

    removed, iteration = [], 1
    while True:
        orphans = {}
        for fk in foreign_keys:
            parent_keys = {
                get_key(row, fk.parent_columns) for row in rows_by_table[fk.parent]
            }
            for row in rows_by_table[fk.child]:
                child_key = get_key(row, fk.child_columns)
                if None not in child_key and child_key not in parent_keys:
                    orphans[id(row)] = (fk.child, row, iteration)
        if not orphans:
            return removed
        removed += orphans.values()
        for name, rows in rows_by_table.items():
            rows_by_table[name] = [row for row in rows if id(row) not in orphans]
        iteration += 1


BOSS_FK = ForeignKey("boss_fk", "staff", ("boss",), "staff", ("id",))
UNIT_FK = ForeignKey("unit_fk", "staff", ("unit",), "units", ("id",))
HEAD_FK = ForeignKey("head_fk", "units", ("head",), "staff", ("id",))


@pytest.mark.parametrize(
    "foreign_keys",
    [[BOSS_FK, HEAD_FK], [BOSS_FK, HEAD_FK, UNIT_FK]],
    ids=["tree", "mutual"],
)
def test_quarantine_cascades_with_duplicate_keys_and_cycles(
    spark, tmp_path, foreign_keys
):
    staff = [
        (1, 99, 1),
        (2, 1, 1),
        (2, 98, 1),
        (3, 2, None),
        (4, 1, 1),
        (4, None, 1),
        (5, 4, 2),
    ]
    staff += [(6, 7, 1), (7, 6, 1), (None, 1, None)]
    dfs = {
        "staff": create_local_df(spark, staff, "id int, boss int, unit int"),
        "units": create_local_df(spark, [(1, 6), (2, 1)], "id int, head long"),
    }
    rows_by_table = {name: df.toArrow().to_pylist() for name, df in dfs.items()}
    removed = remove_orphans(rows_by_table, foreign_keys)
    input_tables = [Table(name, "target", df, ("id",)) for name, df in dfs.items()]
    result = quarantine_orphans(input_tables, foreign_keys, str(tmp_path))
    for name in dfs:
        expected = [
            (*row.values(), iteration)
            for table, row, iteration in removed
            if table == name
        ]
        assert_same_rows(result.quarantine[name].drop("violated_key"), expected)
        assert_same_rows(
            result.cleaned[name], [tuple(row.values()) for row in rows_by_table[name]]
        )
    assert collect_rows(result.quarantine["units"].select("violated_key")) == [
        ("head_fk",)
    ]
