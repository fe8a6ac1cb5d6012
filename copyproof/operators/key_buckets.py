"""Range bucketing for operations that depend on a table's global key order.

An unpartitioned window runs in a single task. To avoid that, rows get a bucket number that increases
with the key. Windows run per bucket, and one summary row per bucket carries state across boundaries.
Boundaries are sampled and embedded as literals, so a retried task assigns every row to the same
bucket. They affect only load balancing, never the result.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from copyproof.frames import get_task_count, union_all
from copyproof.functions.sql import string_literal
from copyproof.model import Table
from copyproof.operators.range_search import with_range_number

MAX_BUCKETS = 65_536
MIN_BUCKET_ROWS = 128
MAX_BUCKET_ROWS = 1_000_000
_SAMPLES_PER_BUCKET = 2
# Any string is a valid boundary, so long keys are truncated to limit the sample size.
_BOUNDARY_CHARS = 256
_BUCKETS_PER_TASK = 32


def with_key_buckets(
    rows: DataFrame,
    tables: Sequence[Table],
    requested_buckets: int = 0,
    split_by_hash: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add a ``bucket`` column to rows that have a ``sort_key`` from ``tables``.

    There are at most ``MAX_BUCKETS`` buckets, and equal keys share one. With ``split_by_hash``, a
    hot key that would fill several buckets is split across them in ``row_hash`` order.
    """
    boundary_counts = Counter(_sample_boundaries(tables, requested_buckets, row_count))
    hot_keys = [key for key, count in boundary_counts.items() if count > 1]
    if not (split_by_hash and hot_keys):
        return with_range_number(rows, "sort_key", sorted(boundary_counts), "bucket")

    # Row hashes are uniform, so equal-width ranges split a hot key evenly without sampling them.
    hash_boundaries = [
        f"{key}{step * 2**32 // boundary_counts[key]:08X}"
        for key in hot_keys
        for step in range(1, boundary_counts[key])
    ]
    is_hot = f"sort_key IN ({', '.join(map(string_literal, hot_keys))})"
    salted_key_expr = f"concat(sort_key, if({is_hot}, lpad(hex(row_hash + {2**31}), 8, '0'), '')) AS _spot"
    boundaries = sorted([*boundary_counts, *hash_boundaries])
    return with_range_number(
        rows.selectExpr("*", salted_key_expr), "_spot", boundaries, "bucket"
    ).drop("_spot")


def _sample_boundaries(
    tables: Sequence[Table], requested_buckets: int, row_count: int | None
) -> list[str]:
    # Count and sample each DataFrame once, even if tables with different keys share it.
    tables_by_df = defaultdict(list)
    for table in tables:
        tables_by_df[id(table.rows)].append(table)
    if row_count is None:
        weights_df = union_all(
            group[0].rows.selectExpr(f"{len(group)} AS n")
            for group in tables_by_df.values()
        )
        (row_count,) = weights_df.selectExpr("coalesce(sum(n), 0)").first()
    default_buckets = _BUCKETS_PER_TASK * get_task_count(tables[0].rows.sparkSession)
    num_buckets = max(requested_buckets, default_buckets, row_count // MAX_BUCKET_ROWS)
    num_buckets = min(num_buckets, MAX_BUCKETS, row_count // MIN_BUCKET_ROWS)
    if num_buckets <= 1:
        return []
    fraction = min(1.0, num_buckets * _SAMPLES_PER_BUCKET / row_count)
    sample_df = union_all(
        group[0]
        .rows.sample(fraction=fraction, seed=MAX_BUCKETS * index)
        .selectExpr(
            f"explode(array({', '.join(table.sort_key for table in group)})) AS key"
        )
        for index, group in enumerate(tables_by_df.values())
    ).selectExpr(f"left(key, {_BOUNDARY_CHARS}) AS key")
    keys = sorted(sample_df.toArrow()["key"].to_pylist())
    return (
        [keys[len(keys) * bucket // num_buckets] for bucket in range(1, num_buckets)]
        if keys
        else []
    )
