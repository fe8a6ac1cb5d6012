"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyproof.frames import get_task_count
from copyproof.scratch import Saved

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
MAX_REPEATED_BROADCAST_ROWS = 20_000
TILE_ROWS = 500
_SAMPLE_FRACTION = 0.01


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    fits_broadcast: bool,
    probe: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key (inner, left, left_semi or left_anti).

    ``fits_broadcast`` must come from a measured size, such as ``Saved.fits_broadcast``. If it is
    false, hot keys are salted across tasks and their lookup rows are replicated for each salt.
    The choice of hot keys affects only load balancing, never the result. They are sampled from
    ``rows``, or from ``probe``, an optional DataFrame with the same keys that is cheaper to scan.
    Without a join ``hint``, Spark may still broadcast a side that it estimates to be small.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(hint) if hint else df

    join_keys = list(join_keys)
    if fits_broadcast:
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    hot_keys_df = _hot_keys(rows if probe is None else probe, join_keys)
    if hot_keys_df is None:
        return rows.join(apply_hint(lookup_df), join_keys, how)

    schema = rows.schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(schema[name].dataType) for name in join_keys)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left"
        )
        return flagged_df.withColumn("_salt", F.expr(salt_expr)).drop("_hot_key")

    # Salting by partition ID spreads identical rows and, unlike rand(), is stable across retries.
    num_salts = get_task_count(rows.sparkSession)
    salted_df = add_salt(
        rows, f"if(_hot_key IS NULL, 0, pmod(spark_partition_id(), {num_salts}))"
    )
    replicated_df = add_salt(
        lookup_df, f"explode(sequence(0, if(_hot_key IS NULL, 0, {num_salts - 1})))"
    )
    return salted_df.join(apply_hint(replicated_df), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def repeated_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    at_most: Saved,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` tuned for repeated use. ``lookup_df`` must be no larger than ``at_most``.

    Every broadcast goes through the driver, which over many iterations adds up to several times
    the input size. Only small lookup tables are broadcast; larger ones use a sort-merge join.
    """
    should_broadcast = (
        at_most.count <= MAX_REPEATED_BROADCAST_ROWS and at_most.fits_broadcast
    )
    return lookup(
        rows,
        lookup_df,
        join_keys,
        how,
        fits_broadcast=should_broadcast,
        probe=probe,
        hint="merge",
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows whose keys may be skewed on both sides.

    Each key's cross product is split into tiles of about ``TILE_ROWS`` rows per side, which are
    distributed across the cluster. A row is replicated once for each tile it belongs to.
    """
    join_keys = list(join_keys)
    keys_df = left_df.select(*join_keys, F.lit("_x").alias("_axis")).union(
        right_df.select(*join_keys, F.lit("_y"))
    )
    tile_counts = (
        F.expr(f"ceil(count_if(_axis = '{axis}') / {TILE_ROWS}) AS {axis}_tiles")
        for axis in ("_x", "_y")
    )
    grid_df = (
        keys_df.groupBy(*join_keys)
        .agg(*tile_counts)
        .filter("_x_tiles > 0 AND _y_tiles > 0")
    )

    def assign_tiles(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        tiled_df = rows.join(grid_df, join_keys).selectExpr(
            "* EXCEPT (_x_tiles, _y_tiles)",
            f"pmod(xxhash64(*), {hash_axis}_tiles) AS {hash_axis}",
            f"explode(sequence(0L, {replicate_axis}_tiles - 1)) AS {replicate_axis}",
        )
        return tiled_df.repartition(
            get_task_count(rows.sparkSession), *join_keys, "_x", "_y"
        )

    joined_df = assign_tiles(left_df, "_x", "_y").join(
        assign_tiles(right_df, "_y", "_x"), [*join_keys, "_x", "_y"]
    )
    return joined_df.drop("_x", "_y")


def _hot_keys(rows: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the hashes of hot keys, including null keys, or None if there are none.

    The result is collected to the driver so that both sides of the join see the same set.
    """
    sample_df = rows.select(F.xxhash64(*join_keys).alias("_hot_key")).sample(
        fraction=_SAMPLE_FRACTION, seed=1
    )
    frequent_df = (
        sample_df.groupBy("_hot_key")
        .count()
        .filter(f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}")
    )
    top_keys = (
        frequent_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).drop("count").toArrow()
    )
    return rows.sparkSession.createDataFrame(top_keys) if top_keys.num_rows else None
