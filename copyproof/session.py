"""Build a Spark session with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings don't affect results, so the library also works with a user-provided session.
_TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, which serializing wide rows to text would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Truncate plan strings to avoid printing thousands of key bounds for every stage.
    "spark.sql.maxPlanStringLength": "100000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs have no watermark, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "copyproof",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
