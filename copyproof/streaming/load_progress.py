"""Track bulk load progress with running checksums."""

from pyspark.sql import DataFrame, SparkSession

from copyproof.model import Table
from copyproof.operators.checksums import hash_chunk_checksums
from copyproof.streaming.job import StreamJob, drain


class LoadProgressMonitor(StreamJob):
    """Tracks rows loaded into the target and publishes their chunk checksums after each batch.

    Rows are chunked by key hash, so state is bounded at 4,096 rows regardless of load size.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, state_dir: str, source: Table) -> None:
        super().__init__(spark, state_dir)
        self._source = source
        self._checksums = self.table("checksums")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return hash_chunk_checksums(self._source.with_rows(stream))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._checksums.replace(batch_df, batch_id):
            drain(batch_df)

    def chunks(self) -> DataFrame:
        """Compare each chunk with the source. ``state`` is short, over, complete or damaged."""
        expected_df = hash_chunk_checksums(self._source).selectExpr(
            "chunk_id", "rows_in_chunk AS rows_expected", "chunk_sum AS sum_expected"
        )
        loaded_df = self._checksums.read().selectExpr(
            "chunk_id", "rows_in_chunk AS rows_loaded", "chunk_sum AS sum_loaded"
        )
        return (
            expected_df.join(loaded_df, "chunk_id", "full")
            .fillna(0)
            .selectExpr(
                "*",
                """CASE
                    WHEN rows_loaded < rows_expected THEN 'short'
                    WHEN rows_loaded > rows_expected THEN 'over'
                    WHEN sum_loaded = sum_expected THEN 'complete'
                    ELSE 'damaged' END AS state""",
            )
        )
