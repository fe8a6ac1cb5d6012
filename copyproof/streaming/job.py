"""Base class for streaming jobs, with a state directory and exactly-once output across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from copyproof.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result tables under ``state_dir``.

    Spark replays an interrupted micro-batch with the same batch ID. Results are versioned by that
    ID, so restarting with the same directory neither loses nor duplicates data. Jobs don't set a
    watermark because late records must still be processed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or ``availableNow`` if unset."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .foreachBatch(self.absorb)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def table(
        self,
        name: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.state_dir}/{name}", merge, key=key)


def drain(batch_df: DataFrame) -> None:
    """Write a replayed, already stored batch to the noop sink so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()
