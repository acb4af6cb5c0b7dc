"""The file source and sink shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalake.sources.lake import Lake
from vitalake.sources.raw import RAW_SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files of raw registry records.

    Attributes:
        folder: Directory to read, including its subdirectories.
        files_per_batch: Maximum files per micro-batch; the rest are deferred to later batches.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the job processes all
            available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def deaths(self, spark: SparkSession) -> DataFrame:
        """Read incoming death records as a streaming DataFrame."""
        reader = spark.readStream.schema(RAW_SCHEMAS["registry_deaths"].ddl)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.folder), recursiveFileLookup=True)

    def feed(
        self,
        lake: Lake,
        table: str,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a streaming write to a table. Batches may be replayed, so ``write_batch`` must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return writer.start(checkpointLocation=f"{lake.root}/progress/{table}")
