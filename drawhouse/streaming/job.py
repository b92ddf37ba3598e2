"""Source, checkpoint and trigger handling shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from drawhouse.operators.frames import create_empty_df
from drawhouse.session import temporary_settings
from drawhouse.sources.filesystem import HadoopPath
from drawhouse.sources.tables import SCHEMAS

# Approximate micro-batch size when processing a backlog. Files are never split across batches.
BATCH_BYTES = 8 << 30

# There is no watermark, so streaming state grows with the history and must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_save_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the save log as a stream from a single Parquet file or a folder of incoming files."""
    reader = spark.readStream.schema(SCHEMAS["draw_files"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so wrap the file name in a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their result and checkpoint in `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, saves: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write_batch(self, batch: DataFrame) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last written batch."""

    def start(self, saves: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`; if unset, process available saves and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(saves)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(lambda batch, _batch_id: self.write_batch(batch))
            .trigger(**trigger)
        )
        with temporary_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, saves: DataFrame) -> DataFrame:
        """Process all saves not yet seen by this job and return the result."""
        self.start(saves).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # A source with no files triggers no batch, so write an empty one to create the result.
            self.write_batch(create_empty_df(self.spark, self.transform(saves).schema))
            return self.result()
