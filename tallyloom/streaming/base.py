"""Shared infrastructure for streaming jobs: table and checkpoint locations, and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.sources.versioned import UpsertTable, VersionedTable
from tallyloom.workspace import default_settings, temporary_results

# Keep state in RocksDB rather than on the JVM heap, unless the session is configured otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that can be stopped at any time and resumed from its checkpoint in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = base_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that transforms the stream and writes it to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'; if None, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the defaults only need to be set for this call.
        with default_settings(self.spark, _STATE_STORE_DEFAULTS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def foreach_batch_idempotent(
    stream_df: DataFrame,
    commit_table: VersionedTable,
    batch_func: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``batch_func(batch_df, version)`` for each micro-batch, skipping versions already in ``commit_table``.

    Versions start at 1, and ``commit_table`` must be the last table that ``batch_func`` writes. Intermediate results
    materialised during a batch are cleaned up when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if commit_table.has(batch_id + 1):
            # A replayed batch must still be fully consumed for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_results(batch_df.sparkSession):
                batch_func(batch_df, batch_id + 1)

    return stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)


def upsert_into(stream_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""
    return foreach_batch_idempotent(stream_df, table, table.upsert, "update")


def append_to(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet file sink, whose metadata log gives Spark readers exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)
