"""Shared streaming utilities: file sources, checkpointing and micro-batch processing."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scrubwell.sources.database import Database
from scrubwell.sources.scratch import scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


class RocksDBStreamWriter(DataStreamWriter):
    """Starts its query with the RocksDB state store, then restores the session config."""

    def start(self, *args, **kwargs) -> StreamingQuery:
        conf = self._spark.conf
        with _query_start_lock:
            previous_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
            conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            try:
                # The query copies the session config on start, so it is safe to restore afterwards.
                return super().start(*args, **kwargs)
            finally:
                conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Return a stream of the Parquet files that arrive under ``input_dir``.

    To deliver several files atomically, move their completed directory into ``input_dir``.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def for_each_batch(
    stream_df: DataFrame,
    database: Database,
    table: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    writer_cls: type[DataStreamWriter] = DataStreamWriter,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_df, batch_name)`` for each micro-batch.

    The checkpoint is stored alongside ``table``. On restart, Spark replays the uncommitted batch
    with the same rows and name, so ``process_batch`` must be idempotent. The caller sets the
    trigger and starts the writer.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are only unique within a checkpoint, and the query ID has the same lifetime.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(database.spark):
            process_batch(batch_df, f"{query_id}-{batch_id}")

    checkpoint_dir = database.location / f"_checkpoints/{table.lower()}"
    return (
        writer_cls(stream_df)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.uri)
        .foreachBatch(run_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
