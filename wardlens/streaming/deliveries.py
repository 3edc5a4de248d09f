"""Stream incoming files and apply each micro-batch to a snapshot store."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlens.runtime.files import Location
from wardlens.sinks.snapshots import SnapshotStore

DEFAULT_REPLAY_BATCHES = 3

BatchHandler = Callable[[SnapshotStore, DataFrame], object]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_stream(
    stream_df: DataFrame,
    store: SnapshotStore,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start passing each micro-batch to ``handler``, resuming from the store's checkpoint.

    With an ``interval`` such as '10 minutes' the query keeps running. Without one it processes
    all available data and stops, which suits a scheduled job. Obsolete folders written by the
    stream are removed after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        handler(store, batch_df)
        store.expire()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/stream_progress")
        .trigger(**trigger)
        .start()
    )


def repeat(
    store: SnapshotStore, job: Callable[[], object], interval: str
) -> StreamingQuery:
    """Start a query that runs a job on a store at a fixed interval.

    Use this to poll folders whose files are modified in place, which a file stream cannot detect.
    """
    rate_df = store.spark.readStream.format("rate").load()
    return start_stream(rate_df, store, lambda *_: job(), interval)


def replay_archive(
    archive_path: str,
    schema: StructType,
    store: SnapshotStore,
    handler: BatchHandler,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Replay an archived Parquet table through ``handler`` in micro-batches, blocking until done.

    An archive with enough files is streamed in place. Otherwise it is first split into staging
    files under the store's root.
    """
    spark, folder = store.spark, archive_path
    archive_df = spark.read.schema(schema).parquet(archive_path)
    num_files = len(archive_df.inputFiles())
    if num_files < max(num_batches, 2):
        folder = f"{store.root}/deliveries"
        if not Location(spark, f"{store.root}/stream_progress").exists():
            rows_per_file = math.ceil(archive_df.count() / num_batches)
            archive_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                folder, "overwrite"
            )
        num_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    stream_df = read_parquet_stream(
        spark, folder, schema, math.ceil(num_files / num_batches)
    )
    start_stream(stream_df, store, handler).awaitTermination()
