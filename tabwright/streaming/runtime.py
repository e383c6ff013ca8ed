"""Shared sources, sinks and triggers for the streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tabwright.session import is_local, get_parallelism, unless_set
from tabwright.sources.files import escape_glob
from tabwright.sources.outputs import OutputFolder, Storable, OutputVersion
from tabwright.sources.tables import read_table

# Deduplication state outgrows the executor heap, so keep it on local disk in RocksDB. With
# changelog checkpointing, each batch uploads only its state changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available files and terminates, which suits scheduled runs.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


def create_file_stream_reader(
    spark: SparkSession, trigger_config: Pace
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age; Spark's default limit is one week."""
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    reader = create_file_stream_reader(spark, trigger_config).schema(
        read_table(spark, data_dir, name).schema
    )
    # A literal path must be a directory here, whereas a glob can also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, however late duplicates arrive. Rows with the same key must be equal.

    Streaming deduplication shuffles every row, so a heavily redelivered message would cause skew
    and overload one task. To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(key).to_pandas().duplicated().to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def append_to_table(
    stream: DataFrame, folder: OutputFolder, name: str, trigger_config: Pace
) -> DataFrame:
    """Append a stream's rows to a Parquet table exactly once, and return that table."""
    path = f"{folder.path}/{name}"
    _run_query(
        stream.writeStream.format("parquet").option("path", path),
        folder,
        trigger_config,
    )
    return folder.spark.read.schema(stream.schema).parquet(path)


def publish_batches(
    stream: DataFrame,
    folder: OutputFolder,
    write_batch: Callable[[DataFrame, OutputVersion], object],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Publish one version per batch using ``write_batch``. Replayed batches are not republished."""

    def publish_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if folder.has(batch_id):
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with folder.new_version(batch_id) as version:
            write_batch(batch_df, version)

    _run_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(publish_idempotently),
        folder,
        trigger_config,
    )


def publish_complete_aggregate(
    aggregate_df: DataFrame, folder: OutputFolder, name: str, trigger_config: Pace
) -> DataFrame:
    """Publish a small aggregate in complete mode after every batch and return the latest result."""
    publish_batches(
        aggregate_df,
        folder,
        lambda batch_df, version: version.write(name, batch_df),
        trigger_config,
        "complete",
    )
    return folder.latest().read(name, aggregate_df.schema)


def load_or_fit_model(
    folder: OutputFolder, model_class: type[Storable], fit_model: Callable[[], Storable]
) -> Storable:
    """Load the model, fitting and saving it on the first run only so restarts cannot change it."""
    model_folder = OutputFolder(folder.spark, f"{folder.path}/fitted")
    if not model_folder.has(0):
        with model_folder.new_version(0) as version:
            fit_model().save(version.path_of("model"))
    return model_class.load(model_folder.latest().path_of("model"))


def _run_query(
    writer: DataStreamWriter, folder: OutputFolder, trigger_config: Pace
) -> None:
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{folder.path}/checkpoint"
    )
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(folder.spark):
        # Each shuffle partition has its own state store, and Spark would open 200 by default.
        settings["spark.sql.shuffle.partitions"] = str(get_parallelism(folder.spark))
    with unless_set(folder.spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
