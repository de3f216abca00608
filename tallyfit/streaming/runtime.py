"""Shared streaming utilities: the file source, folder layout, and exactly-once publishing.

Each job's folder contains Spark's ``checkpoint`` directory and the job's ``output`` directory.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyfit.operators.arrow_tasks import map_batches
from tallyfit.session import session_options, get_task_slots
from tallyfit.sources.versions import SummaryTable, VersionedFolder

# Input bytes per task slot in each micro-batch. Limits the batch size when processing a backlog.
BATCH_BYTES_PER_SLOT = 128 << 20

# Duplicates can arrive arbitrarily late, so no watermark evicts the deduplication state. RocksDB
# keeps that state off-heap, and changelog checkpointing uploads only each batch's changes. Row count
# tracking is disabled because it costs an extra lookup per ID.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", get_task_slots(spark) * BATCH_BYTES_PER_SLOT)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null ``key``, regardless of how late or how often duplicates arrive.

    Spark's streaming deduplication has no map-side step, so a heavily redelivered row would skew
    the shuffle and overload one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first_indices = np.unique(
            batch[key].dictionary_encode().indices, return_index=True
        )
        return batch.take(first_indices)

    return map_batches(stream_df, deduplicate_batch, stream_df.schema).dropDuplicates(
        [key]
    )


def get_output_path(folder: str) -> str:
    """Return the output path of the job in ``folder``."""
    return f"{folder}/output"


def create_checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint in ``folder``."""
    return stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, applying ``STATE_DEFAULTS`` for options unset in the session."""
    default_options = {
        key: value
        for key, value in STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with session_options(spark, default_options):
        return writer.start()


def consume_batch(batch_df: DataFrame) -> None:
    """Fully evaluate a micro-batch. Spark commits upstream state only when the batch is read."""
    batch_df.write.format("noop").mode("overwrite").save()


def publish_each_batch(
    stream_df: DataFrame,
    folder: str,
    versioned_folder: VersionedFolder,
    publish: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``publish(batch_df, batch_id)`` once per micro-batch. It must record the ``batch_id``.

    Spark replays the last batch after a restart. If it was already published, it is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_published_id = versioned_folder.note("batch_id", -1)
        if batch_id > last_published_id:
            publish(batch_df, batch_id)
        elif batch_id == last_published_id:
            consume_batch(batch_df)
        else:
            raise RuntimeError(
                f"the checkpoint in {folder} is older than the output beside it"
            )

    return create_checkpointed_writer(stream_df, folder).foreachBatch(process_batch)


def upsert_aggregates(
    stream_df: DataFrame,
    folder: str,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    partition_col: Column | None = None,
) -> DataStreamWriter:
    """Upsert ``aggregate(batch_df)`` into the job's table with ``merge(stored_df, updates_df)``.

    Aggregates are stored in the table instead of Spark's state store, so arbitrarily late rows
    update their group without reprocessing earlier input. Each batch rewrites only the affected
    ``partition_col`` partitions.
    """
    table = SummaryTable(stream_df.sparkSession, get_output_path(folder))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate(batch_df), merge, partition_col, batch_id=batch_id)

    return publish_each_batch(stream_df, folder, table, upsert_batch)


def read_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of an :func:`upsert_aggregates` job as of its last completed batch."""
    return SummaryTable(spark, get_output_path(folder)).read()
