"""Exactly-once append and upsert sinks for streams.

Without an ``interval``, a stream stops after processing all available data. With one, such as ``"1 minute"``, it
keeps running on a processing-time trigger.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.sources.keyed_table import KeyedTable

# Events can be redelivered or arrive years late, so state is never evicted. It must therefore be stored on disk
# rather than on the heap, and each batch should checkpoint only its changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_conf_lock = threading.Lock()


def _get_stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state store settings, plus a shuffle partition count capped at the cores in local mode.

    Spark never coalesces small state partitions, and each one is a separate store that every batch has to commit.
    """
    stream_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if spark.sparkContext.master.startswith("local"):
        stream_conf[_SHUFFLE_PARTITIONS_KEY] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                spark.sparkContext.defaultParallelism,
            )
        )
    return stream_conf


@contextmanager
def _apply_stream_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``_get_stream_conf`` settings, just long enough for a starting query to copy them."""
    with _conf_lock:
        stream_conf = _get_stream_conf(spark)
        previous_conf = {key: spark.conf.get(key, None) for key in stream_conf}
        try:
            for key, value in stream_conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_stream_conf(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append to a Parquet directory. Spark's file sink logs each committed batch, and readers see only those."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start(stream_df.sparkSession, writer, checkpoint_dir, interval)


def start_upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``transform_batch`` to each batch's updated rows and upsert them. Replaying a batch is idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(transform_batch(batch_df))
    )
    return _start(stream_df.sparkSession, writer, checkpoint_dir, interval)
