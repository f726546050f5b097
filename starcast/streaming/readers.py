"""Streaming file sources for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starcast.sources.archive import TEXT_SCHEMA, with_source_file
from starcast.sources.tables import FEED_SCHEMA

# A backlog is processed in micro-batches of this size, which also caps the data one hot key can send to a task.
MAX_BATCH_BYTES = 4 * 2**30


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # By default Spark ignores files a week older than the newest it has seen, but late files must still be processed.
    return spark.readStream.schema(schema).options(**rate_limit, maxFileAge="36500d")


def read_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the ``rating_feed`` table in ``data_dir`` as a stream of events."""
    # The braces turn the path into a glob, so it matches a single file as well as a directory.
    return _build_stream_reader(spark, FEED_SCHEMA, files_per_batch).parquet(
        f"{data_dir}/{{rating_feed.parquet}}"
    )


def read_text_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files arriving in ``input_dir`` as a stream with ``line`` and ``file`` columns."""
    return with_source_file(
        _build_stream_reader(spark, TEXT_SCHEMA, files_per_batch).text(input_dir)
    )
