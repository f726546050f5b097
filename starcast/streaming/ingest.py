"""Incremental ingestion of raw rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from starcast.sources.archive import clear_valid_line_text, parse_ratings
from starcast.sources.scratch import resolve_output_folder
from starcast.sources.tables import RATING_COLUMNS, RATING_SCHEMA
from starcast.streaming.readers import read_text_files
from starcast.streaming.sinks import start_append_stream

_LOADED_SCHEMA = (
    f"{RATING_SCHEMA}, file string, line string, problem string, status string"
)


def _read_by_status(spark: SparkSession, output: str, status: str) -> DataFrame:
    return (
        spark.read.schema(_LOADED_SCHEMA)
        .parquet(f"{output}/lines")
        .filter(col("status") == status)
    )


def read_loaded_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid rows that ``stream_load_ratings`` wrote to ``output``."""
    return _read_by_status(spark, output, "loaded").select(*RATING_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the invalid lines that ``stream_load_ratings`` wrote to ``output``, as ``file, line, problem``."""
    return _read_by_status(spark, output, "quarantined").select(
        "file", "line", "problem"
    )


def stream_load_ratings(
    spark: SparkSession,
    input_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each line of the text files in ``input_dir`` exactly once and return the parsed ratings.

    Valid and quarantined rows are two partitions of the same sink. Each line is therefore parsed once and both
    partitions are committed atomically, so together they always account for every ingested line.
    """
    output_dir = resolve_output_folder(spark, output, "rating-files")
    parsed_df = clear_valid_line_text(
        parse_ratings(read_text_files(spark, input_dir, files_per_batch))
    )
    lines_df = parsed_df.withColumn(
        "status", when(isnull("problem"), "loaded").otherwise("quarantined")
    )
    start_append_stream(
        lines_df,
        f"{output_dir}/lines",
        f"{output_dir}/checkpoint",
        partition_by=["status"],
    ).awaitTermination()
    return read_loaded_ratings(spark, output_dir)
