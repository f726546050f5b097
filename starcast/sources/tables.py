"""Schemas and readers for the Parquet tables of a rating site.

A data folder stores each table as ``<name>.parquet``, either a file or a folder of files. Schemas are explicit, so
opening a table does not trigger a schema inference job.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
FEED_SCHEMA = f"event_id bigint, {RATING_SCHEMA}, received_at timestamp"
LINE_SCHEMA = "line_no bigint, line string"


def location(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(location(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating log. It has no primary key; the ids are never null, but ``rating`` and ``ts`` are nullable."""
    return _read_table(spark, data_dir, "ratings", RATING_SCHEMA)


def probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout ratings used for model evaluation, which have the same schema as the rating log."""
    return _read_table(spark, data_dir, "probe_ratings", RATING_SCHEMA)


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue, one row per movie. Some rated movies may be missing from it."""
    return _read_table(spark, data_dir, "movies", MOVIE_SCHEMA)


def rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating events. Delivery is at-least-once, so rows with the same ``event_id`` are duplicates."""
    return _read_table(spark, data_dir, "rating_feed", FEED_SCHEMA)


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of an archive's ratings file, with line numbers."""
    return _read_table(spark, data_dir, "rating_lines", LINE_SCHEMA)


def movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of an archive's movies file, with line numbers."""
    return _read_table(spark, data_dir, "movie_lines", LINE_SCHEMA)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of labels or fitted parameters. Arrow makes it a local relation whose size Spark knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
