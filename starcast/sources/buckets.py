"""Parquet folders that are hash-bucketed by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. Each folder is therefore registered as a temporary, uniquely
named external table, which is dropped as soon as it has been written or resolved. Dropping it leaves the data files
intact and nothing behind in a shared metastore, and any later session can read the folder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.sources import files


class BucketSpec(NamedTuple):
    """Bucketing into ``n`` buckets by ``key``, with each file sorted by the key."""

    key: str
    n: int


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.starcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed_table(
    table: DataFrame, path: str, bucket_spec: BucketSpec, shuffle: bool = True
) -> None:
    """Write a table to a new folder with one file per bucket. The bucket key must not be skewed.

    With ``shuffle=False``, each task writes one file per bucket it has rows for, which suits few keys per task.
    """
    (key, n_buckets), location = bucket_spec, files.qualify_path(
        table.sparkSession, path
    )
    with _temp_table_name(table.sparkSession) as table_name:
        writer = (table.repartition(n_buckets, key) if shuffle else table).write
        writer.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=location
        )


def read_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    """Read a table written by ``write_bucketed_table``. Filters on the key prune the scan to one bucket per value."""
    key, n_buckets = bucket_spec
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_clause = (
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)
