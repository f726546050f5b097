"""Export result tables to fixed paths for downstream tools."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.sources import files
from starcast.sources.csv import read_csv, write_csv
from starcast.sources.scratch import run_concurrently

FORMATS = ("parquet", "csv")
SUPERSEDED_FOLDER = "_superseded"


@contextmanager
def export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder whose subfolders replace those of the same name in ``folder`` if the block succeeds.

    Each subfolder is swapped in by renaming, so it never contains a mix of two runs. Replaced subfolders are kept
    under ``_superseded``, which Spark and Hadoop readers skip.
    """
    staging = files.OwnedFolder(spark, folder, "_draft")
    try:
        yield staging.path
        existing_names = files.list_names(spark, folder)
        backup_path = f"{folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}"
        for name in files.list_names(spark, staging.path):
            if name in existing_names:
                files.move(spark, f"{folder}/{name}", f"{backup_path}/{name}")
            files.move(spark, f"{staging.path}/{name}", f"{folder}/{name}")
    finally:
        staging.remove()


def write_results(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write each table to a subfolder of the same name using ``export``, and read the tables back."""
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}")
    spark = next(iter(tables.values())).sparkSession
    write = (
        write_csv
        if file_format == "csv"
        else lambda table, path: table.write.parquet(path)
    )
    with export(spark, folder) as staging_path:
        run_concurrently(
            spark,
            [
                partial(write, table, f"{staging_path}/{name}")
                for name, table in tables.items()
            ],
        )
    if file_format == "csv":
        return {
            name: read_csv(spark, f"{folder}/{name}", table.schema, True)
            for name, table in tables.items()
        }
    return {
        name: spark.read.schema(table.schema).parquet(f"{folder}/{name}")
        for name, table in tables.items()
    }
