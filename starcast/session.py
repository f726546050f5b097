"""SparkSession factory with defaults tuned for ratings data."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A rating takes about four bytes in Parquet, so even a file of a few megabytes is worth splitting into partitions.
    "spark.sql.files.openCostInBytes": "256k",
    # Splitting a dataset writes two or three output partitions at once; concurrent writers avoid sorting by split.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A study generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide aggregations slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No UDF batch should take ten minutes, so treat a Python worker idle that long as hung: kill it and retry the task.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "600",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs return the same results in any other session, regardless of its time zone."""
    builder = SparkSession.builder.appName("starcast").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
