"""Lossless CSV reading and writing.

By default, Spark trims whitespace, escapes with backslashes and reads empty strings back as null. This dialect
follows RFC 4180 instead: quotes are doubled, an unquoted empty field is null and ``""`` is the empty string.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header."""
    table.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False
) -> DataFrame:
    """Read the output of ``write_csv``. ``multiline`` allows line breaks in values but makes files unsplittable."""
    # An unquoted empty field is always null. A null marker that matches no value stops "" from being read as null too.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, nullValue=null_sentinel, multiLine=multiline)
        .csv(path)
    )
