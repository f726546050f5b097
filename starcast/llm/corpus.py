"""Readers for the Parquet tables in a corpus directory, and hash-based fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text, lang, source, n_chars``. All columns are nullable, and rows may be duplicated."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, quality, toxic``: binary (0 or 1) labels for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id, embedding, label``: one float array and its class id per row."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``conv_id, turn, role, text``: one row per turn."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``page_id, url, html``: raw crawled web pages."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
