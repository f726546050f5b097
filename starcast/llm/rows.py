"""Bounded-size bucketing and sampling helpers that do not require unique ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64

from starcast.llm.expressions import null_to_empty
from starcast.operators.joins import get_shuffle_partitions
from starcast.operators.rows import top_k
from starcast.sources.scratch import materialize

_SAMPLES_PER_STRATUM = 5
_MAX_HASH_JOIN_ITEMS_PER_TASK = 2_000_000


def hint_shuffle_hash_if_small(df: DataFrame, n_items: int) -> DataFrame:
    """Add a join strategy hint to one side of a shuffle join, given that it holds ``n_items`` of a few numbers each.

    A shuffle hash join avoids sorting the other side, but its hash table cannot spill, so large inputs use sort-merge.
    """
    fits_in_memory = n_items <= _MAX_HASH_JOIN_ITEMS_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def with_hash_bucket(
    materialized_df: DataFrame, name: str, n_buckets: int, by: Sequence[str]
) -> DataFrame:
    """Add a column ``name`` that assigns each row of a materialized DataFrame to one of ``n_buckets`` buckets.

    The bucket is a hash of the ``by`` columns and the row's index in its file, so exact duplicates are distributed
    like any other rows and the assignment is deterministic across task retries.
    """
    row_index = materialized_df.metadataColumn("_metadata")["row_index"]
    return materialized_df.withColumn(name, pmod(xxhash64(*by, row_index), n_buckets))


def materialize_and_bucket(
    df: DataFrame, name: str, bucket_size: int, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and hash it into buckets of about ``bucket_size`` rows. Return it with the bucket count."""
    materialized_df = materialize(df)
    n_buckets = max(1, -(-materialized_df.count() // bucket_size))
    return with_hash_bucket(materialized_df, name, n_buckets, by), n_buckets


def text_sample_key() -> Column:
    """Return a pseudo-random sample key (``ticket``) that depends only on the text, so duplicates share one key."""
    return xxhash64(null_to_empty("text")).alias("ticket")


def sample_per_group(
    df: DataFrame, sample_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``sample_size`` rows per group by the ``ticket`` key, which must be unique within the group.

    Each group is split into strata that each contribute their few lowest keys, so large groups are sampled in parallel.
    """
    n_strata = max(1, sample_size // _SAMPLES_PER_STRATUM)
    stratified = df.withColumn("stratum", pmod("ticket", n_strata))
    return top_k(
        stratified, sample_size // n_strata, [*by, "stratum"], ["ticket"]
    ).select(df.columns)


def with_sampled_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto each row from ``sample_per_group``. The sample size bounds the size of the broadcast."""
    texts = docs.select(text_sample_key(), null_to_empty("text").alias("text"))
    return texts.join(broadcast(sample_df), "ticket").distinct()
