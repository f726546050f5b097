"""Join a fact table to a lookup table on one key and repartition it by another, without a row-level shuffle.

A rating takes two to three times as much space in a shuffle as in a file. This module instead shuffles the
compressed chunks from ``stripes``, first bucketed by the join key and then by the grouping key. Nothing is
broadcast, so the cost per row is roughly independent of the lookup table's size.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.operators.joins import BucketPartitioner
from starcast.operators.stripes import (
    effective_parallelism,
    decode,
    pack_batches,
    pack_rows,
)

# Pickle the per-bucket functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds one decoded bucket in memory, at eight bytes per value.
ROWS_PER_BUCKET = 2_000_000


def get_bucket_count(df: DataFrame, n_rows: int) -> int:
    """Return the number of buckets to use for ``n_rows`` rows."""
    return math.ceil(max(n_rows / ROWS_PER_BUCKET, effective_parallelism(df, n_rows)))


def _decode_chunks(chunks: pa.Table) -> pa.Table:
    return pa.concat_tables(decode(chunks, chunks["key"][0].as_py()))


@dataclass(frozen=True)
class Lots:
    """Rows packed into compressed ``chunks``, with one partition per bucket of the ``dealing`` partitioner."""

    chunks: DataFrame
    dealing: BucketPartitioner

    @classmethod
    def _of_chunks(cls, chunks: DataFrame, partitioner: BucketPartitioner) -> "Lots":
        return cls(chunks.repartitionById(partitioner.n_lots, "stripe"), partitioner)

    @classmethod
    def of_join(
        cls,
        df: DataFrame,
        table: DataFrame,
        on: BucketPartitioner,
        by: BucketPartitioner,
        sort_column: str,
    ) -> "Lots":
        """Left-join ``df`` to ``table`` on the keys of ``on``, drop those keys, and rebucket the result with ``by``.

        Chunks are sorted by ``sort_column``. A column that uniquely identifies the table's rows compresses best.
        """
        keys = list(on.keys)

        def repack(joined: pa.Table) -> pa.Table:
            batches = joined.drop_columns(keys).combine_chunks().to_batches()
            return pa.Table.from_batches(
                pack_batches(iter(batches), {sort_column: "_next"})
            )

        routed = df.withColumns({"_lot": on.lot(df), "_next": by.lot(df)})
        join_buckets = cls._of_chunks(pack_rows(routed, {keys[0]: "_lot"}), on)
        return cls._of_chunks(
            join_buckets.apply_joined(
                table, repack, join_buckets.chunks.schema.toDDL()
            ),
            by,
        )

    @contextmanager
    def cached(self) -> Iterator["Lots"]:
        """Cache the buckets until the context exits. Those lost with an executor are recomputed from the source."""
        chunks = self.chunks.sortWithinPartitions("stripe").persist()
        try:
            # Spark uses a cached DataFrame's partitioning only after the cache is populated.
            chunks.count()
            yield replace(self, chunks=chunks)
        finally:
            chunks.unpersist()

    def apply(
        self, func: Callable[[pa.Table], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket's decoded rows and return the resulting batches as a DataFrame."""

        def process_bucket(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from func(_decode_chunks(pa.Table.from_batches(chunks)))

        return self.chunks.groupBy("stripe").applyInArrow(process_bucket, schema)

    def apply_joined(
        self, table: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Left-join each bucket to ``table`` and apply ``func`` to the result. Key types must match on both sides."""
        keys = list(self.dealing.keys)
        table_buckets = self._of_chunks(
            pack_rows(table.withColumn("_lot", self.dealing.lots()), {keys[0]: "_lot"}),
            self.dealing,
        )
        table_schema = to_arrow_schema(table.schema)
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_bucket(chunks: pa.Table, table_chunks: pa.Table) -> pa.Table:
            if not len(chunks):
                return output_schema.empty_table()
            lookup_table = (
                _decode_chunks(table_chunks)
                if len(table_chunks)
                else table_schema.empty_table()
            )
            return func(
                _decode_chunks(chunks).join(
                    lookup_table, keys, join_type="left outer", use_threads=False
                )
            )

        return (
            self.chunks.groupBy("stripe")
            .cogroup(table_buckets.chunks.groupBy("stripe"))
            .applyInArrow(process_bucket, schema)
        )
