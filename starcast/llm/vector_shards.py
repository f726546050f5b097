"""Top-k vector search for a given set of queries: each shard stays in one task, and queries are streamed through it.

Shards are sized to fit comfortably in task memory, so every vector is shuffled and indexed once, regardless of the
number of queries. Shards are searched in waves: the first matches the cluster's parallelism and each later one is eight
times larger. After a wave, each search's kth best score becomes the pruning threshold for the next. A later wave
therefore returns only about 7k candidates per search, regardless of how many shards it has.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, sequence

from starcast.llm.rows import with_hash_bucket
from starcast.operators.rows import top_k
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_df

# Target vector components per shard (64 MB of doubles), unless smaller shards are needed to keep all cores busy.
COMPONENTS_PER_SHARD = 1 << 23
MIN_SHARD_ROWS = 4_096
WAVE_GROWTH_FACTOR = 8

# Indexes a shard's rows and returns a search function that maps a block of queries to result columns.
Indexer = Callable[[pa.Table], Callable[[pa.Table], Sequence[np.ndarray]]]

# Sentinel block number that sorts a shard's data rows before all query rows.
_SHARD_DATA_BLOCK = -1


def _split_by_shard_and_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        blocks = batch["block"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(shards) | np.diff(blocks)) + 1), len(batch)]
        ):
            yield (shards[start], blocks[start]), batch[start:end]


def _search_shards(
    index: Indexer, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexed_shard = search = None
    for (shard, block), keyed_batches in groupby(
        _split_by_shard_and_block(batches), itemgetter(0)
    ):
        rows = pa.Table.from_batches(map(itemgetter(1), keyed_batches))
        if block == _SHARD_DATA_BLOCK:
            indexed_shard, search = shard, index(rows)
        elif shard == indexed_shard:
            yield pa.record_batch(list(search(rows)), names)


@dataclass(frozen=True)
class Shards:
    """Materialized ``rows``, hash-partitioned into ``count`` shards."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, vectors: DataFrame, rows_per_shard: int | None = None) -> "Shards":
        """Materialize and shard a table with ``vec_id`` and ``vector``. ``rows_per_shard`` overrides the shard size."""
        materialized, (n, dim) = store_and_observe(
            vectors, ["count(*)", "coalesce(max(size(vector)), 0)"]
        )
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        required_shards = (
            n / rows_per_shard
            if rows_per_shard
            else max(n * dim / COMPONENTS_PER_SHARD, min(cores, n / MIN_SHARD_ROWS))
        )
        n_shards = max(1, math.ceil(required_shards))
        return cls(
            with_hash_bucket(materialized, "shard", n_shards, ["vec_id"]), n_shards
        )

    def _waves(self) -> Iterator[range]:
        start = 0
        end = self.rows.sparkSession.sparkContext.defaultParallelism
        while start < self.count:
            yield range(start, min(end, self.count))
            start, end = end, WAVE_GROWTH_FACTOR * end

    def best(
        self,
        k: int,
        keys: Sequence[str],
        build_queries: Callable[[DataFrame], DataFrame],
        index: Indexer,
    ) -> DataFrame:
        """Return the top ``k`` matches per search as ``keys, vec_id, score, rank``, breaking ties by smaller id.

        ``build_queries`` receives ``keys, floor_score, floor_id`` for the searches that already have k matches. It
        returns the query rows, each with a ``block`` number; a task holds one block in memory at a time. The search
        function built by ``index`` returns the integer columns ``keys, vec_id, score``.
        """
        names = [*keys, "vec_id", "score"]
        schema = ", ".join(f"{name} bigint" for name in names)
        top_matches = create_local_df(self.rows.sparkSession, [], f"{schema}, rank int")
        for wave in self._waves():
            thresholds = top_matches.filter(col("rank") == k).selectExpr(
                *keys, "score AS floor_score", "vec_id AS floor_id"
            )
            queries = build_queries(thresholds).withColumn(
                "shard", explode(sequence(lit(wave[0]), lit(wave[-1])))
            )
            shard_data = self.rows.filter(
                col("shard").between(wave[0], wave[-1])
            ).withColumn("block", lit(_SHARD_DATA_BLOCK))
            candidates = (
                shard_data.unionByName(queries, allowMissingColumns=True)
                .repartitionById(len(wave), col("shard").cast("int"))
                .sortWithinPartitions("shard", "block")
                .mapInArrow(partial(_search_shards, index, names), schema)
            )
            top_matches = materialize(
                top_k(
                    candidates.union(top_matches.drop("rank")),
                    k,
                    keys,
                    [desc("score"), "vec_id"],
                )
            )
        return top_matches
