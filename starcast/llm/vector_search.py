"""Exact top-k vector search with one KD-tree per shard.

Each task builds its shard's tree once and streams all query blocks through it. ``vector_shards`` searches the shards in
rounds and carries each query's kth best score forward, so later trees can be pruned from the root.

KD-trees prune well on vectors with low intrinsic dimensionality. On high-dimensional isotropic vectors most leaves are
scanned, and the cost approaches that of a brute-force search, as with any exact method.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.kd_tree import InnerProduct, KDTree, Metric
from starcast.llm.rows import with_hash_bucket
from starcast.llm.vector_scores import (
    NO_SCORE,
    as_matrix,
    assert_no_overflow,
    drop_incomplete_rows,
)
from starcast.llm.vector_shards import Shards
from starcast.sources.observed import store_and_observe

# A query scans its entire frontier at every step, so large shards use larger leaves instead of more leaves.
MAX_LEAVES = 256


def _build_shard_index(
    shard: pa.Table,
    k: int,
    metric: Metric,
    skip_own_id: bool,
    leaf_size: int,
    query_width: int,
) -> Callable[[pa.Table], list[np.ndarray]]:
    vectors = as_matrix(shard["vector"], query_width)
    tree = KDTree(
        shard["vec_id"].to_numpy(), vectors, max(leaf_size, len(shard) // MAX_LEAVES)
    )
    n_dims = vectors.shape[1]

    def search(block: pa.Table) -> list[np.ndarray]:
        query_ids = block["query_id"].to_numpy()
        thresholds = (
            block["floor_score"].fill_null(NO_SCORE).to_numpy(),
            block["floor_id"].fill_null(0).to_numpy(),
        )
        top_k = tree.search(
            as_matrix(block["vector"], n_dims),
            k,
            metric,
            thresholds,
            query_ids if skip_own_id else None,
        )
        hits = np.nonzero(top_k.scores != NO_SCORE)
        return [query_ids[hits[0]], top_k.ids[hits], top_k.scores[hits]]

    return search


def exact_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    metric: Metric = InnerProduct,
    skip_own_id: bool = True,
    rows_per_shard: int | None = None,
    rows_per_block: int = 8192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors, or all of them if there are fewer.

    ``vectors_df`` has columns ``vec_id, vector`` and ``queries_df`` has ``query_id, vector``. Vectors must be
    integer-valued, as produced by ``quantize``, and may be of any magnitude; an error is raised only if a returned
    score overflows 64 bits. With ``skip_own_id``, rows with the query's own id are excluded from its results.

    Ties go to the smaller id. Rows with a null id, vector or component are dropped. Shorter vectors, including empty
    ones, are zero-padded. Duplicate rows in ``vectors_df`` are separate candidates, while queries are deduplicated by
    id, keeping the lexicographically smallest vector. If either input is empty, so is the result. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shards = Shards.of(drop_incomplete_rows(vectors_df, "vec_id"), rows_per_shard)
    deduped_df = (
        drop_incomplete_rows(queries_df, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    stored_df, (n_queries, n_dims) = store_and_observe(
        deduped_df, ["count(*)", "greatest(max(size(vector)), 1)"]
    )
    blocks_df = with_hash_bucket(
        stored_df, "block", 1 + n_queries // rows_per_block, ["query_id"]
    )
    build_index = partial(
        _build_shard_index,
        k=k,
        metric=metric,
        skip_own_id=skip_own_id,
        leaf_size=leaf_size,
        query_width=n_dims,
    )
    top_k_df = shards.best(
        k,
        ["query_id"],
        lambda thresholds_df: blocks_df.join(thresholds_df, "query_id", "left"),
        build_index,
    )
    return top_k_df.select("query_id", "rank", "vec_id", assert_no_overflow("score"))
