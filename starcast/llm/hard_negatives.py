"""Hard negative mining for contrastive training: find rows with another label that score nearly as high as a positive.

Anchors are clustered once with spherical k-means. The clusters are then searched against the vector shards twice, first
for positives and then for negatives. Within a shard, a cluster's anchors scan one shared candidate list (see
``shared_lists``). Both searches are exact. They terminate early when anchors cluster well or vector norms vary; on
isotropic vectors of equal norm they scan most of each list, the unavoidable cost of any exact search.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct

from starcast.functions.columns import floor_divide
from starcast.llm.rows import materialize_and_bucket
from starcast.llm.shared_lists import CandidateIndex, LabelledVectors, spherical_k_means
from starcast.llm.vector_scores import (
    NO_SCORE,
    SCORE_LIMIT,
    TopKAccumulator,
    as_matrix,
    assert_no_overflow,
    drop_incomplete_rows,
)
from starcast.llm.vector_shards import Shards
from starcast.sources.scratch import materialize

CLUSTERS_PER_POOL = 128

# Split clusters larger than this multiple of the target size, such as clusters of duplicates.
_MAX_CLUSTER_SIZE_FACTOR = 4
_MIN_ID = -(2**63)


def _cluster_pool(pool: pa.Table, cluster_rows: int) -> pa.Table:
    cluster_ids = spherical_k_means(
        as_matrix(pool["vector"]), math.ceil(len(pool) / cluster_rows)
    )
    order = np.argsort(cluster_ids)
    index_in_cluster = np.arange(len(pool)) - np.searchsorted(
        cluster_ids[order], cluster_ids[order]
    )
    block_ids = (pool["pool"][0].as_py() << 32) + np.cumsum(
        index_in_cluster % (_MAX_CLUSTER_SIZE_FACTOR * cluster_rows) == 0
    )
    return (
        pool.take(order)
        .drop_columns("pool")
        .append_column("block", pa.array(block_ids))
    )


def _cluster_anchors(anchors: DataFrame, cluster_rows: int) -> DataFrame:
    """Add each anchor's cluster id as ``block``. Anchors are bucketed into random pools, each clustered by one task."""
    pools, _ = materialize_and_bucket(
        anchors, "pool", CLUSTERS_PER_POOL * cluster_rows, ["anchor_id"]
    )
    schema = f"{anchors.schema.toDDL()}, block bigint"
    return materialize(
        pools.groupBy("pool").applyInArrow(
            lambda pool: _cluster_pool(pool, cluster_rows), schema
        )
    )


def _build_shard_index(
    shard: pa.Table, k: int, same_label: bool
) -> Callable[[pa.Table], list[np.ndarray]]:
    candidates = CandidateIndex(
        LabelledVectors(
            shard["vec_id"].to_numpy(),
            shard["label"].to_numpy(),
            as_matrix(shard["vector"]),
        )
    )
    dim = candidates.rows.vectors.shape[1]

    def search(cluster: pa.Table) -> list[np.ndarray]:
        vectors = as_matrix(cluster["vector"], dim)[:, :dim]
        anchors = LabelledVectors(
            cluster["anchor_id"].to_numpy(), cluster["label"].to_numpy(), vectors
        )
        slots, *bounds = (
            field.to_numpy() for field in pc.list_flatten(cluster["bands"]).flatten()
        )
        # Pad each anchor's unused slots with a lower bound that no score can exceed.
        padded_bounds = np.full(
            (len(bounds), len(cluster), slots.max() + 1), SCORE_LIMIT + 1
        )
        padded_bounds[:, pc.list_parent_indices(cluster["bands"]).to_numpy(), slots] = (
            bounds
        )
        floor_scores, floor_ids, max_scores = padded_bounds
        top_k = TopKAccumulator(
            max_scores.size, k, (floor_scores.ravel(), floor_ids.ravel())
        )
        candidates.walk(anchors, same_label, max_scores, top_k)
        hits = np.nonzero(top_k.scores != NO_SCORE)
        anchor_indices, slot_indices = np.divmod(hits[0], max_scores.shape[1])
        return [
            anchors.ids[anchor_indices],
            slot_indices,
            top_k.ids[hits],
            top_k.scores[hits],
        ]

    return search


def _top_k_in_score_bands(
    shards: Shards, anchors: DataFrame, bands: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """For each band (``anchor_id, slot, low, high``), return the top ``k`` rows scoring from ``low`` to ``high``."""
    keys = ["anchor_id", "slot"]

    def build_queries(lower_bounds: DataFrame) -> DataFrame:
        lower_bound_cols = coalesce("floor_score", col("low") - 1), coalesce(
            "floor_id", lit(_MIN_ID)
        )
        band_list = collect_list(struct("slot", *lower_bound_cols, "high")).alias(
            "bands"
        )
        return anchors.join(
            bands.join(lower_bounds, keys, "left").groupBy("anchor_id").agg(band_list),
            "anchor_id",
        )

    return shards.best(
        k, keys, build_queries, partial(_build_shard_index, k=k, same_label=same_label)
    )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    cluster_rows: int = 128,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score, positive_rank``.

    ``vectors`` has ``vec_id, label, vector`` and ``anchors`` has ``anchor_id, label, vector``, with integer labels and
    vectors produced by ``quantize``. A row's score is its inner product with the anchor. The positives are the top
    ``n_positives`` rows with the anchor's label. Each is paired with the top ``n_negatives`` rows with other labels
    whose score, as a percentage of the positive's, is within ``percent_range`` (inclusive). Lower-scoring rows give
    little training signal, and higher-scoring ones may be false negatives. A positive with no negatives, such as one
    with a score below zero, produces no rows.

    Ties are broken by the smaller id, and an anchor never matches its own id. Rows with a null id, label, vector or
    vector element are dropped. Shorter vectors, including empty ones, are zero-padded. Duplicate rows in ``vectors``
    are separate candidates, while anchors are deduplicated by id, keeping the smallest label and vector. If either
    input is empty, the result is empty. Extra columns are ignored. A positive score that overflows 64 bits is an error.
    """
    if (
        min(n_positives, n_negatives, cluster_rows) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "the counts must be positive, and the percents must rise from 0 to at most 100"
        )
    shards = Shards.of(drop_incomplete_rows(vectors, "vec_id", "label"), shard_rows)
    min_label_vector = F.min(struct("label", "vector")).alias("least")
    deduplicated = (
        drop_incomplete_rows(anchors, "anchor_id", "label")
        .groupBy("anchor_id")
        .agg(min_label_vector)
    )
    clustered = _cluster_anchors(
        deduplicated.select("anchor_id", "least.*"), cluster_rows
    )

    unbounded_bands = clustered.selectExpr(
        "anchor_id", "0L AS slot", f"{-SCORE_LIMIT} AS low", f"{SCORE_LIMIT} AS high"
    )
    top_positives = _top_k_in_score_bands(
        shards, clustered, unbounded_bands, n_positives, same_label=True
    )
    score = col("score").cast("decimal(19)")
    bounds = {
        "low": -floor_divide(-score * percent_range[0], 100),
        "high": floor_divide(score * percent_range[1], 100),
    }
    bands = top_positives.withColumns(
        {"slot": col("rank") - lit(1).cast("bigint"), **bounds}
    ).filter("low <= high")

    renames = {
        "vec_id": "positive_id",
        "score": "positive_score",
        "rank": "positive_rank",
    }
    positives = materialize(
        bands.withColumn("score", assert_no_overflow("score")).withColumnsRenamed(
            renames
        )
    )
    negatives = _top_k_in_score_bands(
        shards, clustered, positives, n_negatives, same_label=False
    )
    pairs = positives.join(negatives, ["anchor_id", "slot"])
    id_cols = "anchor_id", "positive_id", "rank", "vec_id AS negative_id"
    return pairs.selectExpr(
        *id_cols, "positive_score", "score AS negative_score", "positive_rank"
    )
