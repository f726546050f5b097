"""Tests that hard negative mining with shared candidate lists matches brute force and stops early when bounds allow."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starcast.llm import jobs
from starcast.llm.hard_negatives import mine_hard_negatives
from starcast.llm.jobs_sql import HARD_NEGATIVES
from starcast.llm.shared_lists import CandidateIndex, LabelledVectors, spherical_k_means
from starcast.llm.vector_scores import SCORE_LIMIT, TopKAccumulator
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.made_up import with_conflicting_columns


def tables(spark, rows, anchors):
    common_schema = "label int, vector array<bigint>"
    vectors_df = create_local_df(spark, rows, f"vec_id bigint, {common_schema}")
    return vectors_df, create_local_df(
        spark, anchors, f"anchor_id bigint, {common_schema}"
    )


def brute_force_negatives(rows, anchors):
    results = []
    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_rank, (positive_score, positive_id, _) in enumerate(
            [row for row in ranked if row[2] == anchor_label][:5], start=1
        ):
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            results += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    row[1],
                    positive_score,
                    row[0],
                    positive_rank,
                )
                for rank, row in enumerate(negatives[:10], 1)
            ]
    return results


@settings(deadline=None, max_examples=60, database=None)
@given(st.integers(0, 999), st.integers(1, 6), st.integers(1, 5))
def test_scores_never_exceed_upper_bounds(seed, n_dims, n_anchors):
    vectors = np.random.default_rng(seed).integers(-3, 4, (80, n_dims)).astype(float)
    order, bounds = CandidateIndex(LabelledVectors(None, None, vectors)).shared_list(
        vectors[:n_anchors]
    )
    assert np.all(np.diff(bounds) <= 0)
    norms = np.linalg.norm(vectors[:n_anchors], axis=1)
    assert np.all(vectors[:n_anchors] @ vectors[order].T <= np.outer(norms, bounds))


def test_clustered_anchors_stop_early_with_exact_top_k():
    rng = np.random.default_rng(0)
    ids = np.arange(20_000)
    vectors = np.floor(
        100 * rng.normal(size=(20, 32))[ids % 20] + 10 * rng.normal(size=(20_000, 32))
    )
    candidates = CandidateIndex(LabelledVectors(ids, ids % 3, vectors))
    clusters = spherical_k_means(vectors[:400], 60)
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        top_k = TopKAccumulator(len(members), 5)
        max_scores = np.full((len(members), 1), SCORE_LIMIT)
        candidates.walk(
            LabelledVectors(members, members % 3, vectors[members]),
            False,
            max_scores,
            top_k,
        )
        scores = np.where(
            members[:, None] % 3 != ids % 3, vectors[members] @ vectors.T, -np.inf
        )
        assert np.array_equal(top_k.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert candidates.n_scored < 400 * 20_000 / 5


def test_mining_across_clusters_and_shards_matches_brute_force(shuffling_spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (900, 5))
    vectors[::3], vectors[10] = vectors[0], 0
    rows = list(
        zip(
            range(900),
            rng.choice(4, 900, p=[0.6, 0.3, 0.095, 0.005]).tolist(),
            vectors.tolist(),
        )
    )
    anchors = rows[:300]
    negatives_df = mine_hard_negatives(
        *tables(shuffling_spark, rows, anchors), cluster_rows=2, shard_rows=30
    )
    assert_same_rows(negatives_df, brute_force_negatives(rows, anchors))


def test_score_range_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    rows = [
        (1, 0, [10]),
        (2, 0, [0]),
        (3, 0, [-10]),
        *((10 + score, 1, [score]) for score in (-5, 0, 2, 3, 9, 10)),
    ]
    negatives_df = mine_hard_negatives(*tables(spark, rows, [(0, 0, [1])]))
    assert_same_rows(
        negatives_df,
        [(0, 1, 1, 19, 10, 9, 1), (0, 1, 2, 13, 10, 3, 1), (0, 2, 1, 10, 0, 0, 2)],
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, 0, [2, 1]),
        *[(2, 0, [5])] * 2,
        *[(3, 1, [2, 1, 7])] * 2,
        (4, 1, []),
        (5, 0, []),
        (1, 1, [3, 0]),
    ]
    invalid_rows = [
        (6, None, [3, 1]),
        (7, 1, None),
        (8, 1, [3, None]),
        (None, 1, [3, 1]),
    ]
    vectors_df, anchors_df = tables(
        spark,
        valid_rows + invalid_rows,
        [(1, 0, [2, 1, 0, 9]), (1, 1, [1]), *invalid_rows],
    )
    negatives_df = mine_hard_negatives(
        with_conflicting_columns(vectors_df), with_conflicting_columns(anchors_df)
    )
    assert_same_rows(
        negatives_df, brute_force_negatives(valid_rows, [(1, 0, [2, 1, 0, 9])])
    )


def test_large_values_score_exactly_and_positive_score_overflow_raises(spark):
    rows = [
        (1, 0, [2**31 + 1, 0]),
        (2, 1, [2**30 + 1, 0]),
        (3, 1, [2**52, 2**30 - 2**52]),
        (4, 1, [2**60, 0]),
    ]
    rows = [*rows, (5, 0, [-(2**60), 0])]
    anchors = [(0, 0, [2**31 + 1, 2**31 + 1])]
    assert len(brute_force_negatives(rows, anchors)) == 2
    assert_same_rows(
        mine_hard_negatives(*tables(spark, rows, anchors)),
        brute_force_negatives(rows, anchors),
    )
    with pytest.raises(PySparkException, match="64 bits"):
        mine_hard_negatives(*tables(spark, [(1, 0, [2**60])], anchors)).collect()


@pytest.mark.parametrize("rows, anchors", [([], [(1, 0, [1])]), ([(1, 0, [1])], [])])
def test_returns_no_rows_when_either_input_is_empty(spark, rows, anchors):
    assert mine_hard_negatives(*tables(spark, rows, anchors)).isEmpty()


def test_ignores_non_finite_embeddings(spark):
    rows = [
        (0, 0, [1.0]),
        (1, 0, [1.0]),
        (2, 1, [0.5]),
        (3, 1, [0.5, math.nan]),
        (4, 0, [math.inf]),
        (100, 1, [None]),
    ]
    negatives_df = jobs.find_hard_negatives(
        create_local_df(spark, rows, "vec_id bigint, label int, embedding array<float>")
    )
    assert_same_rows(negatives_df, [(0, 1, 1, 2, 65_536, 32_768, 1)])


def test_job_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(HARD_NEGATIVES).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(jobs.hard_negatives(spark, medium_data), expected)
