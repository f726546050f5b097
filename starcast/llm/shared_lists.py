"""Exact maximum inner product search for a cluster of anchors, using one shared candidate list.

Suppose every anchor in a cluster is within angle r of the centroid, and a candidate c is at angle t from it. By the
triangle inequality for angles, the score of any anchor a with c is at most ``|a| |c| cos(max(t - r, 0))``. Candidates
are sorted once by this upper bound. Each anchor scans the list and stops early once the next bound falls below its
score threshold (Abuzaid et al., "To Index or Not to Index", ICDE 2019).
"""

from typing import NamedTuple

import numpy as np

from starcast.llm.vector_scores import NO_SCORE, TopKAccumulator, exactly

K_MEANS_PASSES = 6

# Anchors scan the list together, so each batch of candidates is one matrix product. Batch sizes double up to the max.
FIRST_STRETCH, LONGEST_STRETCH = 64, 2_048

# Added to every cosine to allow for rounding error in the angles.
_BOUND_TOLERANCE = 1e-6


class LabelledVectors(NamedTuple):
    """A matrix of row vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = _l2_norms(vectors)[..., None]
    return np.divide(vectors, norms, out=np.zeros(vectors.shape), where=norms > 0)


def spherical_k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return each vector's cluster under spherical k-means, with centroids initialised from evenly spaced rows."""
    unit_vectors = _l2_normalize(vectors)
    centroids = unit_vectors[np.linspace(0, len(vectors) - 1, n_clusters).astype(int)]
    for _ in range(K_MEANS_PASSES):
        assignments = (unit_vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = _l2_normalize(sums)
    return assignments


class CandidateIndex:
    """One shard's candidates, searchable by any anchor cluster. ``n_scored`` counts the inner products computed."""

    def __init__(self, rows: LabelledVectors):
        self.rows = rows
        self.lengths = _l2_norms(rows.vectors)
        self.n_scored = 0

    def shared_list(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their score upper bounds for the L2-normalised anchors, highest bound first."""
        unit_vectors = _l2_normalize(anchors)
        centroid = _l2_normalize(unit_vectors.sum(axis=0))
        radius = np.arccos(np.clip(unit_vectors @ centroid, -1, 1)).max()
        angles = np.arccos(
            np.clip(self.rows.vectors @ centroid / np.maximum(self.lengths, 1), -1, 1)
        )
        bounds = self.lengths * (
            np.cos(np.maximum(angles - radius, 0)) + _BOUND_TOLERANCE
        )
        order = np.argsort(-bounds)
        return order, bounds[order]

    def walk(
        self,
        anchors: LabelledVectors,
        same_label: bool,
        max_scores: np.ndarray,
        top_k: TopKAccumulator,
    ) -> None:
        """Scan the candidates and add each anchor's best matches to ``top_k``, excluding the anchor's own id.

        Matches must share the anchor's label if ``same_label`` is true, and must have a different label otherwise.
        Each anchor has one ranking per column of ``max_scores``, which excludes scores above that maximum.
        """
        order, bounds = self.shared_list(anchors.vectors)
        norms, (n_anchors, n_slots) = _l2_norms(anchors.vectors), max_scores.shape
        start, batch_size = 0, FIRST_STRETCH
        while start < len(order):
            thresholds = top_k.floor_scores.reshape(n_anchors, n_slots).min(axis=1)
            active = np.flatnonzero(
                np.maximum(norms * bounds[start], NO_SCORE) >= thresholds
            )
            if not len(active):
                break
            ids, labels, vectors = (
                column[order[start : start + batch_size]] for column in self.rows
            )
            scores = exactly(
                lambda rows, queries: queries @ rows.T, anchors.vectors[active], vectors
            )
            eligible = (scores >= thresholds[active, None]) & (
                (anchors.labels[active, None] == labels) == same_label
            )
            row, column = np.divmod(np.flatnonzero(eligible), len(ids))
            anchor = active[row]
            score = scores[row, column]
            vec_id = ids[column]
            hit, slot = np.nonzero(
                (score[:, None] <= max_scores[anchor])
                & (vec_id != anchors.ids[anchor])[:, None]
            )
            matches = np.array([anchor[hit] * n_slots + slot, score[hit], vec_id[hit]])
            top_k.add(*matches[:, top_k.admits(*matches)])
            self.n_scored += scores.size
            start, batch_size = start + batch_size, min(2 * batch_size, LONGEST_STRETCH)
