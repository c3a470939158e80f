"""Dense NumPy reference implementation used to validate the sparse, distributed clustering."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from reviewlytics.queries import terms_sql
from reviewlytics.queries.cleaning_sql import CLEANED_CTES
from tests.support import run_sql


@dataclass(frozen=True)
class DenseCorpus:
    """Term count and TF-IDF matrices computed in SQL: one row per ``seq``, one column per term."""

    seqs: list[int]
    terms: list[str]
    counts: np.ndarray
    weights: np.ndarray


@cache
def dense_corpus(folder: str, clean: str = CLEANED_CTES) -> DenseCorpus:
    """Build dense document-term matrices from the tables in ``folder``.

    ``clean`` must define a CTE of that name with ``seq`` and normalised ``review`` columns.
    """

    def fetch_rows(relation: str) -> list[tuple]:
        sql = f"WITH {clean}, {terms_sql.VECTORIZATION_CTES} SELECT * FROM {relation}"
        return run_sql(sql, folder).fetchall()

    seqs = sorted(row[0] for row in fetch_rows("documents"))
    terms = sorted(row[0] for row in fetch_rows("vocabulary"))
    seq_to_row = {seq: i for i, seq in enumerate(seqs)}
    term_to_column = {term: i for i, term in enumerate(terms)}

    def build_matrix(relation: str) -> np.ndarray:
        matrix = np.zeros((len(seqs), len(terms)))
        for seq, term, *_, value in fetch_rows(relation):
            if term in term_to_column:
                matrix[seq_to_row[seq], term_to_column[term]] = value
        return matrix

    return DenseCorpus(seqs, terms, build_matrix("counts"), build_matrix("weights"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_distances = squared_distances(points, centroids)
    return (sq_distances <= sq_distances.min(axis=1, keepdims=True) + 1e-9).argmax(
        axis=1
    )


def run_lloyd_kmeans(
    points: np.ndarray, initial_centroids: np.ndarray, limit: int = 100
):
    """Run Lloyd's algorithm and return the cluster assignments, centroids and iteration count."""
    centroids = initial_centroids.copy()
    assignments = nearest(points, initial_centroids)
    iterations = 0
    while iterations < limit:
        iterations += 1
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
        previous_assignments = assignments
        assignments = nearest(points, centroids)
        if (previous_assignments == assignments).all():
            break
    return assignments, centroids, iterations


def evaluate_clustering(points: np.ndarray, assignments) -> tuple[float, float]:
    """Return the inertia and the fraction of points assigned to their nearest centroid."""
    cluster_indices = np.unique(assignments, return_inverse=True)[1]
    centroids = np.array(
        [
            points[cluster_indices == cluster].mean(axis=0)
            for cluster in range(cluster_indices.max() + 1)
        ]
    )
    sq_distances = squared_distances(points, centroids)
    sq_errors = sq_distances[np.arange(len(points)), cluster_indices]
    return sq_errors.sum(), np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-9)


def build_topic_label(
    cluster: int, cluster_points: np.ndarray, terms: list[str]
) -> str:
    centroid = cluster_points.mean(axis=0)
    top_terms = sorted(
        (-round(centroid[i], 9), terms[i]) for i in np.flatnonzero(centroid)
    )[:10]
    return f"Topic {cluster + 1}: " + " | ".join(term for _, term in top_terms)


def clusters_of_equal_points(points: np.ndarray, assignments) -> list[set]:
    """Return the set of clusters assigned to each group of identical points."""
    clusters_by_point: dict[bytes, set] = {}
    for point, cluster in zip(points.round(9), assignments):
        clusters_by_point.setdefault(point.tobytes(), set()).add(cluster)
    return list(clusters_by_point.values())


def assert_topic_labels_match(
    points: np.ndarray, terms: list[str], assignments, labels
) -> None:
    for cluster, label in set(zip(assignments, labels)):
        assert label == build_topic_label(
            cluster, points[np.array(assignments) == cluster], terms
        )
