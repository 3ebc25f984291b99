import numpy as np
import pytest

from starkeep.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.corpus import (
    collect_sorted,
    connected_component_ids,
    make_invalid_vectors,
    make_vectors_df,
)


def make_dense_clusters() -> tuple[np.ndarray, np.ndarray]:
    """Generate random vectors, a near-threshold cluster, a tight cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 12))
    points[300:500] = points[0] + 0.3 * points[300:500]
    points[500:800] = points[1] + 0.03 * points[500:800]
    points[800:] = points[rng.integers(295, 305, size=100)]
    return points.astype("f"), rng.integers(2, size=900)


def brute_force(points: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = connected_component_ids(
        len(points), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("window", [16, 128])
def test_matches_brute_force_when_clusters_exceed_window(spark, window):
    points, labels = make_dense_clusters()
    df = make_vectors_df(spark, points.tolist(), labels.tolist())
    assert collect_sorted(near_duplicate_vectors(df, 0.93, window)) == brute_force(
        points, labels
    )


def test_few_passes_give_high_recall_without_double_counting(spark):
    points, labels = make_dense_clusters()
    df = make_vectors_df(spark, points.tolist(), labels.tolist())
    actual_counts = np.array(
        collect_sorted(near_duplicate_vectors(df, 0.93, miss=0.2))
    )[:, 1]
    expected_counts = np.array(brute_force(points, labels))[:, 1]
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() > 0.99 * expected_counts.sum()


def test_only_valid_vectors_with_same_label_and_dimension_match(spark):
    vectors = [
        [3.0, 4.0],
        [6.0, 8.0],
        [3.0, 4.0],
        [3.0, 4.0],
        [3.0, 4.0],
        [3.0, 4.0, 0.0],
    ]
    vectors += make_invalid_vectors(2) * 2
    df = make_vectors_df(spark, vectors, [1, 1, 2, None, None] + [1] * 13)
    singletons = [(n, 0, n, True) for n in range(2, len(vectors))]
    actual = collect_sorted(near_duplicate_vectors(df, 0.93))
    assert actual == [(0, 1, 0, True), (1, 1, 0, False), *singletons]


def test_cosine_threshold_is_inclusive(spark):
    df = make_vectors_df(
        spark, [[1.0, 0.0, 0.0, 0.0], [1.0] * 4, [1.0, -1.0, -1.0, -1.01]]
    )
    assert [row.n_links for row in collect_sorted(near_duplicate_vectors(df, 0.5))] == [
        1,
        1,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_vectors_df(spark, []), 0.93).collect() == []
