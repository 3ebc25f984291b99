import numpy as np
import pytest

from starkeep.llm import neighbours
from starkeep.llm.centroids import CentroidGraph, balanced_centroids
from starkeep.llm.neighbours import nearest_neighbours, tune_probing
from starkeep.llm.posting_lists import IndexConfig, build_index, filter_valid_vectors
from tests.llm.corpus import make_invalid_vectors, make_vectors_df

SMALL_LAYOUT = IndexConfig(list_size=40, shard_size=500)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    points = centres[rng.integers(30, size=count)] + 0.3 * rng.normal(size=(count, 16))
    return points.astype("f")


def brute_force(points: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (points.astype(float) * points[query_id]).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id][:k]


def run_search(spark, vectors: list, k: int, every: int) -> dict[int, list]:
    vectors_df = make_vectors_df(spark, vectors)
    rows_by_query = {}
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where(f"vec_id % {every} = 0"), k, layout=SMALL_LAYOUT
    )
    for row in sorted(result_df.collect()):
        rows_by_query.setdefault(row.query_id, []).append(row)
    return rows_by_query


def test_centroids_partition_points_evenly():
    points = np.arange(12.0)[:, None] ** 2
    centroids = np.sort(balanced_centroids(points, 4), axis=None)
    assert centroids == pytest.approx(points.reshape(4, 3).mean(axis=1))


def test_graph_search_finds_nearest_centroids():
    centroids, points = np.split(make_clustered_vectors(1200), [1000])
    expected = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    centroid_ids, distances = CentroidGraph.of(centroids).search(points, 16)
    assert (centroid_ids[:, 0] == expected).mean() > 0.97
    assert (np.diff(distances) >= 0).all() and all(
        len(set(row)) == 16 for row in centroid_ids.tolist()
    )


@pytest.mark.parametrize("shape", ["clustered", "spread", "of all lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    points = (
        make_clustered_vectors(3000)
        if shape == "clustered"
        else rng.normal(size=(3000, 16)).astype("f")
    )
    if shape == "of all lengths":
        points *= rng.lognormal(size=(3000, 1))
    results = run_search(spark, points.tolist(), k=10, every=5)
    assert list(results) == list(range(0, 3000, 5))
    hits = 0
    for query_id, rows in results.items():
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11)) and query_id not in ids
        exact_scores = points[ids].astype(float) @ points[query_id]
        assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
        hits += len(set(ids) & set(brute_force(points, query_id, 10)))
    assert hits / (10 * len(results)) >= 0.93


def test_indexes_every_vector_and_prunes_clusters(spark):
    vectors_df = make_vectors_df(spark, make_clustered_vectors(3000).tolist())
    index = build_index(vectors_df, SMALL_LAYOUT)
    replica_counts = dict(index.postings.groupBy("replica").count().collect())
    assert replica_counts[0] == 3000 and 0 < replica_counts[1] < 3000
    assert (
        max(row["count"] for row in index.postings.groupBy("shard").count().collect())
        < 600
    )
    queries = (
        filter_valid_vectors(vectors_df)
        .where("vec_id < 100")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    probing = tune_probing(index, queries, k=10, recall=0.95)
    assert probing.recall >= 0.95 and probing.width <= 16 < len(index.sizes)


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 10)
    points = make_clustered_vectors(1800)
    points[::3] = 3 * points[0]
    for query_id, rows in run_search(spark, points.tolist(), k=5, every=30).items():
        assert [row.vec_id for row in rows] == brute_force(points, query_id, 5)


def test_index_deduplicates_postings_and_tracks_all_copies(spark):
    points = make_clustered_vectors(900)
    points[::3] = points[0]
    index = build_index(make_vectors_df(spark, points.tolist()), SMALL_LAYOUT)
    posting_ids = sorted(
        row.vec_id for row in index.postings.where("replica = 0").collect()
    )
    assert posting_ids == [i for i in range(900) if i % 3 or i == 0]
    assert sorted(index.copies.collect()) == [(0, i) for i in range(0, 900, 3)]


def test_ties_across_duplicate_groups_are_ordered_by_id(spark):
    points = np.array([[1.0, 1.0], *[[2.0, 0.0], [0.0, 2.0]] * 6])
    results = run_search(spark, points.tolist(), k=3, every=1)
    assert [[row.vec_id for row in results[i]] for i in range(13)] == [
        brute_force(points, i, 3) for i in range(13)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        [1.0, 0.0],
        [-2.0, 1.0],
        [1.0, 0.0],
        [1.0, 1.0, 1.0],
        *make_invalid_vectors(2),
    ]
    results = run_search(spark, vectors, k=20, every=1)
    assert {
        query_id: [row[2:] for row in rows] for query_id, rows in results.items()
    } == {
        0: [(2, 1.0), (1, -2.0)],
        1: [(0, -2.0), (2, -2.0)],
        2: [(0, 1.0), (1, -2.0)],
    }


@pytest.mark.parametrize("vectors", [[], [[1.0]], [None, [1.0]]])
def test_returns_no_results_without_queries_or_candidates(spark, vectors):
    assert run_search(spark, vectors, k=3, every=20) == {}
