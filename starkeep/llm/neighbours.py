"""Approximate nearest neighbour search by inner product over balanced posting lists.

Each query finds its nearest centroids in the graph and probes the lists within a given ratio of the
nearest one's distance. The ratio is tuned against brute-force results for a sample of queries.
Queries are then routed to the shards of their lists, in blocks of bounded size. Only distinct
vectors are scored; their duplicates are joined back in at the end.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    pmod,
    size,
    xxhash64,
)

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    iter_groups,
    repartition_and_sort,
    map_batches,
    store,
    stored,
)
from starkeep.llm.inputs import to_matrix, l2_normalize
from starkeep.llm.posting_lists import (
    IndexConfig,
    VectorIndex,
    build_index,
    sample_rows,
    filter_valid_vectors,
)
from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from starkeep.operators.grouping import aggregate_by_key

QUERIES_PER_BLOCK = 1024
SCORE_CHUNK_SIZE = 1 << 20
NUM_TUNING_QUERIES = 256

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


class ProbeConfig(NamedTuple):
    """The number of centroids retrieved per query, the distance ratio cutoff, and measured recall."""

    width: int
    ratio: float
    recall: float


class _TopKAccumulator:
    """Tracks the running top ``k`` candidates for each query in a block."""

    def __init__(self, queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int):
        self._query_ids = queries["vec_id"].to_numpy()
        self._ids = candidates["vec_id"].to_numpy()
        self._queries = to_matrix(queries["embedding"])
        self._vectors = to_matrix(candidates["embedding"])
        # Matmul rounding error varies by position, so near ties within this tolerance are rescored.
        self._rounding = (
            1e-12 * np.abs(self._queries).sum(axis=1) * np.abs(self._vectors).max()
        )
        self._k = k
        self._bars = np.full(len(queries), -np.finfo(float).max)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def meet(self, query_indices: np.ndarray, candidates: slice) -> None:
        """Score the given queries against a slice of distinct candidates and keep the top ``k``."""
        ids = self._ids[candidates]
        vectors = self._vectors[candidates]
        for rows in np.array_split(
            query_indices, 1 + len(query_indices) * len(ids) // SCORE_CHUNK_SIZE
        ):
            approx_scores = self._queries[rows] @ vectors.T
            if len(ids) > self._k:
                kth_scores = np.partition(approx_scores, -self._k, axis=1)[:, -self._k]
                self._bars[rows] = np.maximum(
                    self._bars[rows], kth_scores - self._rounding[rows]
                )
            query_pos, candidate_pos = np.nonzero(
                approx_scores >= self._bars[rows, None]
            )
            scores = np.zeros(len(query_pos))
            for query_coords, candidate_coords in zip(
                self._queries[rows].T, vectors.T, strict=True
            ):
                scores += query_coords[query_pos] * candidate_coords[candidate_pos]
            self._found.append(
                self._best(self._query_ids[rows][query_pos], ids[candidate_pos], scores)
            )

    def _best(
        self, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple:
        order = np.lexsort((ids, -scores, query_ids))
        order = order[run_offsets(query_ids[order], ids[order])[:-1]]
        order = order[
            Ragged(order, run_offsets(query_ids[order])).positions() < self._k
        ]
        return query_ids[order], ids[order], scores[order]

    def result(self) -> tuple:
        return self._best(*map(np.concatenate, zip(*self._found, strict=True)))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(score_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def _expand_duplicates(nearest: DataFrame, duplicates: DataFrame, k: int) -> DataFrame:
    """Expand each match into its duplicates. They tie, so only the ``k`` smallest ids are needed."""
    row_number = F.row_number().over(Window.partitionBy("vec_id").orderBy("copy_id"))
    top_duplicates = duplicates.withColumn("place", row_number).where(col("place") <= k)
    duplicate_ids = aggregate_by_key(
        top_duplicates, ["vec_id"], collect_list("copy_id").alias("ids")
    )
    exploded_id = explode(coalesce("ids", array("vec_id"))).alias("vec_id")
    return nearest.join(duplicate_ids, "vec_id", "left").select(
        "query_id", exploded_id, "score"
    )


def _rank_top_k_excluding_self(candidates: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` without self-matches; ``candidates`` must hold the top ``k + 1``."""
    return _rank_top_k(candidates.where("vec_id <> query_id"), k)


def _brute_force(batches: Batches, queries: pa.RecordBatch, k: int) -> ColumnBatches:
    for batch in batches:
        top_k = _TopKAccumulator(queries, batch, k)
        top_k.meet(np.arange(len(queries)), slice(None))
        yield top_k.result()


def _distance_ratios(graph: Broadcast, queries: pa.RecordBatch, width: int):
    """Return each query's nearest lists and their distances relative to the nearest one."""
    points = np.pad(l2_normalize(to_matrix(queries["embedding"])), ((0, 0), (0, 1)))
    list_ids, distances = graph.value.search(points, width)
    return list_ids, distances / np.maximum(distances[:, :1], 1e-9)


def tune_probing(
    index: VectorIndex, queries: pa.RecordBatch, k: int, recall: float
) -> ProbeConfig:
    """Find the narrowest probe settings that reach ``recall`` on a small sample of queries."""
    vectors = index.postings.where("replica = 0").select("vec_id", "embedding")
    ground_truth = _rank_top_k_excluding_self(
        map_batches(vectors, _brute_force, _CANDIDATE_SCHEMA, queries, k + 1), k
    )
    neighbour_lists = index.postings.join(broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    neighbour_lists = neighbour_lists.agg(collect_list("list").alias("lists")).toArrow()
    if not len(neighbour_lists):
        return ProbeConfig(1, 1.0, 1.0)
    list_ids = Ragged.from_list(neighbour_lists["lists"].combine_chunks())
    query_indices = pc.index_in(
        neighbour_lists["query_id"], queries["vec_id"]
    ).to_numpy()[list_ids.owners()]

    width = 8
    while True:
        probed_lists, ratios = _distance_ratios(index.graph, queries, width)
        ratio_by_list = np.full((len(queries), len(index.sizes)), np.inf)
        np.put_along_axis(ratio_by_list, probed_lists, ratios, axis=1)
        required_ratios = np.minimum.reduceat(
            ratio_by_list[query_indices, list_ids.values], list_ids.offsets[:-1]
        )
        if np.isfinite(ratio := np.quantile(required_ratios, recall, method="higher")):
            return ProbeConfig(
                width, float(ratio), float(np.mean(required_ratios <= ratio))
            )
        width *= 2


def _route(
    batches: Batches,
    graph: Broadcast,
    list_sizes,
    layout: IndexConfig,
    probe_config: ProbeConfig,
    k: int,
):
    list_offsets = lengths_to_offsets(list_sizes)
    first_shards = list_offsets[:-1] // layout.shard_size
    shard_counts = np.where(
        list_sizes > 0,
        (list_offsets[1:] - 1) // layout.shard_size - first_shards + 1,
        0,
    )
    for batch in batches:
        list_ids, ratios = _distance_ratios(graph, batch, probe_config.width)
        needs_more_candidates = (
            list_sizes[list_ids].cumsum(axis=1) - list_sizes[list_ids]
            <= (k + 1) * layout.replicas
        )
        rows, ranks = np.nonzero((ratios <= probe_config.ratio) | needs_more_candidates)
        list_ids = list_ids[rows, ranks]
        shards = concat_ranges(first_shards[list_ids], shard_counts[list_ids])
        rows = np.repeat(rows, shard_counts[list_ids])
        list_ids = np.repeat(list_ids, shard_counts[list_ids])
        order = np.lexsort((shards, rows))
        probes = Ragged(list_ids[order], run_offsets(rows[order], shards[order]))
        first_indices = order[probes.offsets[:-1]]
        yield shards[first_indices], probes.to_list(), *batch.take(
            rows[first_indices]
        ).columns


def _search_shards(batches: Batches, k: int) -> ColumnBatches:
    for rows in iter_groups(batches, "shard", "block"):
        queries = rows[: rows["list"].null_count]
        postings = rows[rows["list"].null_count :]
        if not len(queries) or not len(postings):
            continue
        top_k = _TopKAccumulator(queries, postings, k)
        probed_lists = Ragged.from_list(queries["lists"])
        list_ids = postings["list"].to_numpy()
        query_indices = probed_lists.owners()
        for start, end in pairwise(run_offsets(list_ids)):
            top_k.meet(
                query_indices[probed_lists.values == list_ids[start]], slice(start, end)
            )
        yield top_k.result()


def search(
    index: VectorIndex, queries: DataFrame, k: int, probe_config: ProbeConfig
) -> DataFrame:
    """Like ``nearest_neighbours``, for valid queries and an index that is already built and tuned."""
    schema = f"shard long, lists array<long>, {queries.schema.toDDL()}"
    routing_args = index.graph, index.sizes, index.layout, probe_config, k
    routed_queries = store(map_batches(queries, _route, schema, *routing_args))
    block_counts = aggregate_by_key(
        routed_queries, ["shard"], ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks")
    )
    salted_queries = routed_queries.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    all_blocks = expr("explode(sequence(0, blocks - 1))")
    postings = index.postings.join(block_counts, "shard").withColumn(
        "block", all_blocks
    )
    rows = salted_queries.unionByName(postings, allowMissingColumns=True).drop(
        "blocks", "replica"
    )
    partitioned = repartition_and_sort(rows, ["shard", "block"], "list")
    nearest = _rank_top_k(
        map_batches(partitioned, _search_shards, _CANDIDATE_SCHEMA, k + 1), k + 1
    )
    return _rank_top_k_excluding_self(
        _expand_duplicates(nearest, index.copies, k + 1), k
    )


@stored
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

    Both DataFrames must have ``vec_id`` and ``embedding``. Self-matches are excluded. The score is
    the inner product in double precision, and ties go to the smaller id. The search is tuned to
    reach ``recall`` on a sample of ``NUM_TUNING_QUERIES`` queries. A vector is skipped if it is null
    or zero, has a null or non-finite component, does not have the most common dimension, or has a
    null id. Repeated ids are deduplicated, and the result is empty if there are no queries or
    candidates. Other columns are ignored.
    """
    if index := build_index(vectors, layout):
        valid_queries = filter_valid_vectors(queries).where(
            size("embedding") == index.dimension
        )
        if len(
            sample := sample_rows(
                valid_queries, valid_queries.count(), NUM_TUNING_QUERIES
            )
        ):
            probe_config = tune_probing(
                index, pa.concat_batches(sample.to_batches()), k, recall
            )
            return search(index, valid_queries, k, probe_config)
    return _rank_top_k(vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k)
