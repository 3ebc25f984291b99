"""A vector index of balanced posting lists (based on Chen et al., NeurIPS 2021).

Centroids are trained on a bounded sample and held in memory as a graph. Every vector is assigned to
its nearest list, and replicated to others if it lies near their boundary. An extra coordinate gives
all vectors the same norm, which reduces maximum inner product search (MIPS) to a distance search.

Identical vectors share their postings, so duplicates never make a list longer.
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    expr,
    hypot,
    lit,
    pmod,
    size,
    xxhash64,
)

from starkeep.llm.centroids import CentroidGraph, balanced_centroids
from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    map_batches,
    ensure_min_partitions,
    store,
)
from starkeep.llm.inputs import is_valid_vector, to_matrix, deduplicate_by_id
from starkeep.llm.ragged import lengths_to_offsets
from starkeep.operators.grouping import broadcast_if_small, aggregate_by_key


@dataclass(frozen=True)
class IndexConfig:
    """Sizing and replication settings for a vector index.

    Attributes:
        list_size: Target vectors per list before replication, until ``max_lists`` is reached.
        sample_per_list: Together with ``max_lists``, bounds the centroid training sample.
        boundary: A vector is replicated to lists within this multiple of its nearest distance.
        shard_size: Approximate maximum postings searched per task; a long list spans several shards.
    """

    list_size: int = 256
    max_lists: int = 8192
    sample_per_list: int = 32
    replicas: int = 4
    boundary: float = 1.1
    shard_size: int = 32768


@dataclass(frozen=True)
class VectorIndex:
    """An index holding every valid row, either as a posting or as a duplicate of one.

    Attributes:
        postings: ``shard``, ``list``, ``replica`` (0-based), ``embedding`` and its smallest ``vec_id``.
        copies: Maps each indexed ``vec_id`` that represents several rows to the ``copy_id`` of each.
    """

    postings: DataFrame
    copies: DataFrame
    graph: Broadcast
    sizes: np.ndarray
    dimension: int
    layout: IndexConfig


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id`` and keep rows with a non-null, finite, non-zero ``embedding``."""
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(rows, "vec_id", "embedding").where(
        is_valid_vector("embedding")
    )


def sample_rows(rows: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` of the ``row_count`` rows, chosen by a hash of ``vec_id``."""
    hash_bucket = pmod(xxhash64("vec_id"), lit(max(row_count, 1)))
    return (
        rows.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _split_distinct_and_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors, each with its smallest id, and the ``VectorIndex.copies`` mapping."""
    with_digest = rows.withColumn(
        "digest", expr("array(xxhash64(embedding), xxhash64(1, embedding))")
    )
    agg_exprs = (
        "min(vec_id) AS vec_id",
        "first(embedding) AS embedding",
        "count(*) > 1 AS copied",
    )
    distinct_vectors = store(
        aggregate_by_key(with_digest, ["digest"], *map(expr, agg_exprs))
    )
    members = with_digest.selectExpr("digest", "vec_id AS copy_id")
    duplicates = members.join(distinct_vectors.where("copied"), "digest").select(
        "vec_id", "copy_id"
    )
    return ensure_min_partitions(distinct_vectors.select(rows.columns)), duplicates


def _augment_for_mips(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _post(
    batches: Batches, graph: Broadcast, max_norm: float, layout: IndexConfig
) -> ColumnBatches:
    for batch in batches:
        points = _augment_for_mips(to_matrix(batch["embedding"]), max_norm)
        list_ids, distances = graph.value.search(points, 4 * layout.replicas)
        within_boundary = (
            distances[:, : layout.replicas] <= layout.boundary * distances[:, :1]
        )
        rows, replicas = np.nonzero(within_boundary)
        yield list_ids[rows, replicas], replicas, *batch.take(rows).columns


def _assign_shards(
    postings: DataFrame, list_sizes: np.ndarray, shard_size: int
) -> DataFrame:
    """Assign each posting a ``shard`` by splitting the concatenated lists into equal-sized ranges."""
    list_ranges = pa.table(
        {
            "list": np.arange(len(list_sizes)),
            "at": lengths_to_offsets(list_sizes)[:-1],
            "size": list_sizes,
        }
    )
    list_ranges = broadcast_if_small(
        postings.sparkSession.createDataFrame(list_ranges), len(list_sizes)
    )
    shard = expr(f"(at + pmod(xxhash64(vec_id), size)) div {shard_size}")
    return postings.join(list_ranges, "list").select(
        shard.alias("shard"), *postings.columns
    )


def build_index(
    vectors: DataFrame, layout: IndexConfig = IndexConfig()
) -> VectorIndex | None:
    """Index all valid vectors of the most common dimension, or return None if there are none."""
    rows = filter_valid_vectors(vectors)
    norm = aggregate("embedding", lit(0.0), hypot)
    counts = rows.groupBy(size("embedding").alias("dimension")).agg(
        count("*").alias("count"), F.max(norm)
    )
    if not (most_common := counts.orderBy(desc("count"), "dimension").first()):
        return None
    dimension, _, max_norm = most_common
    rows, duplicates = _split_distinct_and_duplicates(
        rows.where(size("embedding") == dimension)
    )

    row_count = rows.count()
    num_lists = min(layout.max_lists, ceil(row_count / layout.list_size))
    sample = sample_rows(rows, row_count, num_lists * layout.sample_per_list)[
        "embedding"
    ]
    points = _augment_for_mips(
        np.unique(to_matrix(sample.combine_chunks()), axis=0), max_norm
    )
    centroids = balanced_centroids(points, min(num_lists, len(points)))
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph.of(centroids))

    schema = f"list long, replica int, {rows.schema.toDDL()}"
    postings = store(map_batches(rows, _post, schema, graph, max_norm, layout))
    list_ids, counts = postings.groupBy("list").count().toArrow().columns
    list_sizes = np.bincount(
        list_ids.to_numpy(), counts.to_numpy(), len(centroids)
    ).astype(np.int64)
    num_postings = int(list_sizes.sum())
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    layout = replace(
        layout,
        shard_size=ceil(
            num_postings / max(parallelism, ceil(num_postings / layout.shard_size))
        ),
    )
    sharded = _assign_shards(postings, list_sizes, layout.shard_size)
    return VectorIndex(sharded, duplicates, graph, list_sizes, dimension, layout)
