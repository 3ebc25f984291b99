"""Near-duplicate vector detection using multi-pass sorted random projections.

1. Collapse identical vectors and compute a random-hash sketch for each distinct vector.
2. In each pass, sort the sketches by label and a pass-specific concatenation of hashes.
3. Split the sorted rows into windows. Compare each window with itself, the next window, and any
   later windows that continue its last run, so large near-duplicate clusters do not hide matches.
4. Fetch and verify only the vectors that have a similar sketch within such a window pair.
5. Merge the verified links from all passes as counts and spanning edges rather than all pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from starkeep.llm.components import find_connected_components
from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    iter_groups,
    repartition_and_sort,
    map_batches,
    store,
    stored,
)
from starkeep.llm.inputs import (
    is_valid_vector,
    to_matrix,
    deduplicate_by_id,
    l2_normalize,
)
from starkeep.llm.linkage import propagate_roots
from starkeep.llm.projections import KEY_BITS, Passes
from starkeep.llm.ragged import Ragged, lengths_to_offsets
from starkeep.operators.grouping import broadcast_if_small, aggregate_by_key


def _sketch(batches: Batches, passes: Passes) -> ColumnBatches:
    for batch in batches:
        sketches = passes.sketches(l2_normalize(to_matrix(batch["embedding"])))
        sketch_bytes = pa.array([sketch.tobytes() for sketch in sketches])
        for pass_index, keys in enumerate(passes.keys(sketches).T):
            yield np.full(len(keys), pass_index), batch["label"], keys, batch[
                "id"
            ], sketch_bytes


def _add_global_position(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add each row's global sort ``position``, collecting only partition sizes to the driver."""
    index_cols = {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    df = store(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(index_cols)
    )
    partition_stats = (
        df.groupBy("part").agg(F.min("row"), count("*")).toArrow().sort_by("part")
    )
    partition_ids, first_row_ids, sizes = (
        column.to_numpy() for column in partition_stats.columns
    )
    shifts = pa.table(
        {"part": partition_ids, "shift": lengths_to_offsets(sizes)[:-1] - first_row_ids}
    )
    shifts = broadcast_if_small(
        df.sparkSession.createDataFrame(shifts), len(partition_stats)
    )
    return df.join(shifts, "part").withColumn("position", col("row") + col("shift"))


def _build_window_pairs(
    distinct_df: DataFrame, passes: Passes, window_size: int
) -> DataFrame:
    """Concatenate the ``members`` of each ``window`` and ``other``; the latter start at ``split``."""
    schema = "pass int, label long, key long, id long, sketch binary"
    sketches_df = _add_global_position(
        map_batches(distinct_df, _sketch, schema, passes), "pass", "label", "key", "id"
    )
    run_key = xxhash64("pass", "label", shiftright("key", KEY_BITS - passes.lead_bits))
    windows_df = store(
        sketches_df.groupBy(expr(f"position div {window_size} AS window")).agg(
            collect_list(struct("id", "pass", "label", "sketch")).alias("members"),
            min_by(run_key, "position").alias("first_run"),
            max_by(run_key, "position").alias("run"),
        )
    )
    run_ends_df = aggregate_by_key(windows_df, ["first_run"], F.max("window")).toDF(
        "run", "reach"
    )
    other_window = expr(
        "explode(sequence(window, greatest(window + 1, reach))) AS other"
    )
    return (
        windows_df.join(run_ends_df, "run", "left")
        .select("window", "members", other_window)
        .join(windows_df.selectExpr("window AS other", "members AS theirs"), "other")
        .selectExpr(
            *("window", "other", "size(members) AS split"),
            "if(window = other, members, concat(members, theirs)) AS members",
        )
    )


def _unpack_sketch_columns(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sketches = Ragged.from_binary(batch["sketch"]).values.reshape(len(batch), -1)
    return sketches, batch["label"].to_numpy(), batch["pass"].to_numpy()


def _screen(batches: Batches, passes: Passes) -> ColumnBatches:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        offsets = lengths_to_offsets(batch["members"].value_lengths())
        splits = batch["split"].to_numpy()
        sketch_columns, is_candidate = _unpack_sketch_columns(members), np.zeros(
            len(members), bool
        )
        for (start, end), split in zip(pairwise(offsets), splits, strict=True):
            a, b, _ = passes.meetings(
                *(column[start:end] for column in sketch_columns), split
            )
            is_candidate[start + a] = is_candidate[start + b] = True
        candidates = np.flatnonzero(is_candidate)
        pair_indices = np.searchsorted(offsets, candidates, "right") - 1
        pair_keys = batch.select(["window", "other"]).take(pair_indices)
        yield *pair_keys.columns, candidates - offsets[pair_indices] >= splits[
            pair_indices
        ], *members.take(candidates).columns


def _verify(batches: Batches, passes: Passes, threshold: float) -> Iterator[tuple]:
    for group in iter_groups(batches, "window", "other"):
        ids = group["id"].to_numpy()
        copy_counts = group["copies"].to_numpy()
        a, b, needs_dedup = passes.meetings(
            *_unpack_sketch_columns(group), group["second"].false_count
        )
        unit_vectors = l2_normalize(to_matrix(group["embedding"]))
        is_match = (unit_vectors @ unit_vectors.T)[a, b] >= threshold
        a, b, needs_dedup = (
            np.r_[a[is_match], b[is_match]],
            np.r_[b[is_match], a[is_match]],
            np.tile(needs_dedup[is_match], 2),
        )

        adjacency, roots = np.zeros((len(ids), len(ids)), bool), ids.copy()
        adjacency[a[~needs_dedup], b[~needs_dedup]] = True
        propagate_roots(
            roots, lambda row, others, adjacency=adjacency: adjacency[row, others]
        )
        has_links = adjacency.any(axis=1)
        yield (
            np.r_[ids[has_links], ids[a[needs_dedup]]],
            np.r_[roots[has_links], ids[b[needs_dedup]]],
            np.r_[adjacency[has_links] @ copy_counts, copy_counts[b[needs_dedup]]],
            np.repeat([False, True], [has_links.sum(), needs_dedup.sum()]),
        )


def _find_similarity_links(
    distinct_df: DataFrame, passes: Passes, threshold: float, window_size: int
) -> DataFrame:
    """Return rows of an ``id``, a partial ``links`` count and a ``partner`` in its component."""
    schema = "window long, other long, second boolean, id long, pass int, label long, sketch binary"
    screened_df = map_batches(
        _build_window_pairs(distinct_df, passes, window_size), _screen, schema, passes
    )
    candidates_df = repartition_and_sort(
        screened_df.join(distinct_df.drop("label"), "id"),
        ["window", "other"],
        "second",
        "id",
    )
    schema = "id long, partner long, links long, stray boolean"
    links_df = store(map_batches(candidates_df, _verify, schema, passes, threshold))
    return links_df.where("NOT stray").union(links_df.where("stray").distinct())


@stored
def near_duplicate_vectors(
    vectors: DataFrame, threshold: float, window: int = 128, miss: float = 1e-5
) -> DataFrame:
    """Return each vector's ``n_links``, ``component_id`` (smallest reachable id) and ``kept`` flag.

    Input rows have ``vec_id``, ``embedding`` and ``label``. Two vectors are linked if they have the
    same label and dimension and their double-precision cosine similarity is at least ``threshold``.
    The number of passes is chosen so that the false negative rate at the threshold is about
    ``miss``. Rows with a null label are never linked, nor are vectors that are null, zero or have a
    null or non-finite component. Rows with a null id are dropped, and duplicate ids count once.
    Other columns are ignored, and empty input returns no rows.
    """
    vectors_df = vectors.select(col("vec_id").cast("long"), "embedding", "label")
    vectors_df = deduplicate_by_id(vectors_df, "vec_id", "embedding")
    valid_df = vectors_df.where(
        is_valid_vector("embedding") & col("label").isNotNull()
    ).selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label, size(embedding)) AS label",
        "array(xxhash64(label, embedding), xxhash64(1, embedding, label)) AS digest",
    )
    agg_exprs = ["min(vec_id) AS id", "count(*) AS copies"]
    agg_exprs += [f"first({name}) AS {name}" for name in ("label", "embedding")]
    distinct_df = store(aggregate_by_key(valid_df, ["digest"], *map(expr, agg_exprs)))

    max_label_count = (
        distinct_df.groupBy("label").count().select(F.max("count")).first()[0] or 0
    )
    passes = Passes.planned(threshold, 2 * max_label_count / window, miss)
    links_df = _find_similarity_links(
        distinct_df.drop("digest"), passes, threshold, window
    )
    components_df = (
        distinct_df.join(
            links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(find_connected_components(links_df.select("id", "partner")), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS first",
        )
    )
    return (
        vectors_df.join(valid_df.join(components_df, "digest"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) n_links",
            "coalesce(first, vec_id) component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )
