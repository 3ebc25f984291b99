"""Find linked members within each group, without enumerating pairs or collecting a large group.

Each group is split into blocks, and a few shared pivots are replicated to every block. This first
pass fully resolves a small group, and finds the largest component of a large one in linear time.
Only members outside that component are then compared with all others, two blocks per task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    repartition_and_sort,
    map_batches,
    store,
    align_batches_to_groups,
)
from starkeep.operators.grouping import skew_join, aggregate_by_key

# Takes a row index and an array of candidate row indices; returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.Array], LinkPredicate]

NUM_PIVOTS = 16


def propagate_roots(roots: np.ndarray, is_linked: LinkPredicate) -> None:
    """Propagate ``roots`` along links, in place. Rows known to be connected are not compared."""
    unvisited = np.arange(len(roots))
    while len(unvisited) > 1:
        root = roots[unvisited[0]]
        reached, frontier = roots[unvisited] == root, []
        while True:
            roots[unvisited[reached]] = root
            frontier += unvisited[reached].tolist()
            unvisited = unvisited[~reached]
            if not frontier or not len(unvisited):
                break
            reached = is_linked(frontier.pop(), unvisited)


def _link_tiles(
    batches: Batches, predicate_factory: LinkPredicateFactory
) -> ColumnBatches:
    for batch, offsets in align_batches_to_groups(batches, "group", "tile"):
        roots = batch["root"].to_numpy().copy()
        payloads = batch["payload"]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            propagate_roots(roots[start:end], predicate_factory(payloads[start:end]))
        yield batch["group"], batch["id"], roots, batch["weight"], batch["crowded"]


def _compute_tile_roots(
    tiles: DataFrame, predicate_factory: LinkPredicateFactory
) -> DataFrame:
    rows = tiles.select(
        "group", "tile", "rank", "id", "root", "weight", "crowded", "payload"
    )
    schema = "group long, id long, root long, weight long, crowded boolean"
    return map_batches(
        repartition_and_sort(rows, ["group", "tile"], "rank", "id"),
        _link_tiles,
        schema,
        predicate_factory,
    )


def _add_group_sizes(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``size`` and ``blocks``, dropping singleton groups and deduplicating identical groups."""
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"),
        ceil(F.sum("weight") / block_bytes).alias("blocks"),
        bit_xor(xxhash64("id")).alias("membership"),
    )
    dedup_keys = ["membership", "size", "blocks"]
    distinct_groups = aggregate_by_key(
        group_sizes.where("size > 1"), dedup_keys, F.min("group").alias("group")
    )
    return members.join(distinct_groups.drop("membership"), "group")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    rank = when(col("blocks") > 1, pmod(xxhash64("id"), "size")).otherwise(0)
    tiles = expr(
        f"if(rank < {NUM_PIVOTS}, sequence(0, blocks - 1), array(rank % blocks))"
    )
    new_columns = {"rank": rank, "root": col("id"), "crowded": col("blocks") > 1}
    return members.withColumns(new_columns).withColumn("tile", explode(tiles))


def _reassign_blocks(tile_roots: DataFrame, block_bytes: int) -> DataFrame:
    """Hash unresolved members to the first ``loose`` blocks, the largest component to the rest."""
    component_sizes = tile_roots.groupBy("group", "root").agg(count("*").alias("size"))
    largest_components = aggregate_by_key(
        component_sizes, ["group"], expr("max(struct(size, root)).root AS main")
    )
    members = aggregate_by_key(
        skew_join(tile_roots, largest_components, ["group"]),
        ["group", "id", "weight"],
        expr("max(root = main) AS settled"),
        expr("if(max(root = main), min(main), min(root)) AS root"),
    )
    block_counts = aggregate_by_key(
        members,
        ["group"],
        expr(f"ceil(sum(if(settled, 0, weight)) / {block_bytes}) AS loose"),
        expr(f"ceil(sum(if(settled, weight, 0)) / {block_bytes}) AS firm"),
    )
    block = expr(
        "if(settled, loose + pmod(xxhash64(id), firm), pmod(xxhash64(id), loose))"
    )
    return skew_join(members, block_counts.where("loose > 0"), ["group"]).select(
        *("group", "id", "root", "weight", "loose"),
        block.alias("block"),
        expr("loose + firm AS blocks"),
    )


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of unresolved members with every other block, one tile per pair."""
    other_blocks = expr(
        "array_remove(sequence(0, if(block < loose, blocks, loose) - 1), block)"
    )
    tile = expr("least(block, other) * blocks + greatest(block, other)")
    new_columns = {"tile": tile, "rank": col("block"), "crowded": lit(True)}
    return members.withColumn("other", explode(other_blocks)).withColumns(new_columns)


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    predicate_factory: LinkPredicateFactory,
    block_bytes: int,
) -> DataFrame:
    """Return ``id, root`` edges with the same connected components as all within-group links.

    Args:
        members: ``group``, ``id`` and ``weight``, the positive size of that id's payload.
        payloads: ``id`` and its ``payload``.
        predicate_factory: Builds the link predicate for the payloads compared in a task.
        block_bytes: The target total weight of a block; a task holds at most two blocks.
    """
    # Cap the weights: a block-sized payload would otherwise create blocks that contain only pivots.
    capped = members.withColumn(
        "weight", least("weight", lit(1 + block_bytes // NUM_PIVOTS))
    )
    with_sizes = store(_add_group_sizes(capped, block_bytes))
    with_payloads = store(payloads.join(with_sizes.hint("shuffle_hash"), "id"))
    tile_roots = store(
        _compute_tile_roots(_build_pivot_tiles(with_payloads), predicate_factory).where(
            "crowded OR id <> root"
        )
    )
    if not (multi_block_roots := tile_roots.where("crowded")).isEmpty():
        multi_block_payloads = with_payloads.where("blocks > 1").select(
            "group", "id", "payload"
        )
        pair_tiles = _build_block_pair_tiles(
            _reassign_blocks(multi_block_roots, block_bytes).join(
                multi_block_payloads, ["group", "id"]
            )
        )
        tile_roots = tile_roots.unionByName(
            _compute_tile_roots(pair_tiles, predicate_factory)
        )
    return tile_roots.where("id <> root").select("id", "root")
