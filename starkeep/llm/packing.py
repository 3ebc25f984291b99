"""Pack documents into training sequences with bounded-space online best-fit bin packing.

``chunk_documents`` tokenizes and chunks, ``pack_chunks`` assigns each chunk a sequence and offset,
and ``build_sequences`` concatenates them. A document that fits in one sequence is never split.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    iter_groups,
    repartition_and_sort,
    map_batches,
    store,
)
from starkeep.llm.inputs import get_document_texts
from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from starkeep.llm.tokens import broadcast_tokenizer, worker_encoder

# Approximate chunks per packing stream for each allowed open bin; each is only a few integers.
PIECES_PER_OPEN_BIN = 8


def _cut(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> ColumnBatches:
    for batch, ids in worker_encoder(tokenizer.value).encode(batches):
        ids = ids.ended_with(end_id)
        chunk_counts = -(-ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = ids.lengths[doc_indices] - capacity * (
            chunk_counts[doc_indices] - 1 - chunk_indices
        )
        lengths = np.minimum(ends, capacity)
        chunks = Ragged(ids.values, lengths_to_offsets(lengths))
        yield batch["doc_id"].take(
            doc_indices
        ), chunk_indices, ends - lengths, lengths, chunks.to_binary()


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and return chunks as ``doc_id, piece, start, length, ids``.

    A document longer than ``capacity`` is split so that only its first chunk may be shorter. A null
    or empty text yields just the end id. Rows with a null id are dropped, and repeated ids are
    deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        get_document_texts(docs), _cut, schema, tokenizer, end_id, capacity
    )


def best_fit_pack(
    lengths: Iterable[int], capacity: int, open_bins: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each length; a bin's id is the index of its first item.

    Bit ``n`` of ``space_mask`` is set if some open bin has ``n`` free slots, so the lowest set bit
    at or above a length is its best fit. When too many bins are open, the fullest one is closed.
    """
    bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
    space_mask = num_open = 0

    def pop_fullest_bin(min_space: int) -> tuple[int, int]:
        nonlocal space_mask, num_open
        fit_mask = space_mask >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = bins_by_space[free_space].pop()
        if not bins_by_space[free_space]:
            space_mask ^= 1 << free_space
        num_open -= 1
        return bin_id, free_space

    for index, length in enumerate(lengths):
        bin_id, free_space = (
            pop_fullest_bin(length) if space_mask >> length else (index, capacity)
        )
        yield bin_id, capacity - free_space
        if free_space > length:
            if num_open == open_bins:
                pop_fullest_bin(0)
            bins_by_space[free_space - length].append(bin_id)
            space_mask |= 1 << (free_space - length)
            num_open += 1


def _pack(batches: Batches, capacity: int, open_bins: int) -> ColumnBatches:
    for stream in iter_groups(batches, "stream"):
        lengths = stream["length"].to_numpy()
        num_runs = -(-len(stream) // (2 * open_bins))
        order = np.lexsort((-lengths, np.arange(len(stream)) % num_runs))
        chunk_ids = stream["name"].to_numpy()[order]
        assignments = np.array(
            list(best_fit_pack(lengths[order].tolist(), capacity, open_bins))
        )
        yield chunk_ids, chunk_ids[assignments[:, 0]], assignments[:, 1]


def pack_chunks(chunks: DataFrame, capacity: int, open_bins: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    A full-length chunk forms its own sequence and is not shuffled. The lengths of the others are
    hash-partitioned into streams of bounded size, each packed with up to ``open_bins`` open bins.
    A stream is processed in runs sorted by descending length, then ``doc_id``, so short chunks fill
    the gaps left by long ones. Which chunks share a sequence does not depend on the input
    partitioning, but the sequence ids do. Other columns are passed through; existing
    ``sequence_id`` and ``offset`` columns are replaced.

    Raises:
        ValueError: A chunk's length is null or not between 1 and ``capacity``.
    """
    rows = chunks.drop("sequence_id", "offset")
    with_ids = store(
        rows.selectExpr("monotonically_increasing_id() AS name", "struct(*) AS row")
    )
    length = col("row.length")
    short_count, invalid_count = with_ids.select(
        count_if(length < capacity),
        count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces do not have 1 to {capacity} ids")

    short_chunks = with_ids.where(length < capacity)
    num_streams = 1 + short_count // (PIECES_PER_OPEN_BIN * open_bins)
    with_streams = short_chunks.select(
        "name", "row.doc_id", "row.piece", "row.length"
    ).withColumn("stream", pmod(xxhash64("doc_id", "piece"), lit(num_streams)))
    partitioned = repartition_and_sort(with_streams, ["stream"], "doc_id", "piece")
    schema = "name long, sequence_id long, offset long"
    packed = short_chunks.join(
        map_batches(partitioned, _pack, schema, capacity, open_bins), "name"
    )
    full_chunk_columns = {"sequence_id": col("name"), "offset": lit(0).cast("long")}
    all_chunks = packed.unionByName(
        with_ids.where(length == capacity).withColumns(full_chunk_columns)
    )
    return all_chunks.select("row.*", "sequence_id", "offset")


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: its ``ids``, and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            expr("aggregate(parts.ids, X'', (head, ids) -> head || ids) AS ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
