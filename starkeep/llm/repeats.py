"""Exact substring deduplication using distributed suffix sorting.

Each window of ``length`` bytes has an anchor (its minimizer): the fixed-size substring with the
smallest hash. Equal windows therefore have equal anchors. Consecutive windows with the same anchor
form a segment.

1. Segments with a unique anchor contain no duplicates, which prunes most of the corpus.
2. Identical segments are duplicates in full, so only one representative is processed further.
3. The remaining segments are grouped by anchor and suffix-sorted to find equal windows.
4. Segments with a skewed anchor, too frequent for one task, are split again using longer anchors.
   Most of the resulting segments are duplicates, so only the unique ones are listed, and the gaps
   between them are marked as repeated.

Word-level passages are found the same way, after encoding each word as a fixed-size hash.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lag,
    octet_length,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    slice_grouped_batches,
    repartition_and_sort,
    map_batches,
    slice_batches,
    store,
    stored,
)
from starkeep.llm.inputs import apply_text_edits, get_document_texts, join_edits
from starkeep.llm.ragged import Ragged, run_offsets
from starkeep.llm.suffixes import find_repeated_windows
from starkeep.llm.words import GOLDEN_RATIO_64, sliding_int64, word_hashes
from starkeep.operators.grouping import aggregate_by_key

# Number of windows anchored per block, and roughly the number of suffixes sorted at once.
BLOCK_BYTES = 1 << 16
# Splitting a segment again yields segments that are shorter by roughly this factor.
NARROWING_FACTOR = 16
# Each word is encoded as its 64-bit hash.
WORD_HASH_BYTES = 8


def _ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes in ``data``."""
    hashed_bytes = min(8, size)
    hashes = sliding_int64(data)[: len(data) - hashed_bytes + 1] << (
        64 - 8 * hashed_bytes
    )
    while hashed_bytes < size:
        step = min(hashed_bytes, size - hashed_bytes)
        combined = hashes[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        hashed_bytes = hashed_bytes + step
    return hashes * GOLDEN_RATIO_64


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes."""
    index_mask = np.uint64((1 << (BLOCK_BYTES + width).bit_length()) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _segments(batches: Batches, length: int, anchor_size: int) -> ColumnBatches:
    for batch in slice_batches(batches, "data", BLOCK_BYTES):
        pieces = Ragged.from_binary(batch["data"])
        doc_ids = batch["doc_id"].to_numpy()
        for pos in range(0, len(pieces.values) - length + 1, BLOCK_BYTES):
            block = pieces.values[pos : pos + BLOCK_BYTES + length - 1]
            offsets = pieces.offsets - pos
            hashes = _ngram_hashes(block, anchor_size)
            anchor_pos = _minimizer_positions(hashes, length - anchor_size + 1)
            splits = run_offsets(anchor_pos)[:-1]
            if anchor_size < length:
                splits = splits[run_offsets(hashes[anchor_pos[splits]])[:-1]]
            piece_bounds = np.concatenate([offsets, offsets - length + 1]).clip(
                0, len(anchor_pos)
            )
            splits = np.union1d(splits, piece_bounds)

            row_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
            in_piece = splits[:-1] + length <= offsets[row_ids + 1]
            row_ids, firsts, lasts = (
                row_ids[in_piece],
                splits[:-1][in_piece],
                splits[1:][in_piece] - 1,
            )
            piece_offsets, view = batch["piece"].to_numpy()[row_ids], memoryview(block)
            yield (
                doc_ids[row_ids],
                piece_offsets,
                piece_offsets + firsts - offsets[row_ids],
                lasts - firsts + length,
                hashes[anchor_pos[firsts]].view(np.int64),
                anchor_pos[firsts] != anchor_pos[lasts],
                [
                    xxh3_128_digest(view[a : b + length])
                    for a, b in zip(firsts, lasts, strict=True)
                ],
            )


def _split_into_segments(pieces: DataFrame, length: int, anchor_size: int) -> DataFrame:
    schema = "doc_id long, piece int, start int, size int, anchor long, periodic boolean, digest binary"
    return map_batches(pieces, _segments, schema, length, anchor_size)


def _find_candidate_segments(
    pieces: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, even within one ``periodic`` segment."""
    segments = store(_split_into_segments(pieces, length, anchor_size))
    counts = aggregate_by_key(
        segments, ["anchor"], expr("sum(if(periodic, 2, 1)) AS uses")
    )
    return segments.join(
        counts.where("uses > 1").hint("shuffle_hash"), "anchor", "left_semi"
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first segment per content digest, with its occurrence count in ``copies``."""
    first = F.min(struct("doc_id", "piece", "start", "size", "anchor", "periodic"))
    deduped = aggregate_by_key(
        segments, ["digest"], count("*").alias("copies"), first.alias("first")
    )
    return store(deduped.select("digest", "copies", "first.*"))


def _find_uncovered_ranges(
    segments: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    """Return one range for each run of a piece's windows that no segment covers."""
    overlap = length - 1
    end_markers = pieces.selectExpr(
        "doc_id",
        "piece",
        f"piece + octet_length(data) - {overlap} AS start",
        "0 AS size",
    )
    piece_window = Window.partitionBy("doc_id", "piece").orderBy("start")
    gap_start = coalesce(
        lag(expr(f"start + size - {overlap}")).over(piece_window), "piece"
    )
    return (
        segments.select(end_markers.columns)
        .union(end_markers)
        .select(
            "doc_id", gap_start.alias("start"), (col("start") + overlap).alias("end")
        )
        .where(f"end - start >= {length}")
    )


def _cut_segments(batches: Batches) -> ColumnBatches:
    for batch in slice_batches(batches, "data"):
        pieces = Ragged.from_binary(batch["data"])
        segments = batch["wanted"].flatten()
        row_ids = batch["wanted"].value_parent_indices().to_numpy()
        anchors, is_skewed, starts, sizes = segments.flatten()
        offsets = (pieces.offsets[:-1] - batch["piece"].to_numpy())[
            row_ids
        ] + starts.to_numpy()
        view, ends = memoryview(pieces.values), offsets + sizes.to_numpy()
        data = [
            bytes(view[a:b])
            for a, b in zip(offsets.tolist(), ends.tolist(), strict=True)
        ]
        yield batch["doc_id"].take(row_ids), starts, data, anchors, is_skewed


def _get_unresolved_segments(
    deduped: DataFrame, pieces: DataFrame, group_bytes: float
) -> DataFrame:
    """Return, as new pieces, the distinct segments of anchors that still need suffix sorting."""
    anchor_stats = aggregate_by_key(
        deduped,
        ["anchor"],
        expr("min(copies) = 1 AND (count(*) > 1 OR any(periodic)) AS undecided"),
        (F.sum("size") > group_bytes).alias("crowded"),
    )
    segments_by_piece = (
        deduped.join(anchor_stats.where("undecided"), "anchor")
        .groupBy("doc_id", "piece")
        .agg(collect_list(struct("anchor", "crowded", "start", "size")).alias("wanted"))
    )
    schema = "doc_id long, piece int, data binary, anchor long, crowded boolean"
    joined = pieces.join(segments_by_piece.hint("shuffle_hash"), ["doc_id", "piece"])
    return map_batches(joined, _cut_segments, schema)


def _sort_segments(batches: Batches, length: int) -> ColumnBatches:
    for batch, _ in slice_grouped_batches(batches, ["anchor"], "data", BLOCK_BYTES):
        row_ids, starts, ends = find_repeated_windows(
            Ragged.from_binary(batch["data"]), length
        )
        piece_offsets = batch["piece"].to_numpy()[row_ids]
        yield batch["doc_id"].take(
            row_ids
        ), piece_offsets + starts, piece_offsets + ends


def _find_repeated_ranges(
    pieces: DataFrame, length: int, slack: int, group_bytes: int
) -> DataFrame:
    """Return overlapping ranges covering the repeated windows in ``doc_id, piece, data`` rows.

    ``piece`` is the offset of ``data`` in its document, and no window belongs to two pieces.
    Anchors are ``slack`` bytes shorter than windows; at zero slack, an anchor group cannot be split
    any further.
    """
    candidates = stored(_find_candidate_segments)(pieces, length, length - slack)
    deduped = _deduplicate_segments(candidates)
    duplicates = candidates.join(deduped.where("copies > 1"), "digest", "left_semi")
    ranges = duplicates.selectExpr("doc_id", "start", "start + size AS end")

    while True:
        unresolved = store(
            _get_unresolved_segments(
                deduped, pieces, group_bytes if slack else float("inf")
            )
        )
        by_anchor = repartition_and_sort(unresolved.where("NOT crowded"), ["anchor"])
        ranges = ranges.union(
            map_batches(by_anchor, _sort_segments, ranges.schema.toDDL(), length)
        )
        pieces = unresolved.where("crowded").select(pieces.columns)
        if pieces.isEmpty():
            return ranges
        slack //= NARROWING_FACTOR
        deduped = _deduplicate_segments(
            _split_into_segments(pieces, length, length - slack)
        )
        ranges = ranges.union(
            _find_uncovered_ranges(deduped.where("copies = 1"), pieces, length)
        )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into sorted ``spans``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


@stored
def repeated_spans(
    docs: DataFrame, length: int, group_bytes: int = 1 << 20
) -> DataFrame:
    """Return the maximal runs of repeated bytes as sorted ``spans``, for documents that have any.

    A byte of the UTF-8 text is repeated if it is part of a ``length``-byte substring that also
    occurs at another position in any document. All occurrences count, including the first, and they
    may overlap. Matches never cross document boundaries. A task sorts at most ``group_bytes`` per
    anchor.
    """
    pieces = get_document_texts(docs).selectExpr(
        "doc_id", "0 AS piece", "CAST(text AS binary) AS data"
    )
    return _merge_ranges(
        _find_repeated_ranges(pieces, length, length * 2 // 3, group_bytes)
    )


def _word_codes(batches: Batches) -> ColumnBatches:
    for batch in slice_batches(batches, "text"):
        yield batch["doc_id"], word_hashes(batch["text"]).to_binary()


@stored
def repeated_word_spans(
    docs: DataFrame, words: int, group_bytes: int = 1 << 20
) -> DataFrame:
    """Like ``repeated_spans``, but match passages of ``words`` words regardless of byte length.

    Spans use zero-based word indices. Words are delimited by ASCII whitespace and compared as
    64-bit hashes. Matching is case-sensitive and ignores the whitespace between words.
    """
    hashed = map_batches(
        get_document_texts(docs), _word_codes, "doc_id long, data binary"
    )
    pieces = hashed.selectExpr("doc_id", "0 AS piece", "data")
    length = words * WORD_HASH_BYTES
    byte_ranges = _find_repeated_ranges(pieces, length, length * 2 // 3, group_bytes)
    # A match can extend into the hashes of differing words at either end, so trim to whole words.
    word_ranges = byte_ranges.selectExpr(
        "doc_id",
        f"(start + {WORD_HASH_BYTES - 1}) DIV {WORD_HASH_BYTES} AS start",
        f"end DIV {WORD_HASH_BYTES} AS end",
    )
    return _merge_ranges(word_ranges.where("start < end"))


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_ranges(data: bytes | None, bounds: np.ndarray) -> bytes | None:
        if not len(bounds):
            return data
        parts = [data[a:b] for a, b in list(pairwise([0, *bounds, len(data)]))[::2]]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(data: pa.Array, bounds: pa.Array) -> pa.Array:
        row_bounds = Ragged.from_list(bounds)
        return pa.array(
            (remove_ranges(row.as_py(), row_bounds[i]) for i, row in enumerate(data)),
            pa.binary(),
        )

    bounds = flatten(transform(spans, lambda span: array(span["start"], span["end"])))
    return remove_spans_udf(text.cast("binary"), bounds)


def compute_substring_dedup(
    docs: DataFrame, length: int, group_bytes: int = 1 << 20
) -> DataFrame:
    """Return each document's ``n_bytes``, repeated ``spans``, and remaining bytes (``kept``).

    A null text has no bytes, and a text shorter than ``length`` is unchanged. Rows with a null id
    are dropped. Rows are deduplicated by id, so a document never matches its own duplicate row.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    joined = join_edits(
        get_document_texts(docs), repeated_spans(docs, length, group_bytes)
    )
    return joined.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("edit", array()).alias("spans"),
        _remove_spans(col("text"), col("edit"), whole_characters=False).alias("kept"),
    )


def drop_repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Remove repeated spans from each document, including characters a span only partly covers."""
    return apply_text_edits(
        docs,
        repeated_spans(docs, length),
        lambda text, spans: _remove_spans(text, spans, whole_characters=True).cast(
            "string"
        ),
    )
