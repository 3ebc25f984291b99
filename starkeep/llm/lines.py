"""Line-level deduplication within a bounded edit distance.

Two lines within ``k`` edits become equal after deleting at most ``k`` symbols from each. Candidates
are found by joining on the hashes of these deletion variants (Bocek, Hunt and Stiller, 2007) and
then verified. Two optimizations keep the join small without losing matches:

- Matching lines share one of ``k + 1`` segments, so lines with no shared segment need no variants.
- Lines that produce a variant through the same deletions are equally distant from any other line
  with that variant, so the earliest represents the group and no group is expanded into pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    map_batches,
    slice_batches,
    store,
    stored,
)
from starkeep.llm.inputs import apply_text_edits, get_document_texts, join_edits
from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from starkeep.llm.words import GOLDEN_RATIO_64, digest_rows, mix64, word_hashes
from starkeep.operators.grouping import aggregate_by_key

# Bytes of text to process per slice when generating deletion variants.
VARIANT_SLICE_BYTES = 1 << 16

_LINE_POSITION_SQL = "struct(doc_id, line)"


def character_hashes(lines: pa.Array) -> Ragged:
    """Hash the characters of each line after trimming leading and trailing whitespace."""
    trimmed = pc.ascii_trim_whitespace(lines)
    code_points = np.frombuffer("".join(trimmed.to_pylist()).encode("utf-32-le"), "<u4")
    return Ragged(
        mix64(code_points + GOLDEN_RATIO_64),
        lengths_to_offsets(pc.utf8_length(trimmed).to_numpy()),
    )


class _RollingHash:
    """Polynomial rolling hash that hashes any segment of symbols in constant time."""

    def __init__(self, symbols: np.ndarray):
        inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
        self._powers = np.full(len(symbols) + 1, GOLDEN_RATIO_64).cumprod()
        self._inverses = np.full(len(symbols) + 1, inverse).cumprod()
        self._sums = np.append(np.uint64(0), (symbols * self._powers[:-1]).cumsum())

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, target_offset=0
    ) -> np.ndarray:
        """Return each segment's contribution to a line's hash when placed at ``target_offset``."""
        sums = self._sums[ends] - self._sums[starts]
        return sums * self._inverses[starts] * self._powers[target_offset]


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    mismatches = np.flatnonzero(a[: len(b)] != b[: len(a)])
    if not len(mismatches):
        return True
    a, b = a[mismatches[0] :], b[mismatches[0] :]
    return any(
        within_edit_distance(a[i:], b[j:], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


@dataclass(frozen=True)
class LineMatcher:
    """Match lines by the edit distance between their ``symbols`` (words by default).

    Up to ``max_edits`` edits are allowed if both lines have at least ``min_symbols`` symbols;
    shorter lines must match exactly. The number of variants grows as ``length ** max_edits``.
    """

    max_edits: int = 1
    min_symbols: int = 8
    symbols: Callable[[pa.Array], Ragged] = word_hashes

    def __post_init__(self):
        if not 0 <= 2 * self.max_edits < self.min_symbols:
            raise ValueError("min_symbols must be more than twice max_edits")

    def stretch_keys(self, lines: Ragged) -> Ragged:
        """Hash segments of each line into blocking keys; matching lines share at least one.

        Either some segment ``i`` is unchanged with at most ``i`` edits before it, or the line's
        suffix is unchanged. The segment size is a power of two based on the shorter line's length.
        """
        rolling_hash = _RollingHash(lines.values)
        max_edits = self.max_edits
        line_indices = np.repeat(np.flatnonzero(lines.lengths >= self.min_symbols), 2)
        shorter_lengths = lines.lengths[line_indices] - np.resize(
            [0, max_edits], len(line_indices)
        )
        shorter_lengths = np.maximum(shorter_lengths, self.min_symbols)
        sizes = 1 << np.log2(shorter_lengths // (max_edits + 1)).astype(np.int64)
        is_distinct_size = np.resize([True, False], len(line_indices)) | (
            sizes != np.roll(sizes, 1)
        )
        line_indices, sizes = line_indices[is_distinct_size], sizes[is_distinct_size]

        line_starts = lines.offsets[line_indices]
        suffix_starts = lines.offsets[line_indices + 1] - sizes
        shifted_starts = [
            line_starts + i * sizes + shift
            for i in range(max_edits)
            for shift in range(-i, i + 1)
        ]
        starts = np.minimum([*shifted_starts, suffix_starts], suffix_starts).T
        keys = rolling_hash(starts, starts + sizes[:, None]).view(np.int64)
        key_counts = np.bincount(line_indices, minlength=len(lines)) * keys.shape[1]
        return Ragged(keys.ravel(), lengths_to_offsets(key_counts))

    def variants(
        self, lines: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield line indices, variant hashes and deletion hashes for 0 to ``max_edits`` deletions.

        Within a run of equal symbols, only the leading ones are deleted; the deletion hash
        records this.
        """
        rolling_hash = _RollingHash(lines.values)
        line_indices = np.arange(len(lines))
        suffix_starts = lines.offsets[:-1]
        prefix_hashes = deletion_hashes = np.zeros(len(lines), np.uint64)
        equals_previous = np.append(lines.values == np.roll(lines.values, 1), False)
        equals_previous[lines.offsets] = False
        for num_deleted in range(self.max_edits + 1):
            ends = lines.offsets[line_indices + 1]
            prefix_lengths = suffix_starts - lines.offsets[line_indices] - num_deleted
            yield line_indices, prefix_hashes + rolling_hash(
                suffix_starts, ends, prefix_lengths
            ), deletion_hashes
            if num_deleted == self.max_edits:
                return
            delete_positions = concat_ranges(suffix_starts, ends - suffix_starts)
            parents = np.repeat(np.arange(len(line_indices)), ends - suffix_starts)
            is_run_start = ~equals_previous[delete_positions] | (
                delete_positions == suffix_starts[parents]
            )
            delete_positions = delete_positions[is_run_start]
            parents = parents[is_run_start]
            prefix_hashes = prefix_hashes[parents] + rolling_hash(
                suffix_starts[parents], delete_positions, prefix_lengths[parents]
            )
            line_indices = line_indices[parents]
            suffix_starts = delete_positions + 1
            deletion_codes = (
                2 * (suffix_starts - lines.offsets[line_indices])
                + equals_previous[suffix_starts]
            )
            deletion_hashes = mix64(
                deletion_hashes[parents] + deletion_codes.astype(np.uint64)
            )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lengths_to_offsets(lines.value_lengths().to_numpy())


def _fingerprint(batches: Batches, match: LineMatcher) -> ColumnBatches:
    for batch in slice_batches(batches, "text"):
        lines, offsets = _split_lines(batch["text"])
        symbols = match.symbols(lines)
        non_blank = np.flatnonzero(symbols.lengths)
        symbols = symbols.merged(np.append(non_blank, len(symbols)))
        doc_indices = np.searchsorted(offsets, non_blank, "right") - 1
        keys = match.stretch_keys(symbols).to_list()
        yield batch["doc_id"].take(doc_indices), non_blank - offsets[
            doc_indices
        ], digest_rows(symbols), keys


def _pick_lines(batches: Batches) -> ColumnBatches:
    for batch in slice_batches(batches, "text"):
        (lines, offsets), line_numbers = _split_lines(batch["text"]), Ragged.from_list(
            batch["edit"]
        )
        doc_indices = line_numbers.owners()
        selected_lines = lines.take(offsets[doc_indices] + line_numbers.values)
        yield batch["doc_id"].take(doc_indices), line_numbers.values, selected_lines


def _vary(batches: Batches, match: LineMatcher) -> ColumnBatches:
    for batch in slice_batches(batches, "text", VARIANT_SLICE_BYTES):
        for line_indices, variant_hashes, deletion_hashes in match.variants(
            match.symbols(batch["text"])
        ):
            position_columns = batch["doc_id"].take(line_indices), batch["line"].take(
                line_indices
            )
            yield *position_columns, variant_hashes.view(
                np.int64
            ), deletion_hashes.view(np.int64)


def _verify(batches: Batches, match: LineMatcher) -> ColumnBatches:
    for batch in slice_batches(batches, "text"):
        current, earlier = match.symbols(batch["text"]), match.symbols(
            batch["earlier_text"]
        )
        is_match = [
            within_edit_distance(current[row], earlier[row], match.max_edits)
            for row in range(len(current))
        ]
        yield batch.select(["doc_id", "line"]).filter(is_match).columns


def _collect_lines_by_document(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id").agg(sort_array(collect_set("line")).alias("lines"))


def _filter_shared_keys(df: DataFrame, key: str, identity: Column) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one distinct ``identity``."""
    keys_df = aggregate_by_key(
        df, [key], (F.min(identity) < F.max(identity)).alias("mixed")
    )
    return df.join(keys_df.where("mixed").hint("shuffle_hash"), key, "left_semi")


def _find_candidate_lines(lines: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the first occurrence and text of each distinct line sharing a segment with another."""
    segments_df = lines.select("doc_id", "line", "digest", explode("keys").alias("key"))
    shared_segments_df = _filter_shared_keys(segments_df, "key", xxhash64("digest"))
    first_occurrences_df = (
        shared_segments_df.groupBy("digest")
        .agg(expr(f"min({_LINE_POSITION_SQL}) AS first"))
        .select("first.*")
    )
    candidate_docs_df = join_edits(
        corpus_df, store(_collect_lines_by_document(first_occurrences_df)), "inner"
    )
    return map_batches(
        candidate_docs_df, _pick_lines, "doc_id long, line int, text string"
    )


def _find_near_duplicate_lines(
    candidates_df: DataFrame, match: LineMatcher
) -> DataFrame:
    """Return the candidate lines within ``match.max_edits`` edits of an earlier candidate."""
    schema = "doc_id long, line int, variant long, deletions long"
    variants_df = map_batches(candidates_df, _vary, schema, match)
    shared_variants_df = store(
        _filter_shared_keys(variants_df, "variant", xxhash64("doc_id", "line"))
    )
    representatives_df = aggregate_by_key(
        shared_variants_df,
        ["variant", "deletions"],
        expr(f"min({_LINE_POSITION_SQL}) AS earlier"),
    )
    pairs_df = (
        shared_variants_df.join(representatives_df, "variant")
        .where(f"earlier < {_LINE_POSITION_SQL}")
        .select("doc_id", "line", "earlier")
        .distinct()
        .join(
            candidates_df.selectExpr(
                f"{_LINE_POSITION_SQL} AS earlier", "text AS earlier_text"
            ),
            "earlier",
        )
        .join(candidates_df, ["doc_id", "line"])
    )
    return map_batches(
        pairs_df.drop("earlier"), _verify, "doc_id long, line int", match
    )


@stored
def repeated_lines(docs: DataFrame, match: LineMatcher = LineMatcher()) -> DataFrame:
    """Return the sorted, zero-based numbers of duplicate ``lines`` for each document that has any.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is a duplicate
    if it matches any earlier input line, even one that is itself removed. Blank lines are never
    duplicates.
    """
    corpus_df = get_document_texts(docs)
    schema = "doc_id long, line int, digest binary, keys array<long>"
    lines_df = store(map_batches(corpus_df, _fingerprint, schema, match))
    first_position = expr(f"min({_LINE_POSITION_SQL}) AS first")
    duplicate_digests_df = aggregate_by_key(
        lines_df, ["digest"], first_position, count("*").alias("copies")
    ).where("copies > 1")
    exact_duplicates_df = (
        lines_df.join(duplicate_digests_df, "digest")
        .where(f"first < {_LINE_POSITION_SQL}")
        .select("doc_id", "line")
    )
    return _collect_lines_by_document(
        exact_duplicates_df.union(
            _find_near_duplicate_lines(
                store(_find_candidate_lines(lines_df, corpus_df)), match
            )
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def compute_line_dedup(
    docs: DataFrame, match: LineMatcher = LineMatcher()
) -> DataFrame:
    """Return each document's ``text`` without its ``repeated_lines``, listed in ``removed_lines``.

    The output text is empty if the input is null or all its lines are removed. Rows with a null id
    are dropped. Duplicate ids count once, so a document never matches its own copy. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    text, line_numbers = col("text"), col("edit")
    return join_edits(get_document_texts(docs), repeated_lines(docs, match)).select(
        "doc_id",
        when(line_numbers.isNull(), text)
        .otherwise(_remove_lines(text, line_numbers))
        .alias("text"),
        coalesce(line_numbers, array()).alias("removed_lines"),
    )


def drop_duplicate_lines(
    docs: DataFrame, match: LineMatcher = LineMatcher()
) -> DataFrame:
    """Remove duplicate lines from the documents, preserving all columns."""
    return apply_text_edits(docs, repeated_lines(docs, match), _remove_lines)
