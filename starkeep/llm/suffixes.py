"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from starkeep.llm.ragged import Ragged, concat_ranges, run_offsets
from starkeep.llm.words import sliding_int64


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket holds the suffixes whose prefixes are equal so far, and a pointer is the last slot of a
    suffix's bucket. Suffixes are initially bucketed by their first 8 bytes. Each bucket with two or
    more suffixes is then sorted by the pointers of the suffixes that start ``offset`` bytes later.
    Those pointers reflect all earlier refinement, so the offset doubles on each iteration.
    """
    sorted_depth = min(8, depth)
    keys = sliding_int64(data, ">u8").astype(np.uint64) >> (64 - 8 * sorted_depth)
    suffixes = np.argsort(keys)
    slots = np.arange(len(data))
    active_suffixes = suffixes
    keys = keys[suffixes]
    pointers = np.full(len(data) + depth, -1)
    while True:
        bucket_offsets = run_offsets(keys)
        sizes = np.diff(bucket_offsets)
        pointers[active_suffixes] = bucket_ends = np.repeat(
            slots[bucket_offsets[1:] - 1], sizes
        )
        unsorted = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if sorted_depth == depth or not len(unsorted):
            return suffixes, pointers[: len(data)]

        offset = min(sorted_depth, depth - sorted_depth)
        slots = slots[unsorted]
        active_suffixes = active_suffixes[unsorted]
        keys = (
            bucket_ends[unsorted] * (len(data) + 1) + pointers[offset:][active_suffixes]
        )
        order = np.argsort(keys, kind="stable")
        active_suffixes = active_suffixes[order]
        keys = keys[order]
        suffixes[slots] = active_suffixes
        sorted_depth += offset


def find_repeated_windows(
    rows: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of duplicate ``length``-byte windows."""
    counts = rows.lengths - length + 1
    starts = concat_ranges(rows.offsets[:-1], counts)
    row_ids = np.repeat(np.arange(len(rows)), counts)
    buckets = build_suffix_array(rows.values, length)[1][starts]
    is_repeated = np.bincount(buckets)[buckets] > 1
    starts = (starts - rows.offsets[row_ids])[is_repeated]
    row_ids = row_ids[is_repeated]
    runs = run_offsets(row_ids, starts - np.arange(len(starts)))
    return row_ids[runs[:-1]], starts[runs[:-1]], starts[runs[1:] - 1] + length
