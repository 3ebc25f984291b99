"""Vectorised word tokenization and hashing for batches of text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_int64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the 8-byte window at each byte offset as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def normalize_words(texts: pa.Array) -> pa.Array:
    """ASCII-lowercase each text and rejoin its words with a single space before each word."""
    words, offsets = split_words(pc.ascii_lower(texts))
    prefixed_words = Ragged.from_binary(pc.binary_replace_slice(words, 0, 0, " "))
    return prefixed_words.merged(offsets).to_binary().view(pa.large_string())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Strings must be non-empty."""
    data = Ragged.from_binary(strings)
    blocks = sliding_int64(data.values)
    starts = data.offsets[:-1]
    lengths = data.lengths

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (blocks[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_indices] - 1) // 8
    row_indices = np.repeat(long_indices, num_tail_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(num_tail_blocks), num_tail_blocks)
    tail_hashes = hash_blocks(
        starts[row_indices] + byte_offsets, lengths[row_indices] - byte_offsets
    )
    hashes[long_indices] += Ragged(
        mix64(tail_hashes), lengths_to_offsets(num_tail_blocks)
    ).sums()
    return hashes


def word_hashes(texts: pa.Array) -> Ragged:
    """Return the 64-bit hashes of the words in each text."""
    words, offsets = split_words(texts)
    return Ragged(hash_strings(words), offsets)


def digest_rows(rows: Ragged) -> list[bytes]:
    """Return a 128-bit digest of each row, wide enough that collisions are negligible."""
    data = memoryview(np.ascontiguousarray(rows.values))
    return [
        xxh3_128_digest(data[start:end])
        for start, end in pairwise(rows.offsets.tolist())
    ]
