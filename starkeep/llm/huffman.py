"""A canonical, length-limited Huffman code over token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from starkeep.llm.tokens import TOKEN_ID_DTYPE
from starkeep.llm.words import sliding_int64

# Bounds the decoding table, which has one entry per bit string of the longest code length.
MAX_CODE_LENGTH = 24


def limited_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_length`` bits using package-merge.

    Each level merges the symbols with packages (pairs) from the level below. The ``2n - 2``
    lowest-weight items of the top level are selected, and a symbol's code length is the number of
    levels at which it is selected.
    """
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(counts) > 1 << max_length:
        raise ValueError(
            f"{len(counts)} ids have no code of {max_length} (1 to {MAX_CODE_LENGTH}) bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_length):
        weights = np.concatenate([counts[order], packages])
        merge_order = np.argsort(weights, kind="stable")
        levels.append(merge_order < len(counts))
        packages = (
            weights[merge_order[: len(merge_order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[order[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code, with codewords assigned by length, then id.

    The code lengths therefore determine the codewords. Each row of ids is encoded most significant
    bit first and padded to a byte boundary. A checkpoint records the bit offset of every
    ``block_size``-th id, so decoding can start at any block.
    """

    ids: np.ndarray
    lengths: np.ndarray
    block_size: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, code lengths and decoding table entry counts, in canonical order."""
        order = np.lexsort((self.ids, self.lengths))
        lengths = self.lengths[order].astype(np.int64)
        return self.ids[order], lengths, 1 << (self._width - lengths)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding table mapping each id to its codeword (left-aligned in 64 bits) and length."""
        ids, lengths, entry_counts = self._canonical
        codewords = np.zeros(ids.max() + 1, np.uint64)
        code_lengths = np.zeros(ids.max() + 1, np.int64)
        codewords[ids] = lengths_to_offsets(entry_counts)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        code_lengths[ids] = lengths
        return codewords, code_lengths

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table mapping each bit string to the id and length of its leading codeword."""
        ids, lengths, entry_counts = self._canonical
        return np.repeat(ids.astype(TOKEN_ID_DTYPE), entry_counts), np.repeat(
            lengths.astype(np.uint8), entry_counts
        )

    def _blocks(self, counts: np.ndarray) -> Ragged:
        """Return the start index of each block, given the number of ids in each row."""
        block_counts = -(-counts // self.block_size)
        return Ragged(
            concat_ranges(np.zeros_like(block_counts), block_counts) * self.block_size,
            lengths_to_offsets(block_counts),
        )

    def encode(self, rows: Ragged) -> tuple[Ragged, Ragged]:
        """Encode non-empty rows of ids and return their bytes and checkpoints."""
        codewords, code_lengths = (column[rows.values] for column in self._by_id)
        code_lengths[rows.offsets[1:] - 1] += -rows.holding(code_lengths).sums() % 8
        bit_offsets = lengths_to_offsets(code_lengths)

        # A codeword starts in one 32-bit word and may overflow into the next.
        codewords >>= (bit_offsets[:-1] & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            codewords, run_offsets(bit_offsets[:-1] >> 5)[:-1]
        )
        packed_words = np.append(word_pairs >> 32, np.uint64(0))
        packed_words[1:] |= word_pairs & 0xFFFFFFFF
        row_starts = bit_offsets[rows.offsets]
        data = Ragged(
            packed_words.astype(">u4").view(np.uint8)[: row_starts[-1] // 8],
            row_starts // 8,
        )

        blocks = self._blocks(rows.lengths)
        row_indices = blocks.owners()
        return data, blocks.holding(
            bit_offsets[rows.offsets[row_indices] + blocks.values]
            - row_starts[row_indices]
        )

    def decode(self, data: Ragged, checkpoints: Ragged, counts: np.ndarray) -> Ragged:
        """Decode ``counts`` ids per row from its first checkpoint, vectorized across blocks."""
        ids, lengths = self._table
        blocks = self._blocks(counts)
        row_indices = blocks.owners()
        block_sizes = np.minimum(counts[row_indices] - blocks.values, self.block_size)
        lookahead = sliding_int64(data.values, ">u8").astype(np.uint64)
        bit_offsets = 8 * data.offsets[row_indices] + checkpoints.values
        decoded = np.empty(
            (block_sizes.max(initial=0), len(bit_offsets)), TOKEN_ID_DTYPE
        )
        for step_ids in decoded:
            window = lookahead.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).view(np.uint64)
            table_indices = (window >> (64 - self._width)).view(np.int64)
            step_ids[:] = ids[table_indices]
            bit_offsets += lengths[table_indices]
        return Ragged(
            decoded.T[np.arange(len(decoded)) < block_sizes[:, None]],
            lengths_to_offsets(counts),
        )
