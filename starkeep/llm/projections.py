"""Random-hyperplane LSH for vectors (Charikar, 2002), organized into multiple sort passes."""

from dataclasses import dataclass
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np

# Number of hash bits in the sort key of each pass.
KEY_BITS = 48


@dataclass(frozen=True)
class Passes:
    """Multi-pass LSH configuration; each pass sorts by a slice of a vector's sign-bit sketch.

    Each sort key starts with a prefix of ``lead_bits`` bits that no other pass uses as its prefix.
    Vectors with equal prefixes form a contiguous bucket in that pass's sort order, and a pair is
    assigned to the first pass in which it shares a bucket.
    """

    count: int
    lead_bits: int
    sketch_bits: int
    max_hamming: int
    seed: int = 1

    @classmethod
    def planned(
        cls, threshold: float, num_buckets: float, miss_rate: float
    ) -> "Passes":
        """Plan enough passes that a similar pair shares no bucket with chance ``miss_rate``."""
        flip_prob = max(acos(threshold) / pi, 1e-3)
        lead_bits = min(ceil(log2(max(num_buckets, 2))), KEY_BITS)
        num_passes = ceil(log(miss_rate) / log(1 - (1 - flip_prob) ** lead_bits))
        num_bits = 64 * max(4, ceil(num_passes * lead_bits / 64))
        # By Bernstein's inequality, a similar pair exceeds this Hamming distance limit with
        # probability at most miss_rate.
        log_term = -log(miss_rate) / 3
        margin = log_term + sqrt(
            log_term**2 + 6 * log_term * num_bits * flip_prob * (1 - flip_prob)
        )
        return cls(num_passes, lead_bits, num_bits, int(num_bits * flip_prob + margin))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1], self.sketch_bits)
        )
        return np.packbits(vectors @ planes > 0, axis=1)

    def keys(self, sketches: np.ndarray, num_bits: int = KEY_BITS) -> np.ndarray:
        """Return the first ``num_bits`` sort key bits as an integer, per sketch and pass."""
        bits = np.unpackbits(sketches, axis=1)
        key_starts = self.lead_bits * np.arange(self.count)
        keys = np.zeros((len(sketches), self.count), np.int64)
        for bit_index in range(num_bits):
            keys += keys + bits.take(key_starts + bit_index, axis=1, mode="wrap")
        return keys

    def meetings(
        self, sketches, labels, pass_ids, split: int
    ) -> tuple[np.ndarray, ...]:
        """Find candidate row pairs between two windows, the second of which starts at ``split``.

        If there is no second window, the first is compared with itself. Pairs assigned to another
        pass are skipped. Returns the two row indices of each pair, and a flag marking pairs that
        share no bucket and so are not assigned to any pass.
        """
        words = sketches.view(np.uint64)
        right_start = split % len(sketches)
        distances = np.zeros((split, len(sketches) - right_start), np.uint16)
        for word in words.T.copy():
            distances += np.bitwise_count(word[:split, None] ^ word[right_start:])
        a, b = np.nonzero(distances <= self.max_hamming)
        b += right_start
        is_eligible = (a < b) & (labels[a] == labels[b]) & (pass_ids[a] == pass_ids[b])
        a, b = a[is_eligible], b[is_eligible]
        if not len(a):
            return a, b, np.empty(0, bool)
        prefixes = self.keys(sketches, self.lead_bits)
        same_bucket = prefixes[a] == prefixes[b]
        is_unassigned = ~same_bucket.any(axis=1)
        is_candidate = is_unassigned | (same_bucket.argmax(axis=1) == pass_ids[a])
        return a[is_candidate], b[is_candidate], is_unassigned[is_candidate]
