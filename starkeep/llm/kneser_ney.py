"""Two interpolated Kneser-Ney bigram models with a shared backoff distribution."""

import numpy as np

from starkeep.llm.ragged import Ragged

BOUNDARY_ID = 0


def bigrams(ids: Ragged, size: int) -> Ragged:
    """Encode each text's bigrams as ``prev_id * size + next_id``, with boundaries at both ends."""
    terminated = ids.ended_with(BOUNDARY_ID)
    return terminated.holding(np.roll(terminated.values, 1) * size + terminated.values)


def pool_bigram_counts(counts: np.ndarray, separate: np.ndarray) -> np.ndarray:
    """Pool bigram counts across both classes, except where ``separate`` is set.

    Those bigrams keep their per-class counts, scaled to the size of the combined corpus.
    """
    scales = counts.sum() / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.where(separate, counts * scales, counts.sum(axis=0))


def _discount_counts(
    counts: np.ndarray, contexts: np.ndarray, size: int, discount: float
):
    """Return the discounted probability of each count and the backoff weight of each context."""
    totals = np.bincount(contexts, counts, size)
    reserved_mass = discount * np.bincount(contexts, counts > 0, size)
    discounted_probs = (
        np.maximum(counts - discount, 0) / np.maximum(totals, 1)[contexts]
    )
    return discounted_probs, np.where(
        totals > 0, reserved_mass / np.maximum(totals, 1), 1
    )


class ClassBigramModels:
    """Bigram language models for class 0 and class 1.

    A bigram backs off to the continuation count of its second token (the number of distinct
    contexts it follows) within the class, then to the continuation count across both classes, and
    finally to the uniform distribution.

    Args:
        bigram_ids: All observed bigrams, sorted.
        counts: Bigram counts, with one row per class and one column per bigram.
    """

    def __init__(
        self, bigram_ids: np.ndarray, counts: np.ndarray, size: int, discount: float
    ):
        prev_ids, next_ids = np.divmod(bigram_ids, size)

        def compute_continuation_probs(
            is_seen: np.ndarray, lower_order_probs: np.ndarray | float
        ) -> np.ndarray:
            continuation_counts = np.bincount(next_ids, is_seen, size)
            discounted_probs, backoff = _discount_counts(
                continuation_counts, np.zeros(size, np.int64), 1, discount
            )
            return discounted_probs + backoff * lower_order_probs

        shared_probs = compute_continuation_probs(counts.sum(axis=0) > 0, 1 / size)
        unigram_probs = np.array(
            [
                compute_continuation_probs(class_counts > 0, shared_probs)
                for class_counts in counts
            ]
        )
        class_estimates = [
            _discount_counts(class_counts, prev_ids, size, discount)
            for class_counts in counts
        ]
        discounted_probs, backoffs = map(np.array, zip(*class_estimates, strict=True))
        seen_probs = (
            discounted_probs + backoffs[:, prev_ids] * unigram_probs[:, next_ids]
        )
        self._size = size
        self._pairs = np.append(bigram_ids, size * size)
        self._seen = np.log(np.pad(seen_probs, ((0, 0), (0, 1)), constant_values=1))
        self._backoffs = np.log(backoffs)
        self._unigrams = np.log(unigram_probs)

    def log_likelihoods(self, bigram_ids: Ragged) -> np.ndarray:
        """Return the natural log-likelihood of each text, with one row per class."""
        indices = np.searchsorted(self._pairs, bigram_ids.values)
        log_probs = self._seen.take(indices, axis=1)
        unseen = np.flatnonzero(self._pairs[indices] != bigram_ids.values)
        prev_ids, next_ids = np.divmod(bigram_ids.values[unseen], self._size)
        log_probs[:, unseen] = self._backoffs[:, prev_ids] + self._unigrams[:, next_ids]
        return np.array(
            [
                bigram_ids.holding(class_log_probs).sums()
                for class_log_probs in log_probs
            ]
        )
