"""Score texts with a causal self-attention language model over their subword ids.

The softmax is factored by class (Goodman, 2001), since a full-vocabulary softmax would cost a
thousand times more. The network predicts the next token's frequency class from a window of tokens.
The token's probability within its class is estimated from the corpus's bigram counts.

Training makes one pass over all training tokens, in phases. In each phase every task runs Adam on
its own windows, and Spark averages the resulting weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, cycle, islice, pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starkeep.llm.attention import Adam, AttentionNetwork, sliding_windows
from starkeep.llm.execution import ColumnBatches
from starkeep.llm.id_tables import IdBatches, IdTable
from starkeep.llm.ragged import Ragged, lengths_to_offsets

WINDOWS_PER_BATCH = 64
# Total pseudo-count for smoothing bigram counts, distributed by corpus unigram frequency.
SMOOTHING = 8.0


@dataclass(frozen=True)
class TrainingSchedule:
    """The share of documents and the learning rate for each training phase.

    Early phases are short, so that tasks learn common features before their weights diverge. A task
    with too few windows for ``least_steps`` optimizer steps cycles through them again.
    """

    shares: tuple[int, ...] = (1, 3, 12)
    rates: tuple[float, ...] = (0.005, 0.005, 0.003)
    least_steps: int = 200
    seed: int = 1


@dataclass(frozen=True)
class Alphabet:
    """Maps ids to frequency-ranked symbols and symbols to classes; the rarest ids share a symbol."""

    symbols: np.ndarray
    classes: np.ndarray

    def steps(self, ids: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's previous and current symbol. The end symbol precedes every text."""
        current = self.symbols[ids.values]
        return np.roll(current, 1), current


@dataclass(frozen=True)
class LanguageModel:
    """A class-factored language model whose size depends only on the network and tokenizer."""

    network: AttentionNetwork
    parameters: np.ndarray
    alphabet: Alphabet
    symbol_in_class: np.ndarray
    id_in_symbol: np.ndarray

    def log_probabilities(self, ids: Ragged, stride: int) -> Ragged:
        """Return each token's natural log probability. Every text must end with the end id."""
        previous, current = self.alphabet.steps(ids)
        positions, score_mask = sliding_windows(ids, self.network.window, stride)
        weights = self.network.weights(self.parameters)
        class_log_probs = np.zeros(positions.shape, np.float32)
        inputs = previous[positions]
        targets = self.alphabet.classes[current][positions]
        for context_len, window_mask in (
            (0, score_mask[:, 0]),
            (self.network.window - stride, ~score_mask[:, 0]),
        ):
            for (rows,) in _iter_minibatches(np.flatnonzero(window_mask)):
                batch = inputs[rows], targets[rows, context_len:]
                class_log_probs[rows, context_len:] = self.network.log_probabilities(
                    weights, *batch
                )
        symbol_log_probs = self.symbol_in_class.take(
            previous * self.network.symbols + current
        )
        return ids.holding(
            class_log_probs[score_mask]
            + symbol_log_probs
            + self.id_in_symbol[ids.values]
        )


def _iter_minibatches(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(arrays[0]), WINDOWS_PER_BATCH):
        yield tuple(array[start : start + WINDOWS_PER_BATCH] for array in arrays)


def _build_alphabet(counts: np.ndarray, network: AttentionNetwork) -> Alphabet:
    """Bin symbols into contiguous classes, each taking an equal share of the remaining mass."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    symbols = np.minimum(ranks, network.symbols - 1).astype(np.int32)
    cum_mass = np.append(0, np.bincount(symbols, counts, network.symbols).cumsum())
    classes = np.zeros(network.symbols, np.int32)
    start = 0
    for remaining_classes in range(network.classes, 1, -1):
        end = np.searchsorted(
            cum_mass,
            cum_mass[start] + (cum_mass[-1] - cum_mass[start]) / remaining_classes,
        )
        start = min(max(start + 1, end), network.symbols - remaining_classes + 1)
        classes[start:] += 1
    return Alphabet(symbols, classes)


def _count_steps(batches: IdBatches, alphabet: Alphabet) -> np.ndarray:
    num_symbols = len(alphabet.classes)
    counts = np.zeros(num_symbols * num_symbols, np.int64)
    for _, ids in batches:
        previous, current = alphabet.steps(ids)
        np.add.at(counts, previous * num_symbols + current, 1)
    return counts


def _within_class_log_probs(
    transitions: np.ndarray, symbol_counts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return each symbol's smoothed log probability given its class and the previous symbol."""
    log_probs = np.empty(transitions.shape, np.float32)
    for start, end in pairwise(lengths_to_offsets(np.bincount(classes))):
        smoothed = (
            transitions[:, start:end]
            + SMOOTHING * symbol_counts[start:end] / symbol_counts[start:end].sum()
        )
        log_probs[:, start:end] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return log_probs


def _train(
    batches: IdBatches, model: tuple, learning_rate: float, schedule: TrainingSchedule
) -> np.ndarray:
    """Train on one partition; return its weights scaled by its token count, then that count."""
    network, parameters, alphabet = model
    optimizer, rng = Adam(parameters.copy(), learning_rate), np.random.default_rng(
        schedule.seed
    )
    weights, num_tokens = network.weights(optimizer.parameters), 0

    def iter_shuffled_minibatches():
        nonlocal num_tokens
        for _, ids in batches:
            num_tokens += len(ids.values)
            previous, current = alphabet.steps(ids)
            positions, score_mask = sliding_windows(ids, network.window, network.window)
            positions = positions[order := rng.permutation(len(positions))]
            yield from _iter_minibatches(
                previous[positions],
                alphabet.classes[current][positions],
                score_mask[order],
            )

    minibatches = iter_shuffled_minibatches()
    initial_minibatches = list(islice(minibatches, schedule.least_steps))
    for batch in chain(
        islice(cycle(initial_minibatches), schedule.least_steps), minibatches
    ):
        optimizer.step(network.gradient(weights, *batch))
    return np.append(optimizer.parameters, 1) * num_tokens


def fit_language_model(
    training: IdTable,
    network: AttentionNetwork = AttentionNetwork(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Fit a model on every token of ``training``. Empty input gives an untrained model."""
    if not network.classes <= network.symbols <= training.id_count:
        raise ValueError(
            "a network needs no more classes than symbols, nor symbols than ids"
        )
    counts = training.counts() + 0.5
    num_symbols = network.symbols
    alphabet = _build_alphabet(counts, network)
    symbol_counts = np.bincount(alphabet.symbols, counts)
    transitions = training.total(
        _count_steps, num_symbols * num_symbols, alphabet
    ).reshape(num_symbols, num_symbols)

    parameters = network.initial(schedule.seed)
    bounds = lengths_to_offsets(schedule.shares).tolist()
    hash_bucket = pmod(xxhash64("doc_id"), lit(bounds[-1]))
    for (start, end), learning_rate in zip(
        pairwise(bounds), schedule.rates, strict=True
    ):
        phase_docs = training.where(hash_bucket.between(start, end - 1))
        model = network, parameters, alphabet
        weighted_sums = phase_docs.total(
            _train, len(parameters) + 1, model, learning_rate, schedule
        )
        if weighted_sums[-1]:
            parameters = (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)

    id_in_symbol = np.log(counts / symbol_counts[alphabet.symbols]).astype(np.float32)
    symbol_in_class = _within_class_log_probs(
        transitions, symbol_counts, alphabet.classes
    )
    return LanguageModel(network, parameters, alphabet, symbol_in_class, id_in_symbol)


def _score(batches: IdBatches, model: Broadcast, stride: int) -> ColumnBatches:
    for batch, ids in batches:
        log_probs = model.value.log_probabilities(ids, stride).sums(np.float64)
        yield batch["doc_id"], log_probs / np.log(10), ids.lengths, np.exp(
            -log_probs / ids.lengths
        )


def score_with_language_model(
    corpus: IdTable, model: LanguageModel, overlap: int = 8
) -> DataFrame:
    """Return each document's ``score`` (log10 probability), ``n_subwords`` and ``perplexity``.

    Every token is scored exactly once regardless of text length, with at least the preceding
    ``overlap`` tokens as context. A null or empty text is scored as just the end token. Rows with a
    null id are dropped, and repeated ids are deduplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 <= overlap < model.network.window:
        raise ValueError("the overlap must be shorter than the network's window")
    broadcast_model = corpus.rows.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, score double, n_subwords long, perplexity double"
    return corpus.map(_score, schema, broadcast_model, model.network.window - overlap)
