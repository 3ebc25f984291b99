import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starkeep.llm.attention import AttentionNetwork, sliding_windows
from starkeep.llm.id_tables import build_id_table
from starkeep.llm.lm_scoring import fit_language_model, score_with_language_model
from starkeep.llm.queries import BYTE_TOKENIZER_FILE
from starkeep.llm.ragged import Ragged
from starkeep.llm.tokens import get_tokenizer_path
from starkeep.llm.word_counts import word_count_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    reference_token_ids,
    make_edge_case_docs_df,
    generate_text,
)

SMALL_NETWORK = AttentionNetwork(symbols=7, classes=3, window=5, width=4, hidden=6)
COLOURS = ["red", "green", "blue", "black"]


def echoes(seed: int) -> str:
    """Generate text where each colour repeats two words later, which bigrams cannot predict."""
    return "".join(
        f" {c} is {c} and" for c in random.Random(seed).choices(COLOURS, k=50)
    )


def tokenize_docs(docs_df):
    return build_id_table(docs_df, get_tokenizer_path(BYTE_TOKENIZER_FILE))


def reference_scores(texts: list[str | None], is_training_doc) -> list[tuple]:
    tokenized_docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for n, tokens in enumerate(tokenized_docs)
        if is_training_doc(n)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    ]
    total = counts.total()
    return [
        (
            n,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(scores[n]),
        )
        for n, tokens in enumerate(tokenized_docs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    training_data = tokenize_docs(make_docs_df(spark, list(map(echoes, range(200)))))
    return fit_language_model(training_data, AttentionNetwork(symbols=64))


@given(st.lists(st.integers(1, 30), min_size=1), st.integers(1, 8))
def test_windows_score_every_token_once_with_context(lengths, stride):
    rows = Ragged.from_rows([[0] * length for length in lengths], np.int64)
    token_indices, score_mask = sliding_windows(rows, 8, stride)
    assert token_indices[score_mask].tolist() == list(range(sum(lengths)))
    context_lengths = np.nonzero(score_mask)[1]
    assert (np.minimum(rows.positions(), 8 - stride) <= context_lengths).all()
    assert (context_lengths <= rows.positions()).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_params = 5 * SMALL_NETWORK.initial(1).astype(float)
    inputs, targets, score_mask = (
        rng.integers(bound, size=(4, 5)) for bound in (7, 3, 2)
    )

    def loss(parameters: np.ndarray) -> float:
        return -(
            SMALL_NETWORK.log_probabilities(
                SMALL_NETWORK.weights(parameters), inputs, targets
            )
            * score_mask
        ).sum()

    numerical_gradient = [
        (loss(flat_params + step) - loss(flat_params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_params))
    ]
    gradient = SMALL_NETWORK.gradient(
        SMALL_NETWORK.weights(flat_params), inputs, targets, score_mask
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_attention_is_causal():
    inputs = np.array([[1, 2, 3, 4, 5], [1, 2, 6, 4, 5]])
    weights = SMALL_NETWORK.weights(5 * SMALL_NETWORK.initial(1))
    first, second = SMALL_NETWORK.log_probabilities(
        weights, inputs, np.zeros_like(inputs)
    )
    assert np.isclose(first, second).tolist() == [True, True, False, False, False]


def test_next_token_probabilities_sum_to_one(model):
    eos_id = len(model.id_in_symbol) - 1
    sequences = Ragged.from_rows(
        [[2266, token, eos_id] for token in range(eos_id + 1)], np.int64
    )
    log_probs = model.log_probabilities(sequences, stride=24).values[1::3]
    assert np.exp(log_probs.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_batched_scoring_matches_per_token_scoring(model):
    ids = np.array(
        [
            *reference_token_ids(BYTE_TOKENIZER_FILE, [echoes(1)])[0],
            len(model.id_in_symbol) - 1,
        ]
    )
    sequence = Ragged.from_rows([ids], np.int64)
    network = model.network
    inputs, targets = (
        np.pad(symbols, (0, 32)) for symbols in model.alphabet.steps(sequence)
    )
    for position, actual in enumerate(
        model.log_probabilities(sequence, stride=24).values
    ):
        start = max(position - 8, 0) // 24 * 24
        window = (
            inputs[None, start : start + 32],
            model.alphabet.classes[targets[None, start:][:, :32]],
        )
        class_log_probs = network.log_probabilities(
            network.weights(model.parameters), *window
        )[0]
        in_class_log_prob = (
            model.symbol_in_class[inputs[position], targets[position]]
            + model.id_in_symbol[ids[position]]
        )
        assert actual == pytest.approx(
            class_log_probs[position - start] + in_class_log_prob, abs=1e-4
        )


def test_attention_outperforms_bigram_baseline(spark, model):
    held_out = tokenize_docs(make_docs_df(spark, list(map(echoes, range(500, 510)))))
    max_perplexity = (
        score_with_language_model(held_out, model)
        .select(F.max("perplexity"))
        .first()[0]
    )
    optimal_perplexity = 4 ** (1 / 4)
    bigram_perplexity = 64 ** (1 / 4)
    assert optimal_perplexity < max_perplexity < 0.65 * bigram_perplexity


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    texts = [echoes(1), echoes(1), *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    rows = collect_sorted(
        score_with_language_model(
            tokenize_docs(make_edge_case_docs_df(spark, texts)), model
        )
    )
    expected = [len(ids) + 1 for ids in reference_token_ids(BYTE_TOKENIZER_FILE, texts)]
    assert [row.n_subwords for row in rows] == expected
    assert all(-np.inf < row.score < 0 for row in rows)
    assert (rows[0].score, rows[2].score) == pytest.approx(
        (rows[1].score, rows[3].score)
    )


def test_plain_mode_normalizes_only_ascii_case_and_whitespace(spark):
    docs_df = make_docs_df(
        spark, ["  The\n\tEnd É ", "the end É", "the end é", " \n", None]
    )
    table = build_id_table(
        docs_df, get_tokenizer_path(BYTE_TOKENIZER_FILE), end_id=0, plain=True
    )
    ids = [row.ids for row in collect_sorted(table.rows)]
    assert ids[0] == ids[1] != ids[2] and ids[3] == ids[4] == bytes(2)


@pytest.mark.parametrize("common_words", [0, 30, 1 << 20])
def test_word_count_scores_match_brute_force(spark, common_words):
    texts = [
        "A a É",
        "a é",
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(n, n) for n in range(50)),
    ]
    docs_df = make_edge_case_docs_df(spark, texts)
    scores_df = word_count_scores(
        docs_df, docs_df.where("doc_id % 3 <> 1"), common_words
    )
    assert collect_sorted(scores_df) == reference_scores(texts, lambda n: n % 3 != 1)


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    empty_df = make_docs_df(spark, [])
    single_doc_df = make_docs_df(spark, ["a"])
    untrained_model = fit_language_model(tokenize_docs(empty_df))
    assert (
        score_with_language_model(tokenize_docs(empty_df), untrained_model).collect()
        == []
    )
    assert (
        -np.inf
        < score_with_language_model(tokenize_docs(single_doc_df), untrained_model)
        .first()
        .score
        < 0
    )
    assert word_count_scores(empty_df, empty_df).collect() == []
    assert word_count_scores(single_doc_df, empty_df).collect() == [(0, 2, 0, 0, 0.0)]
