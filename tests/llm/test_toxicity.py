import numpy as np
import pytest

from starkeep.llm.kneser_ney import ClassBigramModels, bigrams, pool_bigram_counts
from starkeep.llm.ragged import Ragged
from starkeep.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    make_edge_case_docs_df,
    generate_text,
)


def insulting(seed: int) -> str:
    """Generate text containing made-up insults, including one variant unique to this seed."""
    insults = ["grobnak", "Snurfle!", f"grob{seed}"]
    return " ".join(
        f"{generate_text(1000 * i + seed, 20)} {word}" for i, word in enumerate(insults)
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def fit_model(spark, non_toxic_texts: list[str], toxic_texts: list[str], **options):
    labels = [
        *enumerate([0] * len(non_toxic_texts) + [1] * len(toxic_texts)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    docs_df = make_edge_case_docs_df(spark, non_toxic_texts + toxic_texts)
    return fit_toxicity(
        docs_df, make_labels_df(spark, labels), TrainingConfig(**options)
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in collect_sorted(
            score_toxicity(make_edge_case_docs_df(spark, texts), model)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark,
        [generate_text(n, 60) for n in range(150)],
        list(map(insulting, range(200, 240))),
    )


def probabilities(models: ClassBigramModels, vocab_size: int) -> np.ndarray:
    all_bigrams = Ragged(
        np.arange(vocab_size * vocab_size), np.arange(vocab_size * vocab_size + 1)
    )
    return np.exp(models.log_likelihoods(all_bigrams)).reshape(
        2, vocab_size, vocab_size
    )


def test_kneser_ney_matches_hand_computed_probabilities():
    assert bigrams(Ragged.from_rows([[1, 2], []], np.int64), 3).values.tolist() == [
        1,
        5,
        6,
        0,
    ]
    counts = np.array([[2, 2, 0, 0], [1, 0, 1, 1]])
    probs = probabilities(
        ClassBigramModels(np.array([1, 3, 5, 6]), counts, size=3, discount=0.5), 3
    )
    shared_backoff_prob = 0.5 / 4 + 1.5 / 4 / 3
    assert probs[0, 1, 2] == pytest.approx(0.5 / 2 * (1 / 2 * shared_backoff_prob))
    assert probs[1, 1, 2] == pytest.approx(
        0.5 + 0.5 * (0.5 / 3 + 1.5 / 3 * shared_backoff_prob)
    )
    assert probs.sum(axis=2) == pytest.approx(1)


def test_pooling_keeps_class_differences_only_for_flagged_bigrams():
    counts = pool_bigram_counts(
        np.array([[6, 0], [1, 1]]), separate=np.array([False, True])
    )
    assert counts.tolist() == [[7, 0], [7, 4]]


def test_classifies_unseen_texts(spark, model):
    scores = score_texts(
        spark, model, [*(generate_text(n, 80) for n in range(500, 520)), insulting(600)]
    )
    assert max(scores[:-1]) < 0.1 and scores[-1] > 0.9


def test_unseen_word_form_falls_back_to_stem(spark, model):
    assert (
        score_texts(
            spark, model, [f"{generate_text(700, 9)} GROBNISH, so very grobnoid"]
        )[0]
        > 0.7
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    text_with_toxic_suffix = generate_text(1, 200_000) + f" {insulting(2)}" * 12_000
    scores = score_texts(
        spark,
        model,
        [*EDGE_CASE_TEXTS, generate_text(1, 200_000), text_with_toxic_suffix],
    )
    assert all(0 <= score < 0.5 for score in scores[:-1]) and scores[-1] > 0.7
    assert scores[0] == scores[1] == scores[2]


def test_learns_toxic_phrase_of_benign_words_from_sample(spark):
    non_toxic_texts = [
        f"{generate_text(n, 9)} off you go {generate_text(n + 900, 9)} buzz"
        for n in range(200)
    ]
    toxic_texts = [
        f"{generate_text(n, 9)} go buzz off {generate_text(n + 900, 9)} you"
        for n in range(200, 240)
    ]
    model = fit_model(spark, non_toxic_texts, toxic_texts, documents_per_class=60)
    toxic_score, non_toxic_score = score_texts(
        spark, model, ["now go buzz off now you", "now off you go now buzz"]
    )
    assert toxic_score > 0.7 and non_toxic_score < 0.3


@pytest.mark.parametrize(("ordinary", "share"), [([], 0.5), (["a", "b"], 0.25)])
def test_scores_equal_prior_without_toxic_examples(spark, ordinary, share):
    assert score_texts(
        spark, fit_model(spark, ordinary, []), [None, "a"]
    ) == pytest.approx([share] * 2)


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []
