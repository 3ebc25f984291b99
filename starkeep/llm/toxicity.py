"""Toxicity classifier based on the likelihood ratio of two Kneser-Ney language models.

The toxic and non-toxic models share one vocabulary: the most frequent words, plus discriminative
words and stems that are far more frequent in toxic texts. An out-of-vocabulary word falls back to
its stem, then to a single rare-word token. Only discriminative n-grams keep per-class counts; the
rest are pooled across classes so that noise from rare n-grams does not dominate the signal. A
logistic regression fitted on out-of-fold predictions calibrates the per-word log-likelihood ratio
into a probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    map_batches,
    ship_package,
    slice_batches,
    store,
)
from starkeep.llm.inputs import deduplicate_documents, get_document_texts
from starkeep.llm.kneser_ney import ClassBigramModels, bigrams, pool_bigram_counts
from starkeep.llm.ragged import Ragged
from starkeep.llm.words import split_words
from starkeep.operators.grouping import broadcast_if_small
from starkeep.sources.scratch import temporary_steps

RARE, FIRST_TERM = 1, 2
CLASSES = ("ordinary", "toxic")
NUM_FOLDS = 3
# Bytes of text per slice. Each distinct word is normalised only once per slice.
NORMALISE_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The two vocabulary limits bound the model size for any corpus.

    Attributes:
        documents_per_class: Classes with more labelled documents are downsampled to about this size.
        least_evidence: Minimum log-likelihood ratio statistic (G-test) for an n-gram to be
            discriminative. The default corresponds to p = 0.001.
        least_lift: Ratio of toxic to non-toxic frequency that a discriminative n-gram must exceed.
        neutral_words: Smoothing term added to each text's length to damp the scores of short texts.
    """

    documents_per_class: int = 200_000
    common_terms: int = 256
    telling_terms: int = 2048
    least_evidence: float = 10.83
    least_lift: float = 4.0
    stem_length: int = 4
    discount: float = 0.75
    neutral_words: int = 30


def _extract_terms(
    texts: pa.Array, stem_length: int
) -> tuple[pa.Array, pa.Array, Ragged]:
    """Return the distinct lowercase alphanumeric terms, their stems, and each text's term indices."""
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), r"[^\pL\pM\pN]+", " "
    )
    tokens, token_offsets = split_words(normalised)
    terms = tokens.dictionary_encode()
    stems = pc.utf8_replace_slice(terms.dictionary, stem_length, 1 << 30, "*")
    indices = Ragged(terms.indices.to_numpy(), token_offsets)
    return (
        terms.dictionary,
        stems,
        indices.take(words.indices.to_numpy()).merged(offsets),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary ``terms`` ordered by id. The first ``telling`` terms are the discriminative ones."""

    terms: pa.Array
    telling: int
    stem_length: int

    def __len__(self) -> int:
        return FIRST_TERM + len(self.terms)

    def bigrams(self, texts: pa.Array) -> Ragged:
        terms, stems, indices = _extract_terms(texts, self.stem_length)
        positions = pc.coalesce(
            pc.index_in(terms, self.terms), pc.index_in(stems, self.terms)
        )
        ids = pc.add(positions, FIRST_TERM).fill_null(RARE).to_numpy().astype(np.int64)
        return bigrams(indices.holding(ids[indices.values]), len(self))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    models: ClassBigramModels
    neutral_words: int
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, bigram_ids: Ragged) -> np.ndarray:
        """Return the per-word log-likelihood ratio of toxic to non-toxic, or 0 for a text with no words."""
        ordinary, toxic = self.models.log_likelihoods(bigram_ids)
        return (
            (toxic - ordinary)
            * (bigram_ids.lengths > 1)
            / (bigram_ids.lengths + self.neutral_words)
        )

    def score(self, spark: SparkSession, text_col: str) -> Column:
        """Return the probability that each full text is toxic. Null texts are treated as empty."""
        ship_package(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts.fill_null("")})
            chunks = slice_batches([batch], "text", NORMALISE_SLICE_BYTES)
            margins = [
                self.margins(self.vocabulary.bigrams(chunk["text"])) for chunk in chunks
            ]
            return pa.array(
                _sigmoid(self.slope * np.concatenate([[], *margins]) + self.intercept)
            )

        return toxicity(text_col)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    """Sample labelled documents by class and return distinct ``text``, ``toxic`` and ``fold`` rows."""
    valid_labels = labels.where(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    class_sizes = valid_labels.select(
        count_if(col("toxic") == 0), count_if(col("toxic") == 1)
    ).first()
    class_size = lit([max(1, count) for count in class_sizes])[col("toxic")]
    sample = valid_labels.where(pmod(xxhash64("doc_id"), class_size) < docs_per_class)
    expected_rows = sum(min(count, docs_per_class) for count in class_sizes)
    labelled_df = get_document_texts(docs).join(
        broadcast_if_small(sample, expected_rows), "doc_id"
    )
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS))
    return labelled_df.select("text", "toxic").distinct().withColumn("fold", fold)


def _count_values_per_row(
    rows: Ragged, num_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, value, count) arrays. All values must be less than ``num_values``."""
    keys, counts = np.unique(
        rows.owners() * num_values + rows.values, return_counts=True
    )
    return *np.divmod(keys, max(num_values, 1)), counts


def _association_score(class_sizes: list[int], min_lift: float) -> Column:
    """Return the G-test statistic of the ``ordinary`` and ``toxic`` document frequencies.

    The score is 0 unless the lift exceeds ``min_lift``.
    """

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    pooled_rate = (col("ordinary") + col("toxic")) / max(1, sum(class_sizes))
    statistic = sum(
        g_test_term(col(name), size * pooled_rate)
        + g_test_term(size - col(name), size * (1 - pooled_rate))
        for name, size in zip(CLASSES, class_sizes, strict=True)
    )
    exceeds_min_lift = (
        col("toxic") * class_sizes[0] > min_lift * col("ordinary") * class_sizes[1]
    )
    return when(exceeds_min_lift, statistic).otherwise(0)


def _count_terms(batches: Batches, stem_length: int) -> ColumnBatches:
    for batch in slice_batches(batches, "text", NORMALISE_SLICE_BYTES):
        terms, stems, indices = _extract_terms(batch["text"], stem_length)
        for encoded in (terms.dictionary_encode(), stems.dictionary_encode()):
            size = len(encoded.dictionary)
            row_indices, term_ids, _ = _count_values_per_row(
                indices.holding(encoded.indices.to_numpy()[indices.values]), size
            )
            counts = np.bincount(
                2 * term_ids + batch["toxic"].to_numpy()[row_indices],
                minlength=2 * size,
            )
            yield encoded.dictionary, counts[::2], counts[1::2]


def _build_vocabulary(
    train_df: DataFrame, class_sizes: list[int], config: TrainingConfig
) -> Vocabulary:
    schema = "term string, ordinary long, toxic long"
    partial_counts = map_batches(train_df, _count_terms, schema, config.stem_length)
    doc_freq = col("ordinary") + col("toxic")
    association = _association_score(class_sizes, config.least_lift)
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )
    counts = store(counts.where(doc_freq > 1))

    def collect_top_terms(terms_df: DataFrame, score: Column, limit: int) -> pa.Array:
        return (
            terms_df.orderBy(score.desc(), "term")
            .limit(limit)
            .toArrow()["term"]
            .combine_chunks()
        )

    discriminative = counts.where(association >= config.least_evidence)
    discriminative = collect_top_terms(
        discriminative, association, config.telling_terms
    )
    common = collect_top_terms(
        counts.where(~col("term").endswith("*")), doc_freq, config.common_terms
    )
    terms = pa.concat_arrays([discriminative, common]).unique()
    return Vocabulary(terms, len(discriminative), config.stem_length)


def _count_bigrams(batches: Batches, vocabulary: Vocabulary) -> ColumnBatches:
    for batch in slice_batches(batches, "text", NORMALISE_SLICE_BYTES):
        row_indices, bigram_ids, counts = _count_values_per_row(
            vocabulary.bigrams(batch["text"]), len(vocabulary) ** 2
        )
        fold_class_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        keys, inverse = np.unique(
            bigram_ids * 2 * NUM_FOLDS + fold_class_ids[row_indices],
            return_inverse=True,
        )
        yield *np.divmod(keys, 2 * NUM_FOLDS), np.bincount(
            inverse, counts
        ), np.bincount(inverse)


def _collect_bigram_counts(
    train_df: DataFrame, vocabulary: Vocabulary, is_discriminative: Column
):
    """Collect the sorted observed bigram ids, a discriminative mask, and counts by fold and class."""
    schema = "pair long, part int, n double, texts long"
    fold_class_counts = (
        expr(f"sum(if(part = {part}, n, 0))") for part in range(2 * NUM_FOLDS)
    )
    class_doc_freqs = (
        expr(f"sum(if(part % 2 = {label}, texts, 0)) AS {name}")
        for label, name in enumerate(CLASSES)
    )
    totals = (
        map_batches(train_df, _count_bigrams, schema, vocabulary)
        .groupBy("pair")
        .agg(array(*fold_class_counts).alias("counts"), *class_doc_freqs)
        .select("pair", is_discriminative.alias("telling"), "counts")
        .toArrow()
        .sort_by("pair")
    )
    bigram_ids = totals["pair"].to_numpy()
    discriminative_ids = FIRST_TERM + np.arange(vocabulary.telling)
    has_discriminative_term = np.isin(
        np.divmod(bigram_ids, len(vocabulary)), discriminative_ids
    ).any(axis=0)
    counts = (
        pc.list_flatten(totals["counts"])
        .to_numpy()
        .reshape(len(bigram_ids), NUM_FOLDS, 2)
    )
    return (
        bigram_ids,
        has_discriminative_term | totals["telling"].to_numpy(),
        counts.transpose(1, 2, 0),
    )


def _unseen_margins(
    batches: Batches, fold_models: list[ToxicityModel]
) -> ColumnBatches:
    for batch in slice_batches(batches, "text", NORMALISE_SLICE_BYTES):
        bigram_ids = fold_models[0].vocabulary.bigrams(batch["text"])
        for fold, model in enumerate(fold_models):
            held_out = np.flatnonzero(batch["fold"].to_numpy() == fold)
            yield model.margins(bigram_ids.take(held_out)), batch["toxic"].take(
                held_out
            )


def _calibrate(margins: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression on binned margins and return its slope and intercept.

    Uses Newton's method with weak L2 regularisation.
    """
    bins = margins.groupBy(F.round("margin", 3), "toxic").count().toArrow()
    margin, toxic, weight = (column.to_numpy() for column in bins.columns)
    order = np.lexsort((margin, toxic))
    features = np.column_stack([margin, np.ones(len(margin))])[order]
    toxic = toxic[order]
    weight = weight[order]
    ridge = np.diag([0.001, 0.001])
    coef = np.zeros(2)
    for _ in range(100):
        prob = _sigmoid(features @ coef)
        hessian = (features.T * weight * prob * (1 - prob)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (weight * (toxic - prob)) - ridge @ coef
        )
        coef += step / max(1, np.abs(step).max() / 5)
    return float(coef[0]), float(coef[1])


@temporary_steps()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels are ignored, conflicting labels for a document resolve to toxic, and identical texts
    are deduplicated. If either class is empty or the model cannot distinguish the classes, it
    predicts the smoothed fraction of toxic texts for every input.
    """
    train_df = store(_sample_training_texts(docs, labels, config.documents_per_class))
    class_sizes = list(
        train_df.select(*(count_if(col("toxic") == label) for label in (0, 1))).first()
    )
    vocabulary = _build_vocabulary(train_df, class_sizes, config)
    is_discriminative = (
        _association_score(class_sizes, config.least_lift) >= config.least_evidence
    )
    bigram_ids, discriminative_mask, counts = _collect_bigram_counts(
        train_df, vocabulary, is_discriminative
    )

    def build_model(class_counts: np.ndarray) -> ToxicityModel:
        models = ClassBigramModels(
            bigram_ids,
            pool_bigram_counts(class_counts, discriminative_mask),
            len(vocabulary),
            config.discount,
        )
        return ToxicityModel(vocabulary, models, config.neutral_words)

    total_counts = counts.sum(axis=0)
    fold_models = [build_model(total_counts - fold_counts) for fold_counts in counts]
    margins = map_batches(
        train_df, _unseen_margins, "margin double, toxic int", fold_models
    )
    slope, intercept = _calibrate(margins)
    if slope <= 0 or not all(class_sizes):
        slope = 0.0
        intercept = float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
    return replace(build_model(total_counts), slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a toxicity ``score`` between 0 and 1 for each document, based only on its text.

    A text with no words gets the baseline (zero-margin) score. Rows with a null id are dropped, and
    rows are deduplicated by id. Texts are never truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    return get_document_texts(docs).select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return deduplicate_documents(docs).where(
        model.score(docs.sparkSession, "text") < threshold
    )
