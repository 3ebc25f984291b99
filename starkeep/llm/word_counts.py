"""Unigram scoring of texts, used as a baseline for language models.

The most frequent words, up to a configurable limit, are broadcast and looked up within each task.
Only the remaining words are joined to the counts table, which keeps the join small and avoids skew.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, size

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    map_batches,
    slice_batches,
    store,
    stored,
)
from starkeep.llm.inputs import get_document_texts
from starkeep.llm.ragged import Ragged
from starkeep.llm.words import word_hashes

# Number of tokens each task buffers and pre-aggregates before emitting counts to the shuffle.
COUNT_BUFFER_SIZE = 1 << 22
END_TOKEN = 0
SMOOTHING_PRIOR = 0.5


def _tokenize(texts: pa.Array) -> Ragged:
    words = word_hashes(pc.ascii_lower(texts))
    return words.holding(words.values.view(np.int64)).ended_with(END_TOKEN)


def _count_words(batches: Batches) -> ColumnBatches:
    buffer = [np.empty(0, np.int64)]
    for batch in slice_batches(batches, "text"):
        if sum(map(len, buffer)) >= COUNT_BUFFER_SIZE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
        buffer.append(_tokenize(batch["text"]).values)
    yield np.unique(np.concatenate(buffer), return_counts=True)


def _score_common_words(batches: Batches, broadcast_counts: Broadcast) -> ColumnBatches:
    words, counts = broadcast_counts.value
    index = pd.Index(words)
    log_counts = np.append(np.log10(counts + SMOOTHING_PRIOR), 0)
    for batch in slice_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        positions = index.get_indexer(tokens.values)
        rare_tokens = tokens.where(positions < 0)
        yield batch["doc_id"], tokens.lengths, tokens.holding(
            log_counts[positions]
        ).sums(), rare_tokens.to_list()


@stored
def word_count_scores(
    docs: DataFrame, train_docs: DataFrame, max_common_words: int = 1 << 20
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each document.

    Tokens are the ASCII-lowercased words plus one end token. The score is the sum over all tokens of
    ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``, where ``c`` is the token's count, ``N`` the total
    token count and ``V`` the vocabulary size in ``train_docs``. A null or empty text contains only
    the end token. Rows with a null id are dropped, and rows are deduplicated by id. Texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    partial_counts = map_batches(
        get_document_texts(train_docs), _count_words, "word long, n long"
    )
    counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    # Safe to collect: there are at most sqrt(2 * total_tokens) distinct counts.
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies, num_words = (column.to_numpy() for column in histogram.columns)
    total_tokens = int(frequencies @ num_words)
    vocab_size = int(num_words.sum())
    is_common = col("n") > int(
        frequencies[num_words.cumsum() > max_common_words].max(initial=0)
    )

    common_counts = tuple(
        column.to_numpy() for column in counts.where(is_common).toArrow().columns
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts)
    schema = "doc_id long, n_tokens long, common_logs double, rare array<long>"
    common_scores = store(
        map_batches(
            get_document_texts(docs), _score_common_words, schema, broadcast_counts
        )
    )
    rare_scores = (
        common_scores.select("doc_id", explode("rare").alias("word"))
        .join(counts.where(~is_common), "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("n") + SMOOTHING_PRIOR)).alias("rare_logs"),
        )
    )
    num_unknown = size("rare") - col("found")
    log_count_sum = (
        col("common_logs")
        + col("rare_logs")
        + num_unknown * log10(lit(SMOOTHING_PRIOR))
    )
    normaliser = col("n_tokens") * log10(
        lit(total_tokens + SMOOTHING_PRIOR * (vocab_size + 1))
    )
    return (
        common_scores.join(rare_scores, "doc_id", "left")
        .fillna(0, ["found", "rare_logs"])
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - num_unknown).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (log_count_sum - normaliser).alias("base_score"),
        )
    )
