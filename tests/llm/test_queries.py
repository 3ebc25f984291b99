"""Test each query against the sample tables using its production settings."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starkeep.llm import queries
from starkeep.llm.tokens import get_tokenizer_path
from tests.llm import test_embedding_dedup, test_minhash, test_neighbours, test_repeats
from tests.llm.corpus import make_docs_df, collect_sorted, reference_token_ids
from tests.llm.test_lm_scoring import reference_scores


def read_column(data_dir: str, table_name: str, column_name: str) -> list:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def held_out(doc_id: int, num_folds: int) -> bool:
    return crc32(str(doc_id).encode()) % num_folds == 1


@pytest.fixture(scope="module")
def texts(sample_folder) -> list[str]:
    return read_column(sample_folder, "documents", "text")


@pytest.fixture(scope="module")
def ids(texts) -> list[list[int]]:
    return reference_token_ids(queries.BYTE_TOKENIZER_FILE, texts)


@pytest.fixture(scope="module")
def points(sample_folder) -> np.ndarray:
    return np.array(read_column(sample_folder, "embeddings", "embedding"))


def test_token_files_match_reference_tokenizer(spark, sample_folder, ids):
    offsets = accumulate((len(tokens) + 1 for tokens in ids), initial=0)
    assert collect_sorted(queries.huffman_token_files(spark, sample_folder)) == [
        (i, next(offsets), len(tokens) + 1, crc32(pack_token_ids([*tokens, 2])))
        for i, tokens in enumerate(ids)
    ]


def test_packing_wastes_under_one_percent(spark, sample_folder, ids):
    sequence_lengths: dict[int, int] = {}
    for row in (
        queries.best_fit_packing(spark, sample_folder).orderBy("offset").collect()
    ):
        assert row.ids_crc32 == crc32(
            pack_token_ids([*ids[row.doc_id], 0][row.start :][: row.length])
        )
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids)) + len(ids)
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048


def test_bpe_round_trip(spark, sample_folder, texts):
    ids = reference_token_ids(queries.WORD_TOKENIZER_FILE, texts)
    decode = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER_FILE)).decode
    payloads = [
        (pack_token_ids(tokens), decode(tokens, skip_special_tokens=False).encode())
        for tokens in ids
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, sample_folder)) == [
        (i, len(ids[i]), *(sha256(part).hexdigest() for part in parts))
        for i, parts in enumerate(payloads)
    ]


def test_minhash_near_duplicates_match_brute_force(spark, sample_folder, texts):
    actual = collect_sorted(queries.minhash_near_duplicates(spark, sample_folder))
    assert actual == test_minhash.brute_force(texts, 85)


def test_suffix_array_dedup_matches_brute_force(spark, small_folder):
    texts = read_column(small_folder, "documents", "text")
    expected = test_repeats.brute_force(texts, 400)
    word_counts = [
        sum(end - start for start, end in spans)
        for spans in test_repeats.brute_force_words(texts, 51)
    ]
    assert collect_sorted(queries.suffix_array_dedup(spark, small_folder)) == [
        (
            i,
            size,
            size - len(remaining),
            num_spans,
            sha256(remaining).hexdigest(),
            word_counts[i],
        )
        for i, (size, num_spans, remaining) in enumerate(expected)
    ]


def test_reports_repeats_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    short_passage, fifty_words, long_passage = (
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in [("a", 51), ("b", 50), ("lengthy", 60)]
    )
    texts = [
        f"one {short_passage} two",
        f"three {short_passage} four",
        fifty_words,
        fifty_words,
        long_passage,
        long_passage,
        "clean",
        None,
    ]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted(queries.suffix_array_dedup(spark, str(tmp_path)))
    assert [row.n_removed for row in rows] == [
        0,
        0,
        0,
        0,
        len(long_passage),
        len(long_passage),
        0,
        0,
    ]
    assert [row.n_repeated_words for row in rows] == [51, 51, 0, 0, 60, 60, 0, 0]


def test_line_dedup_removes_duplicates_and_keeps_nearly_all_distinct_lines(
    spark, sample_folder, texts
):
    rows = queries.line_dedup(spark, sample_folder).collect()
    output_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_lines = {line for text in texts for line in text.split("\n")}
    assert len(rows) == len(texts) and len(output_lines) == len(
        set(output_lines) & distinct_lines
    ) > 0.97 * len(distinct_lines)


def test_toxicity_on_held_out_labels(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    rows = (
        queries.kneser_ney_toxicity(spark, sample_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.held_out == held_out(row.doc_id, 3) for row in rows)
    toxic, predicted = np.array(
        [(row.toxic, row.predicted) for row in rows if row.held_out]
    ).T
    assert predicted[toxic == 1].mean() > 0.7 and predicted[toxic == 0].mean() < 0.02


def test_language_model_scores_near_unigram_baseline_on_held_out_texts(
    spark, sample_folder, texts
):
    scores_df = queries.attention_lm_scores(spark, sample_folder)
    baseline_df = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert collect_sorted(baseline_df) == reference_scores(
        texts, lambda doc_id: not held_out(doc_id, 5)
    )
    baseline_score, model_score = (
        scores_df.where("held_out").groupBy().sum("base_score", "score").first()
    )
    assert 0.9 < model_score / baseline_score < 1.1


def test_nearest_neighbour_recall(spark, sample_folder, points):
    result_df = queries.posting_list_neighbours(spark, sample_folder).select(
        "query_id", "vec_id"
    )
    query_ids = range(0, len(points), 20)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in test_neighbours.brute_force(points, query_id, 20)
    }
    assert result_df.count() == len(expected) and len(
        expected & set(result_df.collect())
    ) >= 0.95 * len(expected)


def test_embedding_near_duplicates_match_brute_force(spark, sample_folder, points):
    labels = np.array(read_column(sample_folder, "embeddings", "label"))
    actual = collect_sorted(queries.embedding_near_duplicates(spark, sample_folder))
    assert actual == test_embedding_dedup.brute_force(points, labels)
