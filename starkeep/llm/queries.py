"""Queries that run each operator with production settings on a directory of Parquet tables.

When an operator outputs token ids or bytes, the query reports their checksum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from starkeep.llm.bpe import decode_ids, encode_texts
from starkeep.llm.embedding_dedup import near_duplicate_vectors
from starkeep.llm.execution import stored
from starkeep.llm.id_tables import build_id_table
from starkeep.llm.lines import compute_line_dedup
from starkeep.llm.lm_scoring import fit_language_model, score_with_language_model
from starkeep.llm.minhash import MinHash, near_duplicate_groups
from starkeep.llm.neighbours import nearest_neighbours
from starkeep.llm.packing import chunk_documents, pack_chunks
from starkeep.llm.repeats import compute_substring_dedup, repeated_word_spans
from starkeep.llm.token_files import read_token_files, write_token_files
from starkeep.llm.tokens import get_tokenizer_path
from starkeep.llm.toxicity import fit_toxicity, score_toxicity
from starkeep.llm.word_counts import word_count_scores
from starkeep.sources.scratch import scratch_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == 1


def huffman_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return a checksum per document."""
    output_dir = scratch_folder(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER_FILE), end_id=2
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chunk the documents and return each chunk's position in a packed training sequence."""
    docs = read_table(spark, sf_dir, "documents")
    chunks = chunk_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER_FILE), 0, SEQUENCE_LENGTH
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    return decode_ids(
        encode_texts(read_table(spark, sf_dir, "documents"), path), path
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(threshold=0.85)
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of duplicate 400-byte substrings.

    ``n_repeated_words`` counts the words in duplicate passages of more than 50 words. Such a
    passage can be shorter than 400 bytes, in which case it is counted but not removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    span_total_sql = "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
    stats = compute_substring_dedup(docs, length=400).selectExpr(
        "doc_id",
        "n_bytes",
        f"{span_total_sql} AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    word_spans = repeated_word_spans(docs, words=51)
    counts = word_spans.selectExpr("doc_id", f"{span_total_sql} AS n_repeated_words")
    return stats.join(counts.hint("shuffle_hash"), "doc_id", "left").fillna(
        0, "n_repeated_words"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    cleaned = compute_line_dedup(read_table(spark, sf_dir, "documents"))
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def kneser_ney_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~_is_held_out(3))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


@stored
def attention_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a word-count baseline and an attention language model.

    A fifth of the documents is held out from training. Both models score the same words, so their
    scores are comparable.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(5)
    baseline = word_count_scores(docs, docs.where(~held_out))
    corpus = build_id_table(docs, get_tokenizer_path(BYTE_TOKENIZER_FILE), plain=True)
    scores = score_with_language_model(
        corpus, fit_language_model(corpus.where(~held_out))
    )
    columns = [*baseline.columns[1:], *scores.columns[1:]]
    return baseline.join(scores, "doc_id").select(
        "doc_id", held_out.alias("held_out"), *columns
    )


def posting_list_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label (cosine 0.93)."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )
