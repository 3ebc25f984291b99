"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
regardless of name. The first stage drops rows with a null id and deduplicates by id. Null and empty
texts pass through and are encoded as a single EOS token. An empty table produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from starkeep.llm.execution import stored
from starkeep.llm.lines import drop_duplicate_lines
from starkeep.llm.minhash import drop_near_duplicates
from starkeep.llm.packing import chunk_documents, pack_chunks
from starkeep.llm.queries import (
    BYTE_TOKENIZER_FILE,
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    read_table,
)
from starkeep.llm.repeats import drop_repeated_passages
from starkeep.llm.tokens import get_tokenizer_path
from starkeep.llm.toxicity import drop_toxic, fit_toxicity

# Minimum length of a duplicate passage. Fifty words exceed this, even if they are short.
PASSAGE_BYTES = 200


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(*training_tables), TOXICITY_THRESHOLD)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one word of an earlier line, and drop documents left blank."""
    return drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, threshold 0.8)."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate passages, and drop documents left blank."""
    return drop_repeated_passages(docs, PASSAGE_BYTES)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = chunk_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER_FILE), 0, SEQUENCE_LENGTH
    )
    return pack_chunks(chunks, SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", near_dedup),
    ("suffix_array_dedup", passage_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage)(spark, docs, sf_dir)
    return docs
