"""Input normalization and edge-case handling shared by all operators.

- Rows with a null id are dropped. Rows with the same id are deduplicated; if they differ, the one
  with the greatest text or vector is kept.
- Null text is treated as empty. Texts are never truncated.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from starkeep.llm.ragged import Ragged
from starkeep.operators.grouping import aggregate_by_key


def deduplicate_by_id(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Return one row per non-null ``key``, skipping the deduplication shuffle if keys are unique."""
    non_null_df = df.where(col(key).isNotNull())
    key_counts_df = non_null_df.groupBy(key).agg(count("*").alias("rows"))
    if not key_counts_df.where("rows > 1").isEmpty():
        packed_df = non_null_df.select(key, content_col, struct("*").alias("row"))
        max_row = max_by("row", struct(content_col, to_json("row"))).alias("row")
        return aggregate_by_key(packed_df, [key], max_row).select("row.*")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        non_null_df.repartition(parallelism, key)
        if non_null_df.rdd.getNumPartitions() < parallelism
        else non_null_df
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, preserving all columns."""
    return deduplicate_by_id(docs, "doc_id", "text")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and a non-null ``text``."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_documents(docs.select(col("doc_id").cast("long"), text))


def join_edits(docs: DataFrame, edits: DataFrame, how: str = "left") -> DataFrame:
    """Join a per-document array column as ``edit``, using a hash join to avoid sorting the texts."""
    return docs.join(edits.toDF("doc_id", "edit").hint("shuffle_hash"), "doc_id", how)


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[..., Column]
) -> DataFrame:
    """Replace the text with ``edit_fn(text, edit)`` for each document listed in ``edits``.

    Documents left blank by their edit are dropped. If present, ``n_chars`` is updated to match.
    """
    packed_df = join_edits(
        deduplicate_documents(docs).select("doc_id", struct("*").alias("row")), edits
    )
    text, edit = col("row.text"), col("edit")
    edited_text = when(edit.isNull(), text).otherwise(edit_fn(text, edit))
    # Unlike a filter on a computed column, explode evaluates the new text only once.
    retained_text = F.filter(
        array(edited_text), lambda new_text: edit.isNull() | new_text.rlike(r"\S")
    )
    edited_df = packed_df.select("row", "edit", explode(retained_text).alias("text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = when(edit.isNull(), col("row.n_chars")).otherwise(length)
        row = row.withField("n_chars", length)
    return edited_df.select(row.alias("row")).select("row.*")


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and has no null or non-finite components."""
    all_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(all_finite & exists(vector_col, lambda x: x != 0), lit(False))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of vectors to a float64 matrix, zero-padding shorter vectors."""
    rows = Ragged.from_list(vectors)
    matrix = np.zeros((len(rows), rows.lengths.max()))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
