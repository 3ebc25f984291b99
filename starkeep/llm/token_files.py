"""Read and write a corpus as Huffman-encoded token ids, ordered by ``doc_id``.

A token file directory holds two Parquet tables, so Spark can commit and read it on any storage:

- ``documents``: ``doc_id``, ``start`` (the total token count of all preceding documents),
  ``n_tokens``, the encoded ``bits``, and ``checkpoints`` (the bit offset of each block).
- ``code``: ``id``, ``length`` and ``block_size``. This table is written last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    substr,
)

from starkeep.llm.execution import Batches, ColumnBatches, map_batches, slice_batches
from starkeep.llm.huffman import HuffmanCode, limited_code_lengths
from starkeep.llm.id_tables import IdBatches, build_id_table
from starkeep.llm.ragged import Ragged, lengths_to_offsets
from starkeep.llm.tokens import TOKEN_ID_DTYPE
from starkeep.operators.grouping import get_shuffle_partitions
from starkeep.sources.scratch import temporary_steps

# Target number of token ids per file, which gives files of about 100 MB.
IDS_PER_FILE = 1 << 26


def _plan_files(tokenized: DataFrame, num_files: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``doc_id`` and the global token offset of each output file."""
    file_stats = (
        tokenized.select("doc_id", "n_tokens")
        .repartitionByRange(num_files, "doc_id")
        .withColumn("file", spark_partition_id())
        .groupBy("file")
        .agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("first")
    )
    return file_stats["first"].to_numpy(), lengths_to_offsets(
        file_stats["size"].to_numpy()
    )


def _encode(
    batches: IdBatches, code: HuffmanCode, first_doc_ids, file_offsets
) -> ColumnBatches:
    for batch, ids in batches:
        bits, checkpoints = code.encode(ids)
        file_ids = (
            np.searchsorted(first_doc_ids, batch["doc_id"].to_numpy(), "right") - 1
        )
        encoded = bits.to_binary(), checkpoints.to_list()
        yield file_ids, file_offsets[file_ids], batch["doc_id"], batch[
            "n_tokens"
        ], *encoded


@temporary_steps()
def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_code_length: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenize each document, append ``end_id``, and write the encoded ids to a new directory.

    Uses the optimal Huffman code for the corpus-wide token counts, limited to ``max_code_length``
    bits. Texts are tokenized once, and only the encoded bits are shuffled for sorting.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` are dropped, and
    a duplicate ``doc_id`` is written once. Empty input produces files with no rows. The write fails
    if ``output_dir`` already contains token files. Texts are never truncated, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    corpus = build_id_table(docs, tokenizer_path, end_id)
    counts = corpus.counts()
    used_ids = np.flatnonzero(counts)
    code = HuffmanCode(
        used_ids, limited_code_lengths(counts[used_ids], max_code_length), block_size
    )

    num_files = max(get_shuffle_partitions(spark), int(counts.sum()) // IDS_PER_FILE)
    schema = "file int, base long, doc_id long, n_tokens long, bits binary, checkpoints array<long>"
    encoded = corpus.map(_encode, schema, code, *_plan_files(corpus.rows, num_files))
    window = (
        Window.partitionBy("file")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("base") + F.sum("n_tokens").over(window) - col("n_tokens")
    ordered = encoded.repartitionById(num_files, "file").withColumn("start", start)
    ordered.select("doc_id", "start", "n_tokens", "bits", "checkpoints").write.parquet(
        f"{output_dir}/documents", compression="none"
    )
    codebook = {
        "id": used_ids,
        "length": code.lengths,
        "block_size": np.full(len(used_ids), block_size),
    }
    spark.createDataFrame(pa.table(codebook)).coalesce(1).write.parquet(
        f"{output_dir}/code"
    )


def read_huffman_code(spark: SparkSession, input_dir: str) -> HuffmanCode:
    """Load the Huffman code of a token file directory; it has at most one row per vocabulary id."""
    table = spark.read.parquet(f"{input_dir}/code").toArrow()
    ids, lengths, block_sizes = (
        table[name].to_numpy() for name in ("id", "length", "block_size")
    )
    return HuffmanCode(ids, lengths, int(block_sizes.max(initial=1)))


def _decode(batches: Batches, code: HuffmanCode) -> ColumnBatches:
    for batch in slice_batches(batches, "bits"):
        encoded = Ragged.from_binary(batch["bits"]), Ragged.from_list(
            batch["checkpoints"]
        )
        ids = code.decode(*encoded, batch["n_tokens"].to_numpy())
        yield batch["doc_id"], batch["start"], ids.lengths, ids.to_binary()


def _decode_rows(df: DataFrame, code: HuffmanCode) -> DataFrame:
    return map_batches(
        df, _decode, "doc_id long, start long, n_tokens long, ids binary", code
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and decoded ``ids``."""
    return _decode_rows(
        spark.read.parquet(f"{input_dir}/documents"),
        read_huffman_code(spark, input_dir),
    )


def read_token_range(
    spark: SparkSession, input_dir: str, begin: int, end: int
) -> DataFrame:
    """Like ``read_token_files``, but limited to global token offsets in ``[begin, end)``.

    Only the blocks that contain those tokens are decoded.
    """
    code = read_huffman_code(spark, input_dir)
    start = col("start")
    stop = least(col("start") + col("n_tokens"), lit(end))
    skip_tokens = greatest(lit(begin) - start, lit(0))
    first_block = floor(skip_tokens / code.block_size)
    end_block = ceil((stop - start) / code.block_size)
    decode_start = start + first_block * code.block_size
    blocks = (
        spark.read.parquet(f"{input_dir}/documents")
        .where((start < end) & (stop > begin))
        .select(
            "doc_id",
            "bits",
            F.slice("checkpoints", first_block + 1, end_block - first_block).alias(
                "checkpoints"
            ),
            (stop - decode_start).alias("n_tokens"),
            decode_start.alias("start"),
        )
    )
    return _decode_rows(blocks, code).select(
        "doc_id",
        (start + skip_tokens).alias("start"),
        (col("n_tokens") - skip_tokens).alias("n_tokens"),
        substr("ids", skip_tokens * TOKEN_ID_DTYPE.itemsize + 1).alias("ids"),
    )
