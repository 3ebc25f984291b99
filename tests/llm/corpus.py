"""Small test corpora. All texts and vectors are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from starkeep.llm.tokens import get_tokenizer_path

# Input column names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "id",
    "ids",
    "row",
    "edit",
    "start",
    "score",
    "kept",
    "digest",
    "rank",
    "line",
    "toxic",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "It's <|endoftext|> here  <|startoftext|>,\n\n  and WE'LL see...  ",
    "ΟΔΟΣ İstanbul ẞ é ́ naïve  non  \u0085 \x1c breaking\x00 �",
    "日本語のテキスト 😀👍🏽 ١٢٣ 12,345.6 a.,b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "ten",
        "vö",
        "wa",
        "the",
        "ing",
        "zu",
        "pa",
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def add_edge_cases(df: DataFrame, id_column: str) -> DataFrame:
    """Add exact and null-id duplicates of the first two rows, plus conflicting column names."""
    first_rows_df = df.where(col(id_column) < 2)
    combined_df = df.union(first_rows_df).union(
        first_rows_df.withColumn(id_column, lit(None))
    )
    return combined_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def make_edge_case_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return add_edge_cases(make_docs_df(spark, texts), "doc_id")


def make_invalid_vectors(dimension: int) -> list:
    padding = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [np.nan, *padding],
        [-np.inf, *padding],
    ]


def make_vectors_df(
    spark: SparkSession, vectors: list, labels: list | None = None
) -> DataFrame:
    """Create a DataFrame of vectors with ids starting at 0, then apply ``add_edge_cases``."""
    rows = list(
        zip(range(len(vectors)), vectors, labels or [0] * len(vectors), strict=True)
    )
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return add_edge_cases(df.coalesce(2), "vec_id")


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def connected_component_ids(num_nodes: int, edges) -> list[int]:
    """Return, for each node, the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
