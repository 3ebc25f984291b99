"""Near-duplicate document detection with MinHash.

1. A single scan computes each document's MinHash signature, LSH band keys and shingle set digest.
2. Documents with identical shingle sets are collapsed to one representative.
3. Documents that share a band key are compared by signature; the connected components of those
   links are the candidate clusters.
4. Within each cluster, links are verified on the full sets, and their components are the result.

Steps 3 and 4 emit spanning links instead of all pairs, and split large groups into blocks.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lit

from starkeep.llm.components import find_connected_components
from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    map_batches,
    slice_batches,
    store,
    stored,
)
from starkeep.llm.inputs import deduplicate_documents, get_document_texts
from starkeep.llm.linkage import LinkPredicate, find_spanning_links
from starkeep.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from starkeep.llm.words import GOLDEN_RATIO_64, digest_rows, mix64, word_hashes
from starkeep.operators.grouping import aggregate_by_key

# Bytes of text per slice. Every hash function scans a slice's shingles, so they must fit in cache.
SIGNATURE_SLICE_BYTES = 1 << 18


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return each text's distinct ``size``-word shingles, ASCII-lowercased, as sorted 64-bit hashes."""
    words = word_hashes(pc.ascii_lower(texts))
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    hashes = padded
    for shift in range(1, size):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]

    lengths = words.lengths + pad_lengths
    counts = np.maximum(lengths - size + 1, 0)
    shingles = Ragged(
        mix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    unique_indices = run_offsets(shingles.values, shingles.owners())[:-1]
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.offsets),
    )


@dataclass(frozen=True)
class MinHash:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The LSH bands and the signature test are each sized for a false negative rate of at most
    ``miss`` on pairs exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hash_count: int = 192
    miss: float = 1e-6
    seed: int = 1

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that keeps the false negative rate within ``miss``."""
        for rows in range(self.hash_count, 0, -1):
            if (1 - self.threshold**rows) ** (self.hash_count // rows) <= self.miss:
                return rows
        raise ValueError(
            f"{self.hash_count} hashes are too few for threshold {self.threshold}"
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of positions at which two signatures must match."""
        n, p = self.hash_count, self.threshold
        binomial_cdf = np.cumsum(
            [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(binomial_cdf, self.miss, "right"))

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute signatures with universal multiply-add-shift hashes; empty sets get zeros."""
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 64, size=(self.hash_count, 2), dtype=np.uint64
        )
        non_empty = sets.lengths > 0
        keys = sets.values >> 32
        starts = sets.offsets[:-1][non_empty]
        hashed = np.empty_like(keys)
        minima = np.empty((self.hash_count, len(starts)), np.uint64)
        for (multiplier, addend), minima_row in zip(hash_params, minima, strict=True):
            np.multiply(keys, multiplier, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=minima_row)
        signatures = np.zeros((len(sets), self.hash_count), np.uint64)
        signatures[non_empty] = minima.T >> 32
        return signatures

    def band_keys(self, signatures: np.ndarray) -> Ragged:
        num_bands = self.hash_count // self.band_rows
        num_hashes_used = num_bands * self.band_rows
        hashed = mix64(
            signatures[:, :num_hashes_used]
            | np.arange(num_hashes_used, dtype=np.uint64) << 32
        )
        keys = hashed.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return Ragged(keys, num_bands * np.arange(len(signatures) + 1))

    def signature_test(self, signatures: pa.Array) -> LinkPredicate:
        """Build a predicate comparing each minimum's low byte, which can only overcount matches."""
        minima = Ragged.from_binary(signatures).values.reshape(-1, self.hash_count)
        min_matches = self.least_agreement
        return (
            lambda row, candidates: (minima[candidates] == minima[row]).sum(
                1, np.uint16
            )
            >= min_matches
        )

    def set_test(self, texts: pa.Array) -> LinkPredicate:
        """Build an exact Jaccard predicate on the full shingle sets, using integer arithmetic."""
        sets = shingle_sets(texts, self.shingle_words)
        _, codes, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shared = sets.holding(codes).where(counts[codes] > 1)
        sizes = sets.lengths
        max_overlap = shared.lengths
        in_row = np.zeros(len(counts), bool)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def meets_threshold(
            overlap: np.ndarray, row: int, candidates: np.ndarray
        ) -> np.ndarray:
            return denominator * overlap >= numerator * (
                sizes[row] + sizes[candidates] - overlap
            )

        def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
            matches = meets_threshold(
                np.minimum(max_overlap[row], max_overlap[candidates]), row, candidates
            )
            candidate_sets = shared.take(candidates[matches])
            in_row[shared[row]] = True
            overlap = candidate_sets.holding(in_row[candidate_sets.values]).sums(
                np.int64
            )
            in_row[shared[row]] = False
            matches[matches] = meets_threshold(overlap, row, candidates[matches])
            return matches

        return is_linked


def _sketch(batches: Batches, minhash: MinHash) -> ColumnBatches:
    for batch in slice_batches(batches, "text", SIGNATURE_SLICE_BYTES):
        sets = shingle_sets(batch["text"], minhash.shingle_words)
        signatures = minhash.signatures(sets)
        yield (
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            sets.lengths,
            digest_rows(sets),
            [row.tobytes() for row in signatures.astype(np.uint8)],
            minhash.band_keys(signatures).to_list(),
        )


def _find_candidate_clusters(
    sketches: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return each ``id`` that has a signature match, with its connected component as ``group``."""
    weight = lit(minhash.hash_count).alias("weight")
    buckets = sketches.select(explode("bands").alias("group"), "id", weight)
    signatures = sketches.selectExpr("id", "signature AS payload")
    components = find_connected_components(
        find_spanning_links(buckets, signatures, minhash.signature_test, block_bytes)
    )
    roots = components.selectExpr("component AS id", "component").distinct()
    return components.unionByName(roots).withColumnRenamed("component", "group")


@stored
def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = 1 << 20
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (smallest connected id) and ``kept``.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no
    shingles and is never linked. The similarity threshold is inclusive. Rows with a null id are
    dropped, and repeated ids are deduplicated. Large groups are split into blocks of
    ``block_bytes``. Texts are never truncated. Other columns are ignored, and empty input returns
    no rows.
    """
    schema = "id long, weight long, n_shingles long, digest binary, signature binary, bands array<long>"
    corpus = get_document_texts(docs)
    sketches = store(map_batches(corpus, _sketch, schema, minhash))
    first_values = (
        first(name).alias(name) for name in ("weight", "signature", "bands")
    )
    non_empty = sketches.where("n_shingles > 0")
    distinct_sketches = store(
        aggregate_by_key(non_empty, ["digest"], F.min("id").alias("id"), *first_values)
    )

    members = _find_candidate_clusters(distinct_sketches, minhash, block_bytes).join(
        distinct_sketches.select("id", "weight"), "id"
    )
    links = find_spanning_links(
        members, corpus.toDF("id", "payload"), minhash.set_test, block_bytes
    )
    digest_components = distinct_sketches.join(
        find_connected_components(links), "id", "left"
    ).selectExpr("digest", "coalesce(component, id) AS component")
    return (
        sketches.join(digest_components, "digest", "left")
        .selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).where("NOT kept").select("doc_id")
    )
    unique_docs = deduplicate_documents(docs)
    return unique_docs.join(
        duplicate_ids.hint("shuffle_hash"),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
