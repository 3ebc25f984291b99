"""Byte-pair encoding and decoding using the merges of a byte-level ``tokenizer.json``.

This module implements merging and decoding. Normalization and pre-tokenization are delegated to
the steps declared in the file, because they depend on the Unicode tables the tokenizer was built
with. Neither operator shuffles, and each worker merges a distinct word only once.
"""

import heapq
import json
import re
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starkeep.llm.execution import Batches, ColumnBatches, map_batches, slice_batches
from starkeep.llm.inputs import get_document_texts
from starkeep.llm.ragged import Ragged
from starkeep.llm.tokens import (
    TOKEN_ID_DTYPE,
    load_tokenizer,
    broadcast_tokenizer,
    worker_encoder,
)

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_LENGTH = 256
NO_MERGE = 1 << 29


class MergeTable:
    """Maps each mergeable pair of token ids to its rank, and each rank to the merged token id."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self._results = [vocabulary[a + b] for a, b in pairs]

    def merge_short(self, ids: list[int]) -> list[int]:
        """Apply merges in place. ``ranks[i]`` is the rank of the pair starting at ``ids[i]``."""
        get_rank = self._ranks.get
        merged_ids = self._results
        ranks = [get_rank(pair, NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != NO_MERGE:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = merged_ids[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), NO_MERGE)
        return ids

    def merge_long(self, word: list[int]) -> list[int]:
        """Apply merges in the same order as ``merge_short``, using a heap of candidate pairs."""
        get_rank = self._ranks.get
        ids = [None, *word, None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        candidates = ((get_rank(pair), pos) for pos, pair in enumerate(pairwise(ids)))
        heap = sorted(entry for entry in candidates if entry[0] is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self._results[rank], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if (new_rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                    heapq.heappush(heap, (new_rank, left))
        return [token_id for token_id in ids if token_id is not None]


class BpeWordEncoder:
    """Encodes words: extracts added tokens, then normalizes, pre-tokenizes and merges the rest."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = config["model"]["vocab"]
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._table = MergeTable(self._vocabulary, config["model"]["merges"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

    def _encode(self, word: str) -> list[int]:
        vocabulary = self._vocabulary
        table = self._table
        ids = []
        for segment in self._around_added(word):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for pre_token, _ in self._split(self._normalize(segment)):
                symbol_ids = [vocabulary[symbol] for symbol in pre_token[:-1]]
                symbol_ids.append(vocabulary[pre_token[-1] + self._word_end])
                ids += (
                    table.merge_short
                    if len(symbol_ids) <= SHORT_WORD_LENGTH
                    else table.merge_long
                )(symbol_ids)
        return ids

    def __call__(self, words: Sequence[str]) -> Ragged:
        return Ragged.from_rows([self._encode(word) for word in words], TOKEN_ID_DTYPE)


def _broadcast_tokenizer(df: DataFrame, path: str) -> Broadcast:
    tokenizer = broadcast_tokenizer(df.sparkSession, path)
    config = json.loads(tokenizer.value)
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    is_byte_level = (
        "ByteLevel" in str(config["pre_tokenizer"]) and decoder["type"] == "ByteLevel"
    )
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _encode(batches: Batches, tokenizer: Broadcast) -> ColumnBatches:
    for batch, ids in worker_encoder(tokenizer.value, BpeWordEncoder).encode(batches):
        yield batch["doc_id"], ids.lengths, ids.to_binary()


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full text into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    No special tokens are added, but any that appear in the text are encoded as such. Null or
    empty texts produce no ids. Rows with a null ``doc_id`` are dropped and the rest are
    deduplicated by it. Other columns are ignored, and an empty input returns no rows.
    """
    schema = "doc_id long, n_tokens long, ids binary"
    return map_batches(
        get_document_texts(docs),
        _encode,
        schema,
        _broadcast_tokenizer(docs, tokenizer_path),
    )


def _char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _build_decode_table(config: dict) -> tuple[pa.Array, bytes]:
    """Return a lookup table from token id to bytes, and the separator between tokens."""
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    char_to_byte = _char_to_byte_map() if config["decoder"] else {}
    decode_table: list[bytes | None] = [None] * (max(id_to_token) + 2)
    for token_id, token in id_to_token.items():
        byte_values = [char_to_byte.get(symbol) for symbol in token]
        decode_table[token_id] = (
            token.encode() if None in byte_values else bytes(byte_values)
        )
    return pa.array(decode_table, pa.binary()), b"" if config["decoder"] else b" "


def _decode(batches: Batches, tokenizer: Broadcast) -> ColumnBatches:
    decode_table, separator = _build_decode_table(json.loads(tokenizer.value))
    in_vocab = decode_table.is_valid().to_numpy(zero_copy_only=False)
    for batch in slice_batches(batches, "ids"):
        ids = Ragged.from_binary(batch["ids"], TOKEN_ID_DTYPE)
        valid_ids = ids.where(in_vocab.take(ids.values, mode="clip"))
        token_bytes = pa.LargeListArray.from_arrays(
            valid_ids.offsets, decode_table.take(valid_ids.values)
        )
        joined = pc.binary_join(token_bytes, separator).to_pylist()
        decoded = [data.decode(errors="replace") for data in joined]
        yield batch["doc_id"], ids.lengths, batch["ids"], decoded


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the decoded ``text`` for every row.

    Special tokens are kept, unknown ids are skipped, null ids decode to an empty string, and
    invalid UTF-8 is replaced with U+FFFD. If the tokenizer declares no decoder, the raw vocabulary
    tokens are joined with spaces.
    """
    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    schema = "doc_id long, n_tokens long, ids binary, text string"
    return map_batches(
        ids_df, _decode, schema, _broadcast_tokenizer(encoded_df, tokenizer_path)
    )
