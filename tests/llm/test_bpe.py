import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starkeep.llm import tokens
from starkeep.llm.bpe import MergeTable, BpeWordEncoder, decode_ids, encode_texts
from starkeep.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from starkeep.llm.tokens import TextEncoder, library_encoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    reference_token_ids,
    make_edge_case_docs_df,
    generate_text,
    unpack_token_ids,
)

FRAGMENTS = [*"ab Z1.,'s\n\t\ré×Σ́ \u0085 \x1c<|", "  ", "the", "<|endoftext|>"]

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE]
)


@cache
def loaded(name: str, word_encoder):
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), word_encoder(
        Path(path).read_text(encoding="utf-8")
    )


def encode_all(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    encoded = encoder.encode([pa.record_batch({"text": texts})])
    return [ids[row].tolist() for _, ids in encoded for row in range(len(ids))]


@parametrize_tokenizers
@pytest.mark.parametrize("word_encoder", [library_encoder, BpeWordEncoder])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, word_encoder, texts):
    reference_tokenizer, encode_words = loaded(name, word_encoder)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_all(TextEncoder(encode_words), texts) == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    monkeypatch.setattr(tokens, "LOOKUP_BYTES", 500)
    texts = [generate_text(n, 50) for n in range(20)]
    encoder = loaded(BYTE_TOKENIZER_FILE, library_encoder)[1]
    assert encode_all(TextEncoder(encoder), texts) == reference_token_ids(
        BYTE_TOKENIZER_FILE, texts
    )


@given(st.lists(st.integers(0, 1)))
def test_heap_merge_matches_rank_array_merge(word):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "aa", "ab", "aab", "ba", "aaaa"])
    }
    table = MergeTable(vocabulary, ["aa b", "a a", "a b", "aa aa", "a ab", "b a"])
    assert table.merge_long(word) == table.merge_short(list(word))


@parametrize_tokenizers
def test_round_trip_matches_reference_tokenizer(spark, name):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000),
        "ab" * 30_000,
        "=" * 999,
    ]
    path = get_tokenizer_path(name)
    expected = reference_token_ids(name, texts)
    rows = collect_sorted(
        decode_ids(encode_texts(make_edge_case_docs_df(spark, texts), path), path)
    )
    assert [unpack_token_ids(row.ids) for row in rows] == expected
    assert [row.n_tokens for row in rows] == list(map(len, expected))
    expected_texts = Tokenizer.from_file(path).decode_batch(
        expected, skip_special_tokens=False
    )
    assert [row.text for row in rows] == expected_texts


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER_FILE)
    ids = [64, 999_999, 127, 65]
    rows = [(0, None), (1, np.array(ids, "<u4").tobytes())]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids binary"), path
    )
    assert [row.text for row in collect_sorted(decoded_df)] == ["", "a�b"]


@pytest.mark.parametrize(
    ("part", "option"),
    [("pre_tokenizer", "add_prefix_space"), ("model", "ignore_merges")],
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, part, option):
    config = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    config[part][option] = True
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        encode_texts(make_docs_df(spark, ["a"]), str(path))


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    assert decode_ids(encode_texts(make_docs_df(spark, []), path), path).collect() == []
