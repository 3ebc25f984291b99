import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm.repeats import (
    _find_repeated_ranges,
    compute_substring_dedup,
    drop_repeated_passages,
    repeated_word_spans,
)
from starkeep.llm.suffixes import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    make_edge_case_docs_df,
    generate_text,
)


def brute_force(
    texts: list[str | None], min_length: int
) -> list[tuple[int, int, bytes]]:
    """Return the size in bytes, number of removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[start : start + min_length] = True
        num_spans = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (
                len(data),
                num_spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def brute_force_words(
    texts: list[str | None], min_words: int
) -> list[list[tuple[int, int]]]:
    """Return the maximal word spans covered by repeated passages for each text."""
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for doc_windows in windows:
        repeated_mask = np.zeros(len(doc_windows) + min_words, bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeated_mask[start : start + min_words] = True
        boundaries = np.flatnonzero(np.diff(repeated_mask, prepend=False)).tolist()
        results.append(list(zip(boundaries[::2], boundaries[1::2], strict=True)))
    return results


def collect_repeats(
    docs_df, min_length: int, **options
) -> list[tuple[int, int, bytes]]:
    rows = collect_sorted(compute_substring_dedup(docs_df, min_length, **options))
    return [(row.n_bytes, len(row.spans), bytes(row.kept)) for row in rows]


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.integers(1, 20),
    st.text("ab"),
    st.integers(1, 50),
)
def test_suffixes_are_sorted_and_bucketed_up_to_depth(
    pattern, repeats, separator, depth
):
    data = (pattern * repeats + separator + pattern * repeats).encode()
    suffixes, bucket_ends = build_suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(data[start : start + depth] for start in range(len(data)))
    last_index = {prefix: i for i, prefix in enumerate(prefixes)}
    assert bucket_ends[suffixes].tolist() == [last_index[prefix] for prefix in prefixes]


def test_long_repeats_match_brute_force(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 40_000)
    ascii_text = generate_text(3, 300).encode("ascii", "ignore").decode()
    texts = [
        generate_text(4, 100),
        generate_text(5, 100),
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"{long_text} {passage}",
    ]
    texts += [
        long_text[60_000:75_000],
        f"<{ascii_text[:400]}>",
        f"[{ascii_text[:400]}]",
    ]
    texts += [
        f"<{ascii_text[500:899]}>",
        f"[{ascii_text[500:899]}]",
        ascii_text[1000:1250],
        ascii_text[1250:1500],
    ]
    texts += [
        ascii_text[1000:1500],
        "a" * 400,
        "b" * 401,
        "cd" * 100_000,
        f"{generate_text(6, 90)}|" * 2,
    ]
    assert collect_repeats(make_edge_case_docs_df(spark, texts), 400) == brute_force(
        texts, 400
    )


@pytest.mark.parametrize(("length", "group_bytes"), [(60, 1 << 20), (60, 300), (5, 40)])
def test_splitting_skewed_anchors_preserves_all_repeats(spark, length, group_bytes):
    rng = random.Random(1)
    passage = generate_text(1, 25)
    texts = [
        generate_text(n, 12)
        + passage[rng.randrange(30) : -rng.randint(1, 30)]
        + generate_text(-n - 999, 9)
        for n in range(10, 130)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(30)]
    docs_df = make_docs_df(spark, texts)
    assert collect_repeats(docs_df, length, group_bytes=group_bytes) == brute_force(
        texts, length
    )


def test_frequent_passage_windows_merge_into_few_ranges_per_document(spark):
    texts = [
        generate_text(n, 12) + generate_text(1, 12) + generate_text(n + 999, 12)
        for n in range(10, 70)
    ]
    chunks_df = make_docs_df(spark, texts).selectExpr(
        "doc_id", "0 AS piece", "binary(text) AS data"
    )
    ranges = _find_repeated_ranges(
        chunks_df, length=60, slack=40, group_bytes=300
    ).collect()
    removed_offsets = {
        (row.doc_id, offset) for row in ranges for offset in range(row.start, row.end)
    }
    assert [remaining for _, _, remaining in brute_force(texts, 60)] == [
        bytes(
            byte
            for offset, byte in enumerate(text.encode())
            if (doc_id, offset) not in removed_offsets
        )
        for doc_id, text in enumerate(texts)
    ]
    assert len(ranges) < 10 * len(texts)


@pytest.mark.parametrize(
    ("words", "group_bytes"), [(51, 1 << 20), (51, 2000), (1, 1 << 20)]
)
def test_repeated_word_spans_match_brute_force(spark, words, group_bytes):
    passage = generate_text(1, 51)
    fifty_words = generate_text(2, 50)
    long_text = generate_text(3, 20_000)
    texts = [
        generate_text(4, 100),
        generate_text(5, 100),
        *EDGE_CASE_TEXTS,
        f"< {fifty_words} >",
        f"[ {fifty_words} ]",
    ]
    texts += [
        passage.replace(" ", " \n"),
        passage.upper(),
        long_text,
        long_text[50_000:65_000],
    ]
    texts += [
        "a " * 51,
        "b " * 52,
        "c d " * 10_000,
        f"{generate_text(6, 60)} | {generate_text(6, 60)}",
    ]
    # With this many distinct words next to one passage, some word codes share a prefix or suffix.
    texts += [f"before{n} {passage} after{n}" for n in range(100)]
    spans_df = repeated_word_spans(
        make_edge_case_docs_df(spark, texts), words, group_bytes
    )
    expected = brute_force_words(texts, words)
    assert collect_sorted(spans_df) == [
        (doc_id, spans) for doc_id, spans in enumerate(expected) if spans
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " ", " "]])
def test_empty_or_blank_input_has_no_repeated_word_spans(spark, texts):
    assert repeated_word_spans(make_docs_df(spark, texts), 51).isEmpty()


def test_drops_partially_removed_multibyte_character(spark):
    docs_df = make_docs_df(
        spark, ["1 same words é", "2 same words è", "other", " same words "]
    )
    assert collect_sorted(drop_repeated_passages(docs_df, 10)) == [
        (0, "1"),
        (1, "2"),
        (2, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_repeats(make_docs_df(spark, []), 400) == []
