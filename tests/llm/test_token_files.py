from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from starkeep.llm.huffman import HuffmanCode, limited_code_lengths
from starkeep.llm.queries import BYTE_TOKENIZER_FILE
from starkeep.llm.ragged import Ragged
from starkeep.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from starkeep.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    reference_token_ids,
    make_edge_case_docs_df,
    generate_text,
    unpack_token_ids,
)

TEXTS = [
    generate_text(1, 40),
    generate_text(1, 40),
    *EDGE_CASE_TEXTS,
    generate_text(2, 200_000),
]
TEXTS += [generate_text(n, n) for n in range(40)]


@pytest.fixture(scope="module")
def expected() -> list[list[int]]:
    return [[*ids, 2] for ids in reference_token_ids(BYTE_TOKENIZER_FILE, TEXTS)]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    write_token_files(
        make_edge_case_docs_df(spark, TEXTS),
        str(output_dir),
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    return output_dir


@settings(deadline=None, max_examples=30)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    lengths = limited_code_lengths(np.array(counts), max_length)
    assert (lengths @ counts, (0.5**lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= max_length


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(9, np.int64), 3)


def test_code_words_are_canonical():
    code = HuffmanCode(np.array([9, 5, 7, 3]), np.array([3, 3, 1, 2]), block_size=2)
    data, checkpoints = code.encode(Ragged.from_rows([[7, 3, 5, 9]], TOKEN_ID_DTYPE))
    assert data.values.tolist() == [0b0_10_110_11, 0b1_0000000]
    assert checkpoints.values.tolist() == [0, 3]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), min_size=1), min_size=1), st.integers(1, 9)
)
def test_round_trip_with_max_length_codes(rows, block_size):
    code = HuffmanCode(
        np.arange(40), limited_code_lengths(2 ** np.arange(40), 18), block_size
    )
    ids = Ragged.from_rows(rows, TOKEN_ID_DTYPE)
    assert (
        code.decode(*code.encode(ids), ids.lengths).values.tolist()
        == ids.values.tolist()
    )


def test_decoded_files_match_reference_tokenizer(spark, written, expected):
    rows = collect_sorted(read_token_files(spark, str(written)))
    assert [unpack_token_ids(row.ids) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )


def test_files_are_sorted_by_doc_id_and_compressed(written, expected):
    parts = [
        pq.read_table(path) for path in sorted(written.glob("documents/*.parquet"))
    ]
    assert len(parts) > 1
    assert [doc_id for part in parts for doc_id in part["doc_id"].to_pylist()] == list(
        range(len(TEXTS))
    )
    assert sum(part["bits"].nbytes for part in parts) < sum(map(len, expected))


@pytest.mark.parametrize(("first", "end"), [(0, 1), (50, 900), (70_001, 70_700)])
def test_decodes_token_range_from_checkpoints(spark, written, expected, first, end):
    rows = collect_sorted(read_token_range(spark, str(written), first, end))
    assert rows[0].start == first
    assert [token_id for row in rows for token_id in unpack_token_ids(row.ids)] == sum(
        expected, []
    )[first:end]


def test_write_fails_if_output_exists(spark, written):
    with pytest.raises(AnalysisException):
        write_token_files(
            make_docs_df(spark, ["a"]),
            str(written),
            get_tokenizer_path(BYTE_TOKENIZER_FILE),
            2,
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, texts):
    write_token_files(
        make_docs_df(spark, texts),
        str(tmp_path),
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    rows = read_token_files(spark, str(tmp_path)).collect()
    assert [unpack_token_ids(row.ids) for row in rows] == [[2]] * len(texts)
