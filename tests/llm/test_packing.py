import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starkeep.llm.packing import (
    best_fit_pack,
    chunk_documents,
    pack_chunks,
    build_sequences,
)
from starkeep.llm.queries import BYTE_TOKENIZER_FILE
from starkeep.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_token_ids,
    make_edge_case_docs_df,
    generate_text,
    unpack_token_ids,
)

CAPACITY = 64
TEXTS = [
    generate_text(0, 9),
    generate_text(0, 9),
    *EDGE_CASE_TEXTS,
    " a" * 63,
    " a" * 64,
    generate_text(1, 20_000),
]
TEXTS += [generate_text(n, n % 37) for n in range(300)]


def chunk_docs(docs_df):
    return chunk_documents(
        docs_df, get_tokenizer_path(BYTE_TOKENIZER_FILE), 0, CAPACITY
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_best_fit_matches_linear_scan_of_open_bins(lengths, open_bins):
    bin_loads, expected_offsets = [], []
    for length in lengths:
        expected_offsets.append(
            best_load := max(
                (load for load in bin_loads if load + length <= 20), default=0
            )
        )
        if best_load:
            bin_loads.remove(best_load)
        if best_load + length < 20:
            if len(bin_loads) == open_bins:
                bin_loads.remove(max(bin_loads))
            bin_loads.append(best_load + length)
    assert [
        offset for _, offset in best_fit_pack(lengths, 20, open_bins)
    ] == expected_offsets


def test_closes_fullest_bin_first():
    assert list(best_fit_pack([9, 7, 8, 1], 10, open_bins=2)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 8),
    ]


def test_only_first_chunk_of_long_document_is_partial(spark):
    rows = sorted(chunk_docs(make_edge_case_docs_df(spark, TEXTS)).collect())
    for doc_id, ids in enumerate(reference_token_ids(BYTE_TOKENIZER_FILE, TEXTS)):
        chunks, ids = [row for row in rows if row.doc_id == doc_id], [*ids, 0]
        assert [row.piece for row in chunks] == list(range(-(-len(ids) // CAPACITY)))
        assert all(
            unpack_token_ids(row.ids) == ids[row.start : row.start + row.length]
            for row in chunks
        )
        assert {row.length for row in chunks[1:]} <= {CAPACITY}
        assert sum(row.length for row in chunks) == len(ids)


@pytest.mark.parametrize(("open_bins", "spare"), [(4, 25), (8192, 5)])
def test_sequences_are_contiguous_and_tightly_packed(spark, open_bins, spare):
    chunks_df = chunk_docs(make_docs_df(spark, TEXTS)).withColumns(
        {"name": lit("n"), "offset": lit(-1)}
    )
    packed_df = pack_chunks(chunks_df, CAPACITY, open_bins)
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in build_sequences(packed_df).collect()
    }
    for row in rows:
        assert sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ] == unpack_token_ids(row.ids)
    total_tokens = sum(row.length for row in rows)
    assert len(rows) == chunks_df.count() and rows[0].name == "n"
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == CAPACITY
    )
    assert len(sequences) <= total_tokens / CAPACITY + spare


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        pack_chunks(chunk_docs(make_docs_df(spark, [" a" * 20])), capacity=10)


def test_empty_input_produces_no_sequences(spark):
    assert (
        build_sequences(
            pack_chunks(chunk_docs(make_docs_df(spark, [])), CAPACITY)
        ).collect()
        == []
    )
