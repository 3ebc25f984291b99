"""Test the pipeline on a synthetic corpus with an injected test case for each stage."""

import pytest

import corpus_pipeline
from starkeep.llm.execution import store
from starkeep.llm.queries import BYTE_TOKENIZER_FILE, read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    reference_token_ids,
    make_edge_case_docs_df,
    generate_text,
    unpack_token_ids,
)

LINE = generate_text(1, 12)
PASSAGE = generate_text(2, 55)
CLEAN = [
    *(generate_text(n, 50) for n in range(100, 190)),
    generate_text(3, 30_000),
    None,
    "",
    " \n ",
]
# "grobnak" is a made-up word that stands in for an insult.
TOXIC = [
    f"{generate_text(n, 25)} grobnak {generate_text(n + 50, 25)} grobnak"
    for n in range(200, 230)
]
INJECTED_CASES = {
    f"{LINE}\n{generate_text(4, 30)}": f"{LINE}\n{generate_text(4, 30)}",
    f"{generate_text(5, 30)}\n{LINE} again": generate_text(5, 30),
    f"{generate_text(6, 300)} first ending": f"{generate_text(6, 300)} first ending",
    f"{generate_text(6, 300)} another close": None,
    f"one<{PASSAGE}>{generate_text(7, 40)}": f"one<>{generate_text(7, 40)}",
    f"{generate_text(8, 40)} [{PASSAGE}] two": f"{generate_text(8, 40)} [] two",
    CLEAN[0]: None,
}
TEXTS = [*CLEAN, *TOXIC, *INJECTED_CASES]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_edge_case_docs_df(spark, TEXTS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(text in TOXIC)) for doc_id, text in enumerate(TEXTS) if doc_id % 5
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_changes_only_its_target_documents(spark, corpus):
    input_df = read_table(spark, corpus, "documents")
    docs_df, before, changed_by_stage = input_df, dict(enumerate(TEXTS)), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        with_duplicates_df = docs_df.union(
            input_df.where("doc_id IS NULL OR doc_id = 1")
        )
        docs_df = store(stage(spark, with_duplicates_df, corpus))
        assert docs_df.schema == input_df.schema
        assert docs_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
            CONFLICTING_COLUMNS
        ]
        after = dict(docs_df.select("doc_id", "text").collect())
        assert docs_df.count() == len(after)
        changed_by_stage.append(
            [TEXTS[i] for i in sorted(before) if (i, before[i]) not in after.items()]
        )
        before = after

    cases = list(INJECTED_CASES)
    assert changed_by_stage == [TOXIC, [cases[1], cases[6]], [cases[3]], cases[4:6]]
    assert [before[i] for i in sorted(before)] == CLEAN + list(
        filter(None, INJECTED_CASES.values())
    )


def test_pipeline_packs_remaining_documents(spark, corpus):
    tokens_by_doc: dict[int, list[int]] = {}
    for row in sorted(corpus_pipeline.run(spark, corpus).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(unpack_token_ids(row.ids))
    expected_texts = CLEAN + list(filter(None, INJECTED_CASES.values()))
    assert list(tokens_by_doc.values()) == [
        [*ids, 0] for ids in reference_token_ids(BYTE_TOKENIZER_FILE, expected_texts)
    ]


def test_every_stage_handles_empty_input(spark, corpus):
    docs_df = store(read_table(spark, corpus, "documents").limit(0))
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = store(stage(spark, docs_df, corpus))
        assert docs_df.isEmpty()
