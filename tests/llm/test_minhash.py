import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from starkeep.llm.components import find_connected_components
from starkeep.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    make_edge_case_docs_df,
    generate_text,
    connected_component_ids,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(texts: list[str | None], threshold_percent: int) -> list[tuple]:
    doc_shingles = list(map(shingles, texts))
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if a & b and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    component_ids = connected_component_ids(len(texts), edges)
    return [
        (i, len(doc_shingles[i]), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def make_near_duplicates(count: int) -> list[str]:
    """Generate variants of one text, with pairs both above and below the similarity threshold."""
    rng = random.Random(1)
    variants = [generate_text(7, 150).split()]
    for i in range(count):
        words = list(rng.choice(variants[:20]))
        for position in rng.sample(range(150), rng.randint(1, 4)):
            words[position] = f"edit{i}"
        variants.append(words)
    return [" ".join(words) for words in rng.sample(variants, count)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_bytes):
    long_text = generate_text(3, 60_000)
    texts = [
        "A b",
        "a\tB\n",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} end",
        "x " * 99,
    ]
    texts += ["x x x x x", *make_near_duplicates(150), *[generate_text(5, 30)] * 80]
    groups_df = near_duplicate_groups(
        make_edge_case_docs_df(spark, texts), MinHash(0.85), block_bytes
    )
    assert collect_sorted(groups_df) == brute_force(texts, 85)


def test_similarity_threshold_is_inclusive(spark):
    def make_prefix(seed: int, shingle_count: int) -> str:
        return " ".join(generate_text(seed, 200).split()[: shingle_count + 4])

    texts = [
        make_prefix(1, 100),
        make_prefix(1, 85),
        make_prefix(2, 100),
        make_prefix(2, 84),
    ]
    groups_df = near_duplicate_groups(make_docs_df(spark, texts), MinHash(0.85))
    assert [row.component_id for row in collect_sorted(groups_df)] == [0, 0, 2, 3]


def test_dedup_keeps_first_document_per_group_and_preserves_column_order(spark):
    docs_df = make_edge_case_docs_df(spark, ["a b", "c", "A  b", None]).selectExpr(
        "kept", "text", "doc_id"
    )
    expected = {("kept", "a b", 0), ("kept", "c", 1), ("kept", None, 3)}
    assert (
        set(rows := drop_near_duplicates(docs_df).collect()) == expected
        and len(rows) == 3
    )


def test_signatures_estimate_jaccard_similarity():
    texts = make_near_duplicates(40)
    signatures = MinHash().signatures(shingle_sets(pa.array(texts), 5))
    doc_shingles = [*map(shingles, texts)]
    for i, j in combinations(range(len(texts)), 2):
        similarity = len(doc_shingles[i] & doc_shingles[j]) / len(
            doc_shingles[i] | doc_shingles[j]
        )
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            similarity, abs=0.15
        )


def test_connected_components_handle_long_chain_and_hub(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((50, node) for node in range(51)),
        (7, 50),
        (70, 70),
        (71, None),
    ]
    components = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 51), 0) | dict.fromkeys(
        range(101, 160), 100
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    assert collect_sorted(
        near_duplicate_groups(make_docs_df(spark, texts))
    ) == brute_force(texts, 80)
