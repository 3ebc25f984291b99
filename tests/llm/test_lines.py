import random
from functools import cache

import pytest
from pyspark.sql.functions import lit

from starkeep.llm.lines import (
    LineMatcher,
    character_hashes,
    compute_line_dedup,
    drop_duplicate_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    make_edge_case_docs_df,
    generate_text,
)


@cache
def edit_distance(a: tuple, b: tuple) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def brute_force(texts: list[str], matcher: LineMatcher, tokenize) -> list[tuple]:
    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        long_enough = min(len(a), len(b)) >= matcher.min_symbols
        return a == b or long_enough and edit_distance(a, b) <= matcher.max_edits

    seen_lines, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(map(tuple, map(tokenize, lines))):
            if line and any(is_near_duplicate(line, other) for other in seen_lines):
                removed_indices.append(index)
            seen_lines.add(line)
        remaining_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((doc_id, "\n".join(remaining_lines), removed_indices))
    return results


@pytest.mark.parametrize(
    ("match", "separator", "symbols"),
    [
        (LineMatcher(), " ", str.split),
        (LineMatcher(max_edits=0), " ", str.split),
        (
            LineMatcher(max_edits=2, min_symbols=9, symbols=character_hashes),
            "",
            str.strip,
        ),
    ],
)
def test_matches_brute_force_on_small_alphabet(spark, match, separator, symbols):
    rng = random.Random(1)

    def generate_line() -> str:
        return separator.join(
            rng.choices("abc", [8, 3, 1], k=rng.choice([0, *range(6, 19)]))
        )

    texts = ["\n".join(generate_line() for _ in range(10)) for _ in range(45)]
    deduplicated_df = compute_line_dedup(make_docs_df(spark, texts), match)
    assert collect_sorted(deduplicated_df) == brute_force(texts, match, symbols)


def test_handles_edge_case_long_and_templated_lines(spark):
    long_line = generate_text(1, 30_000)
    many_lines = "\n".join(f"line {n % 20_000}" for n in range(40_000))
    boilerplate = [
        f"This page was last changed on day {n} of the year" for n in range(300)
    ]
    texts = [
        "one\n\ntwo",
        "three\n\n two\r",
        *EDGE_CASE_TEXTS,
        long_line,
        f"new {long_line}",
        many_lines,
        "ha " * 5000,
    ]
    rows = collect_sorted(
        compute_line_dedup(
            make_edge_case_docs_df(spark, [*texts, "ha " * 4999, *boilerplate])
        )
    )
    assert [row.text for row in rows] == [
        *(
            "one\n\ntwo",
            "three\n",
            *(text or "" for text in EDGE_CASE_TEXTS),
            long_line,
            "",
        ),
        *(
            many_lines[: len(many_lines) // 2],
            "ha " * 5000,
            "",
            boilerplate[0],
            *[""] * 299,
        ),
    ]


def test_keeps_lines_that_share_a_deletion_variant_but_exceed_max_edits(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g h j i"]
    assert [
        row.text
        for row in collect_sorted(compute_line_dedup(make_docs_df(spark, texts)))
    ] == texts


def test_recomputes_n_chars_only_for_modified_documents(spark):
    docs_df = make_docs_df(spark, ["same", "été\nsame", "same\n", None]).withColumn(
        "n_chars", lit(99)
    )
    assert collect_sorted(drop_duplicate_lines(docs_df)) == [
        (0, "same", 99),
        (1, "été", 3),
        (3, None, 99),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_line_dedup(make_docs_df(spark, [])).collect() == []
