"""Verify that results are unchanged when a task fails after emitting its rows and is retried."""

import pytest
from pyspark import TaskContext

from starkeep.llm import queries


@pytest.fixture
def lose_first_attempts(spark, monkeypatch):
    """Yield a function that makes each ``mapInArrow`` task fail at the end of its first attempt."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    retries = spark.sparkContext.accumulator(0)

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            retries.add(1)

        return map_in_arrow(df, fail_first_attempt, schema)

    def inject_failures():
        spark.sparkContext.setLogLevel("OFF")
        monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
        return retries

    yield inject_failures
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.parametrize(
    "query",
    [
        queries.huffman_token_files,
        queries.best_fit_packing,
        queries.posting_list_neighbours,
        queries.minhash_near_duplicates,
        queries.suffix_array_dedup,
        queries.attention_lm_scores,
        queries.line_dedup,
        queries.kneser_ney_toxicity,
        queries.bpe_round_trip,
        queries.embedding_near_duplicates,
    ],
)
def test_task_retries_do_not_change_results(
    spark, small_folder, lose_first_attempts, query
):
    expected = sorted(query(spark, small_folder).collect())
    retries = lose_first_attempts()
    actual = sorted(map(tuple, query(spark, small_folder).collect()))
    assert retries.value > 0
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
