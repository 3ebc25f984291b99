"""Compare the hot key operators with brute-force results, using low thresholds to force splits."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from starkeep.functions.clock import MIN_EFFECTIVE_DATE, MAX_EXPIRATION_DATE
from starkeep.model.dimension import EFFECTIVE_DATE, EXPIRATION_DATE
from starkeep.operators.graph import find_ancestors, connected_components
from starkeep.operators.numbering import assign_keys
from starkeep.operators.ordered import OrderedGroups
from starkeep.operators.pairs import find_frequent_pairs
from starkeep.operators.timeline import Timeline
from starkeep.plans.maintenance.queries import history_compaction
from starkeep.plans.quality.queries import history_integrity_audit
from starkeep.plans.reports import queries as reports
from starkeep.statements import load_duckdb_sql
from tests.duck import assert_matches_sql
from tests.rows import make_df, values

MICROSECOND = timedelta(microseconds=1)
HISTORY_SCHEMA = f"surrogate_key long, id long, {EFFECTIVE_DATE} timestamp_ntz, {EXPIRATION_DATE} timestamp_ntz"


@pytest.fixture(scope="module")
def versions() -> list[tuple]:
    """Build history rows for four hot keys and several low-volume keys.

    The hot keys have contiguous, overlapping, tightly clustered and duplicate intervals.
    """
    rng = random.Random(2)

    def random_timestamp(range_micros: int = 10**14) -> datetime:
        return datetime(2023, 1, 1) + rng.randrange(range_micros) * MICROSECOND

    def build_intervals(key: int, timestamps: list[datetime]) -> list[tuple]:
        return [
            (key, *interval)
            for interval in pairwise(
                [MIN_EFFECTIVE_DATE, *sorted(timestamps), MAX_EXPIRATION_DATE]
            )
        ]

    intervals = build_intervals(1, [random_timestamp() for _ in range(300)])
    intervals += [
        (
            2,
            random_timestamp(),
            rng.choice([random_timestamp(), random_timestamp(), MAX_EXPIRATION_DATE]),
        )
        for _ in range(300)
    ]
    intervals += build_intervals(
        3,
        [
            random_timestamp(),
            random_timestamp(),
            *(random_timestamp(40) for _ in range(60)),
        ],
    )
    intervals += [(4, MIN_EFFECTIVE_DATE, MAX_EXPIRATION_DATE)] * 30
    intervals += [
        (rng.randrange(5, 30), random_timestamp(), random_timestamp())
        for _ in range(100)
    ]
    rng.shuffle(intervals)
    return [
        (surrogate_key, *interval) for surrogate_key, interval in enumerate(intervals)
    ]


@pytest.mark.parametrize("max_spans", [10, 1000])
def test_point_in_time_join_picks_max_matching_surrogate_key(
    spark, versions, max_spans
):
    lookups = [
        (key, bound + offset * MICROSECOND)
        for _, key, *bounds in versions
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    lookups += [(1, None), (None, MIN_EFFECTIVE_DATE), (99, MIN_EFFECTIVE_DATE)]
    history_df = make_df(spark, HISTORY_SCHEMA, versions)
    timeline = Timeline.of(history_df, "id", {"sk": "surrogate_key"}, max_spans)
    joined_df = timeline.attach(
        make_df(spark, "id long, at timestamp_ntz", lookups), "at"
    )

    def get_expected_key(key, as_of):
        matching_keys = [
            sk
            for sk, id_, start, end in versions
            if id_ == key and as_of and start <= as_of <= end
        ]
        return max(matching_keys, default=None)

    assert Counter(values(joined_df)) == Counter(
        (*lookup, get_expected_key(*lookup)) for lookup in lookups
    )
    cell_counts_df = timeline.segments.groupBy("_segment_key", "_segment_cell").count()
    assert cell_counts_df.agg(F.max("count")).first()[0] < 2 * max_spans
    assert bool(timeline.cuts) == (max_spans == 10)


def test_sliced_window_functions_match_unsliced_results(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 2, n]), n, rng.randrange(-9, 9)) for n in range(400)]
    groups = OrderedGroups.of(
        make_df(spark, "id int, n int, x int", rows), "id", ["n"], 20
    )
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 60

    expected = []
    for key, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        _, positions, xs = zip(*group_rows, strict=True)
        window_columns = (
            positions,
            [None, *xs],
            [None, *accumulate(xs, max)],
            accumulate(xs),
        )
        expected += [
            (key, *window_values)
            for window_values in zip(*window_columns, strict=False)
        ]
    windowed = (
        groups.with_previous("previous", ["x"])
        .with_greatest_before("greatest", col("x"))
        .with_running_sum("total", col("x"))
    )
    assert (
        values(windowed.rows, "id", "n", "previous.x", "greatest", "total") == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        history_compaction,
        history_integrity_audit,
        reports.column_change_frequency,
        reports.gross_margin_by_month,
        reports.price_change_impact,
        reports.sales_person_tenures,
    ],
)
def test_queries_match_sql_with_low_hot_key_thresholds(
    spark, awkward_folder, monkeypatch, query
):
    monkeypatch.setattr("starkeep.operators.ordered.MAX_GROUP_ROWS", 5)
    monkeypatch.setattr("starkeep.operators.ordered.MAX_SLICES", 24)
    monkeypatch.setattr("starkeep.operators.timeline.MAX_SPANS", 10)
    monkeypatch.setattr("starkeep.operators.grouping.MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        query(spark, awkward_folder), awkward_folder, load_duckdb_sql(query.__name__)
    )


@pytest.mark.parametrize("least", [1, 3])
def test_frequent_pairs_are_exact_when_baskets_exceed_block_size(spark, least):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(60), size)) for size in [60, 50, 30, 30, 9] + [4] * 80
    ]
    item_support = Counter(item for basket in baskets for item in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, "basket long, item long", basket_items), least, block_size=8
    )
    assert values(pairs_df) == sorted(
        (a, b, n, item_support[a], item_support[b])
        for (a, b), n in pair_support.items()
        if n >= least
    )


def test_frequent_pairs_avoid_enumerating_two_very_large_baskets(spark):
    """Each large basket has five billion pairs, so enumerating them would hang this test."""
    basket_items_df = spark.range(100_000).selectExpr(
        "explode(array(-1, -2, id div 2)) AS basket", "id AS item"
    )
    assert values(
        find_frequent_pairs(basket_items_df, 3).groupBy("baskets").count()
    ) == [(3, 50_000)]


def test_assigned_keys_are_contiguous_batch_ordered_and_partition_independent(spark):
    df = spark.range(5000).withColumn("run", expr("int(id / 2000)"))
    single_partition, multi_partition = (
        assign_keys(
            df.repartition(num_partitions), "key", ["id"], after=2**40, batch=["run"]
        )
        for num_partitions in (1, 7)
    )
    keyed_rows = values(single_partition.rows, "key", "run", "id")
    assert keyed_rows == values(multi_partition.rows, "key", "run", "id")
    assert [key for key, *_ in keyed_rows] == list(
        range(2**40 + 1, single_partition.last_key + 1)
    )
    assert [run for _, run, _ in keyed_rows] == [0] * 2000 + [1] * 2000 + [2] * 1000


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    components = [range(200), range(1000, 1500), range(2000, 2001)]
    edges = [
        *pairwise(components[0]),
        *((1499, leaf) for leaf in components[1]),
        (2000, 2000),
    ]
    labels_df = connected_components(make_df(spark, "a long, b long", edges))
    members_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(members_df, "nodes") == [
        (list(component),) for component in components
    ]


def test_find_ancestors_handles_deep_chain_ending_in_cycle(spark):
    parents = {node: node + 1 for node in range(40)} | {
        40: 35,
        50: 50,
        51: 99,
        52: None,
    }
    expected = []
    for start in parents:
        path = [start]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (start, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    ancestors_df = find_ancestors(
        make_df(spark, "id long, parent long", parents.items()), "id", "parent"
    )
    assert values(ancestors_df) == sorted(expected)
