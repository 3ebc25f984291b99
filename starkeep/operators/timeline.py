"""Point-in-time join: look up the version of an entity that was valid at a given timestamp.

A version is valid from its effective date to its expiration date, inclusive. If versions overlap,
the one with the highest surrogate key takes precedence.

An equi-join on the key followed by a range filter would compare every fact of an entity with
every one of its versions. This is badly skewed, because best sellers have both the most facts and
the most versions. The history is therefore preprocessed:

1. The time range of an entity with many versions is split into cells (time buckets), recursively,
   until no cell holds more than ``max_spans`` validity spans. Most entities need only one cell.
2. Within each cell, overlapping spans are resolved into non-overlapping segments.

Each fact then joins on entity and cell and matches at most one segment. The cost per fact is
bounded regardless of the number of versions, and the facts need no aggregation after the join.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, sequence, when

from starkeep.functions.clock import (
    MIN_EFFECTIVE_DATE,
    EPOCH,
    MAX_EXPIRATION_DATE,
    epoch_micros,
)
from starkeep.model.dimension import EFFECTIVE_DATE, EXPIRATION_DATE, SURROGATE_KEY
from starkeep.operators.grouping import (
    broadcast_if_small,
    aggregate_by_key,
    mask_partitioning,
)
from starkeep.sources.scratch import materialize

MAX_SPANS = 256
FANOUT = 64

# A cell with more spans than this has two non-sentinel bounds, so splitting it makes progress.
_MIN_SPAN_LIMIT = 10

# Times are epoch microseconds. These two sentinels mark spans that extend past the cell boundary.
_FAR_PAST, _FAR_FUTURE = -(2**62), 2**62
_SENTINEL_MICROS = (
    _FAR_PAST,
    (MIN_EFFECTIVE_DATE - EPOCH) // timedelta(microseconds=1),
    (MAX_EXPIRATION_DATE - EPOCH) // timedelta(microseconds=1),
    _FAR_FUTURE,
)


def _root_cell_id() -> Column:
    """Return the ID of the root cell that every entity starts with."""
    return expr("1L")


def _subcell_index(time_col: str) -> Column:
    """Return the subcell index for a time, clamping out-of-range times to the outer subcells."""
    return expr(f"least(greatest(({time_col} - _origin) div _width, 0), {FANOUT - 1})")


def _subcell_id(index: Column) -> Column:
    return col("_cell") * FANOUT + index


def _find_oversized_cells(spans: DataFrame, key: str, max_spans: int) -> DataFrame:
    """Return the cells to split, each with a uniform grid over its spans' start and end times."""
    start_sql, end_sql = (
        f"CASE WHEN {bound} NOT IN {_SENTINEL_MICROS} THEN {bound} END"
        for bound in ("_first", "_last")
    )
    return (
        spans.groupBy(key, "_cell")
        .agg(
            expr("count(*) AS _spans"),
            expr(f"coalesce(min(least({start_sql}, {end_sql})), 0) AS _origin"),
            expr(f"coalesce(max(greatest({start_sql}, {end_sql})), 0) AS _end"),
        )
        .where(col("_spans") > max_spans)
        .select(
            key,
            "_cell",
            "_origin",
            expr(f"(_end - _origin) div {FANOUT} + 1 AS _width"),
        )
    )


def _split_spans(spans: DataFrame, key: str) -> DataFrame:
    """Clip spans to subcells and deduplicate identical spans, keeping the highest surrogate key."""
    first_index = _subcell_index("_first")
    last_index = _subcell_index("_last")
    index = col("_part")
    return (
        spans.withColumn("_part", explode(sequence(first_index, last_index)))
        .groupBy(
            key,
            _subcell_id(index).alias("_cell"),
            when(index == first_index, col("_first"))
            .otherwise(_FAR_PAST)
            .alias("_first"),
            when(index == last_index, col("_last"))
            .otherwise(_FAR_FUTURE)
            .alias("_last"),
        )
        .agg(F.max("_version").alias("_version"))
    )


def _build_segments(spans: DataFrame, key: str) -> DataFrame:
    """Resolve each cell's spans into disjoint ``[_from, _until)`` segments of one version each."""
    bounds = "array_sort(array_union(_spans._first, transform(_spans._last, last -> last + 1)))"
    active_version = (
        "array_max(filter(_spans, s -> bound BETWEEN s._first AND s._last)._version)"
    )
    steps = f"transform({bounds}, bound -> struct(bound AS _from, {active_version} AS _version))"
    transitions = "filter(_steps, (step, i) -> NOT (step._version <=> get(_steps, i - 1)._version))"
    segment = "struct(turn._from, get(_turns, i + 1)._from AS _until, turn._version)"
    segments = f"transform(_turns, (turn, i) -> {segment})"
    single_segment = "struct(_spans[0]._first AS _from, _spans[0]._last + 1 AS _until, _spans[0]._version)"
    cell_spans = expr("collect_list(struct(_first, _last, _version)) AS _spans")
    return (
        aggregate_by_key(spans, [key, "_cell"], cell_spans)
        .withColumn("_steps", expr(f"if(size(_spans) > 1, {steps}, NULL)"))
        .withColumn("_turns", expr(transitions))
        .selectExpr(
            f"`{key}` AS _segment_key",
            "_cell AS _segment_cell",
            f"inline(coalesce({segments}, array({single_segment})))",
        )
        .where("_version IS NOT NULL")
    )


@dataclass(frozen=True)
class Timeline:
    """A dimension history preprocessed for reuse across point-in-time joins.

    Attributes:
        cuts: One DataFrame per level, holding the cells that were split and their grids.
    """

    key: str
    outputs: tuple[str, ...]
    segments: DataFrame
    cuts: tuple[DataFrame, ...]

    @classmethod
    def of(
        cls,
        history: DataFrame,
        key: str,
        columns: Mapping[str, str],
        max_spans: int | None = None,
    ) -> "Timeline":
        """Build a timeline from a history. ``columns`` maps output names to history columns."""
        max_spans = max_spans or MAX_SPANS
        if max_spans < _MIN_SPAN_LIMIT:
            raise ValueError(f"max_spans must be at least {_MIN_SPAN_LIMIT}")

        projection = ", ".join(
            f"`{column}` AS `{name}`" for name, column in columns.items()
        )
        spans = history.where(f"{EFFECTIVE_DATE} <= {EXPIRATION_DATE}").select(
            key,
            _root_cell_id().alias("_cell"),
            epoch_micros(EFFECTIVE_DATE).alias("_first"),
            epoch_micros(EXPIRATION_DATE).alias("_last"),
            expr(f"struct({SURROGATE_KEY} AS _rank, {projection}) AS _version"),
        )

        leaf_spans, grids = [], []
        while not (
            oversized_cells := _find_oversized_cells(spans, key, max_spans)
        ).isEmpty():
            oversized_cells = materialize(oversized_cells)
            grid = broadcast_if_small(oversized_cells, oversized_cells.count())
            grids.append(grid)
            leaf_spans.append(spans.join(grid, [key, "_cell"], "left_anti"))
            spans = materialize(_split_spans(spans.join(grid, [key, "_cell"]), key))

        all_spans = reduce(DataFrame.unionByName, leaf_spans, spans)
        return cls(key, tuple(columns), _build_segments(all_spans, key), tuple(grids))

    def attach(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the columns of the version valid at ``time_col``, or nulls if there is none."""
        probe_df = df.withColumns(
            {"_at": epoch_micros(time_col), "_cell": _root_cell_id()}
        )
        for grid in self.cuts:
            cell_id = when(isnull("_width"), col("_cell")).otherwise(
                _subcell_id(_subcell_index("_at"))
            )
            probe_df = (
                probe_df.join(grid, [self.key, "_cell"], "left")
                .withColumn("_cell", cell_id)
                .drop("_origin", "_width")
            )
        join_condition = expr(
            f"`{self.key}` = _segment_key AND _cell = _segment_cell "
            "AND _from <= _at AND _at < _until"
        )
        # Avoid a broadcast join: either side may contain exploded rows, whose count the planner
        # cannot estimate. A shuffle hash join on the segments also avoids sorting the probe side.
        segments = self.segments.hint("shuffle_hash")
        joined_df = mask_partitioning(
            probe_df.join(segments, join_condition, "left"), [self.key]
        )
        return joined_df.select(
            *df.columns, *(f"_version.{name}" for name in self.outputs)
        )
