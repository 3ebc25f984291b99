"""Running aggregates over the change log and orders, persisted after every micro-batch.

Spark's state store tracks the rows already seen. Each batch writes only the groups it changed to
its own partition, so a replayed batch overwrites only its own output. The partitions are
periodically compacted into a snapshot to keep reads cheap.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from itertools import count, islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, first, lit
from pyspark.sql.streaming import StreamingQuery

from starkeep.errors import NotInitializedError
from starkeep.functions.clock import truncate_to_day, truncate_to_hour
from starkeep.model.source import (
    CHANGE_LOG_KEY,
    SOURCE_ROW_KEY,
    ORDER_HEADERS,
    OrderStatus,
)
from starkeep.model.table import MONEY_SUM, Table
from starkeep.operators.changes import get_changes_between, collapse_changes
from starkeep.operators.grouping import latest_per_key
from starkeep.operators.timeline import Timeline
from starkeep.plans.sales.orders import ORDER_ID, has_status
from starkeep.session import changed_settings
from starkeep.sources.folders import Folder
from starkeep.sources.staging import StagingArea
from starkeep.streaming import runner

BATCHES_PER_GATHERING = 32

_NEW_ORDERS = Table(
    "new_orders",
    ORDER_HEADERS.pick("customer_id", "order_date", "subtotal", "tax_amt", "freight"),
)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side. A key is new as long as it has only one arrival time.
    """
    is_new = F.min("_arrived") == F.max("_arrived")
    first_values = [
        first(name).alias(name) for name in stream.columns if name not in keys
    ]
    return (
        stream.withColumn("_arrived", current_timestamp())
        .groupBy(*keys)
        .agg(*first_values, is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


class Monitor(ABC):
    """A persisted result and the checkpoint of the streaming query that maintains it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query; see ``runner.start`` for ``interval``.

        The number of state ``partitions`` is fixed on first start and defaults to the session's
        shuffle partition count. Every batch processes all of them, however few rows it has.
        """
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        stateful_stream = self._track(stream)
        with changed_settings(self.spark, shuffle_conf):
            return runner.start(
                stateful_stream, self._store, f"{self.folder}/progress", interval
            )

    def result(self) -> DataFrame:
        """Return the result as of the last persisted batch."""
        return self._combine(self._stored())

    def _stored(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot and later completed batches, up to ``before`` (exclusive)."""
        folder = Folder(self.spark, self.folder)
        snapshots = folder / "gathered"
        batches = folder / "result"
        complete_snapshots = (
            name for name in snapshots.names()[::-1] if (snapshots / name).is_written()
        )
        latest_snapshot = next(complete_snapshots, None)
        batch_ids = islice(count(), int(latest_snapshot or 0), before)
        batch_folders = (batches / f"batch={batch_id}" for batch_id in batch_ids)
        dfs = (
            [self.spark.read.parquet((snapshots / latest_snapshot).path)]
            if latest_snapshot
            else []
        )
        if paths := [
            batch.path for batch in takewhile(Folder.is_written, batch_folders)
        ]:
            dfs.append(self.spark.read.option("basePath", batches.path).parquet(*paths))
        if not dfs:
            raise NotInitializedError(f"{self.folder} holds no result yet")
        return reduce(DataFrame.unionByName, dfs)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Folder(self.spark, f"{self.folder}/gathered/{batch_id:012d}")
        if (
            batch_id
            and batch_id % BATCHES_PER_GATHERING == 0
            and not snapshot.is_written()
        ):
            compacted = self._combine(self._stored(before=batch_id)).withColumn(
                "batch", lit(-1)
            )
            compacted.write.parquet(snapshot.path, mode="overwrite")
        batch_df.write.parquet(
            f"{self.folder}/result/batch={batch_id}", mode="overwrite"
        )

    @abstractmethod
    def _track(self, stream: DataFrame) -> DataFrame:
        """Build the stateful part of the query."""

    @abstractmethod
    def _combine(self, batch_outputs: DataFrame) -> DataFrame:
        """Merge the outputs of all batches, tagged with their ``batch`` ID, into the result."""


class PendingChanges(Monitor):
    """Tracks the net change per source row after a version; 'none' if inserted then deleted."""

    def __init__(self, spark: SparkSession, folder: str, since: int):
        super().__init__(spark, folder)
        self.since = since

    def _track(self, stream: DataFrame) -> DataFrame:
        return collapse_changes(get_changes_between(stream, self.since)).fillna(
            {"net_operation": "none"}
        )

    def _combine(self, batch_outputs: DataFrame) -> DataFrame:
        return latest_per_key(batch_outputs, SOURCE_ROW_KEY, ["batch"]).drop("batch")


class ChangeActivity(Monitor):
    """Counts distinct changes per commit hour, table and operation."""

    _GROUP = ("hour_start", "source_table", "change_operation")

    def _track(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("changed_columns"), CHANGE_LOG_KEY)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        activity_columns = {
            "hour_start": truncate_to_hour("commit_time"),
            "change_count": lit(1),
            "last_version": col("change_version"),
        }
        super()._store(self._combine(batch_df.withColumns(activity_columns)), batch_id)

    def _combine(self, batch_outputs: DataFrame) -> DataFrame:
        return batch_outputs.groupBy(*self._GROUP).agg(
            F.sum("change_count").alias("change_count"),
            F.max("last_version").alias("last_version"),
        )


class DailyRevenue(Monitor):
    """Tracks shipped order count and total due per order day and sales person at order time.

    The stream only deduplicates orders. The sales person is joined per batch, outside the stateful
    query, because only there can adaptive query execution split a skewed customer key.
    """

    _GROUP = ("order_day", "sales_person")

    def __init__(self, spark: SparkSession, folder: str, customer_history: DataFrame):
        super().__init__(spark, folder)
        lookup_columns = {"sales_person": "sales_person"}
        self.customers = Timeline.of(customer_history, "customer_id", lookup_columns)

    def _track(self, stream: DataFrame) -> DataFrame:
        shipped = stream.where(has_status(OrderStatus.SHIPPED))
        return deduplicate_stream(
            shipped.select(ORDER_ID, *_NEW_ORDERS.columns), [ORDER_ID]
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        staging = StagingArea(self.spark, f"{self.folder}/staging")
        orders = staging.stage(batch_df, _NEW_ORDERS, f"batch-{batch_id}")
        batch_totals = (
            self.customers.attach(orders.rows, "order_date")
            .withColumn("order_day", truncate_to_day("order_date"))
            .groupBy(*self._GROUP)
            .agg(
                F.count("*").alias("order_count"),
                expr("sum(subtotal + tax_amt + freight)")
                .cast(MONEY_SUM)
                .alias("total_due"),
            )
        )
        super()._store(batch_totals, batch_id)
        orders.clear()

    def _combine(self, batch_outputs: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("order_count", "total_due")]
        return batch_outputs.groupBy(*self._GROUP).agg(*totals)
