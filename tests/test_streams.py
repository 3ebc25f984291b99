"""Tests that streaming results stay consistent under late data, duplicates and replay after a crash."""

from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from starkeep.model import source as tables
from starkeep.model.sales import SALES_JOB
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.dimensions.loads import (
    adopt_history,
    consolidate_history,
    initial_load,
)
from starkeep.plans.quality.audits import audit_history
from starkeep.plans.sales.loads import consolidate_facts
from starkeep.streaming.history import load_extract_batch, stream_history
from starkeep.streaming.loads import stream_change_log, stream_facts
from starkeep.streaming.monitors import ChangeActivity, DailyRevenue, PendingChanges
from starkeep.streaming.runner import read_file_stream
from starkeep.warehouse.tables import LOAD_RUN
from tests.rows import make_table_df, values
from tests.staged import VERSION_COLUMNS, make_change_row, version


class FileStreamHarness:
    """Writes rows as Parquet files and runs a streaming query until it has processed them."""

    def __init__(self, spark, folder: Path, table, start_query):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start_query = start_query
        self.numbers = count()

    def _run(self) -> None:
        stream_df = read_file_stream(
            self.spark, self.table, str(self.folder / "inbox"), files_per_batch=1
        )
        self.start_query(stream_df).awaitTermination()

    def deliver(self, *rows: dict) -> None:
        path = self.folder / "inbox" / str(next(self.numbers))
        make_table_df(self.spark, self.table, rows).coalesce(1).write.parquet(str(path))
        self._run()

    def replay_last_batch(self) -> None:
        """Simulate a restart after a crash between processing a micro-batch and committing it."""
        (commits_dir,) = self.folder.rglob("commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        self._run()
        assert last_commit.exists()


def test_late_and_conflicting_runs_rebuild_history_with_stable_surrogate_keys(
    spark, warehouse, tmp_path
):
    existing_row = dict(zip(VERSION_COLUMNS, version("old", 1), strict=True))
    adopt_history(
        PRODUCT,
        make_table_df(spark, PRODUCT.history_table, [existing_row]),
        warehouse,
        None,
    )
    start_query = partial(stream_history, PRODUCT, warehouse=warehouse)
    harness = FileStreamHarness(spark, tmp_path, PRODUCT.extract_table, start_query)
    surrogate_keys = {}

    def get_validated_versions():
        rows = values(warehouse.history(PRODUCT), *VERSION_COLUMNS, "surrogate_key")
        assert all(
            surrogate_keys.setdefault(row[0], row[-1]) == row[-1] for row in rows
        )
        assert warehouse.log.last(PRODUCT.job).table_rows == len(rows)
        return {row[:-1] for row in rows}

    harness.deliver(make_change_row(5, "U", "new"))
    harness.replay_last_batch()
    assert get_validated_versions() == {version("old", 1, 5), version("new", 5)}

    consolidate_history(PRODUCT, warehouse, "tidy")
    harness.deliver(make_change_row(3, "U", "late"), make_change_row(5, "U", "new"))
    assert get_validated_versions() == {
        version("old", 1, 3),
        version("late", 3, 5),
        version("new", 5),
    }

    harness.deliver(make_change_row(5, "U", "rival"))
    assert get_validated_versions() == {version("old", 1, 3), version("late", 3)}

    harness.deliver(
        make_change_row(3, "D"),
        make_change_row(5, "U", "rival"),
        make_change_row(5, "U", "third"),
    )
    assert get_validated_versions() == {version("old", 1)}
    rejected_df = warehouse.set_aside(PRODUCT.job, PRODUCT.set_aside_table)
    assert values(rejected_df, "color") == [
        (None,),
        ("late",),
        ("new",),
        ("rival",),
        ("third",),
    ]


def test_late_and_duplicate_change_log_rows_produce_valid_history(
    spark, shop, warehouse, tmp_path
):
    initial_load(CUSTOMER, shop.source(), warehouse, "first")
    harness = FileStreamHarness(
        spark,
        tmp_path,
        tables.CHANGE_LOG,
        lambda change_log_df: stream_change_log(
            CUSTOMER, change_log_df, shop.source(), warehouse
        ),
    )
    for phone in ("one", "two"):
        shop.update(tables.CUSTOMERS, {"customer_id": 1}, phone=phone)
    *synced_changes, older_change, newer_change = shop.rows[tables.CHANGE_LOG]

    harness.deliver(newer_change)
    harness.replay_last_batch()
    harness.deliver(*synced_changes, older_change, newer_change)
    history_df = warehouse.history(CUSTOMER)
    assert values(history_df.where("customer_id = 1"), "phone") == [(None,), ("two",)]
    assert history_df.count() == 6
    assert audit_history(history_df, CUSTOMER.key).isEmpty()


def test_order_loads_exactly_once_when_status_becomes_shipped(
    spark, shop, warehouse, tmp_path
):
    for dimension in (CUSTOMER, PRODUCT):
        initial_load(dimension, shop.source(), warehouse, "first")
    harness = FileStreamHarness(
        spark,
        tmp_path,
        tables.ORDER_HEADERS,
        lambda headers_df: stream_facts(headers_df, source, warehouse),
    )
    source, (first_order, second_order, *_) = (
        shop.source(),
        shop.rows[tables.ORDER_HEADERS],
    )

    harness.deliver(first_order, first_order, second_order | {"order_status": 1})
    harness.replay_last_batch()
    harness.deliver(first_order, second_order)
    assert values(warehouse.facts(), "sales_order_id") == [(1,), (2,)]
    assert [run.rows_added for run in warehouse.log.runs(SALES_JOB)] == [1, 1]

    for run_id in ("tidy", "nothing-left"):
        consolidate_facts(warehouse, run_id)
    harness.deliver(first_order)
    facts_df = warehouse.facts(LOAD_RUN)
    assert values(facts_df, "sales_order_id", LOAD_RUN) == [(1, 1), (2, 2)]
    assert all("run_id=tidy" in file for file in facts_df.inputFiles())


def make_change_log_row(
    change_version: int, operation: str, changed_columns=None
) -> dict:
    return {
        "change_version": change_version,
        "commit_time": datetime(2024, 1, change_version, 12, 30),
        "source_table": "customer",
        "customer_id": 1,
        "change_operation": operation,
        "changed_columns": changed_columns,
    }


def test_pending_change_is_corrected_by_a_late_insert(spark, tmp_path):
    monitor = PendingChanges(spark, str(tmp_path / "monitor"), since=1)
    harness = FileStreamHarness(spark, tmp_path, tables.CHANGE_LOG, monitor.start)
    result_columns = (
        "net_operation",
        "first_version",
        "last_version",
        "changed_columns",
    )

    harness.deliver(
        make_change_log_row(4, "U", ["b"]),
        make_change_log_row(3, "U", ["a"]),
        make_change_log_row(1, "D"),
    )
    assert values(monitor.result(), *result_columns) == [("U", 3, 4, ["a", "b"])]
    harness.deliver(make_change_log_row(5, "D"), make_change_log_row(2, "I"))
    assert values(monitor.result(), *result_columns) == [("none", 2, 5, None)]


def test_change_activity_deduplicates_redelivered_rows(spark, tmp_path):
    monitor = ChangeActivity(spark, str(tmp_path / "monitor"))
    harness = FileStreamHarness(spark, tmp_path, tables.CHANGE_LOG, monitor.start)
    harness.deliver(make_change_log_row(20, "U"))
    harness.deliver(
        make_change_log_row(20, "U"),
        make_change_log_row(20, "U") | {"customer_id": 2},
        make_change_log_row(1, "U"),
    )
    harness.replay_last_batch()
    assert values(monitor.result(), "hour_start", "change_count") == [
        (datetime(2024, 1, 1, 12), 1),
        (datetime(2024, 1, 20, 12), 2),
    ]


def test_daily_revenue_counts_late_order_once_on_its_order_date(spark, shop, tmp_path):
    empty_history_df = make_table_df(spark, CUSTOMER.history_table, [])
    monitor = DailyRevenue(spark, str(tmp_path / "monitor"), empty_history_df)
    harness = FileStreamHarness(spark, tmp_path, tables.ORDER_HEADERS, monitor.start)
    first_order, second_order, *_ = shop.rows[tables.ORDER_HEADERS]
    harness.deliver(first_order)
    harness.deliver(first_order | {"freight": Decimal(99)}, second_order)
    harness.replay_last_batch()
    assert values(monitor.result()) == [(first_order["order_date"].date(), None, 2, 24)]


def test_compaction_keeps_input_file_count_constant(spark, warehouse):
    def count_input_files() -> int:
        return len(
            warehouse.journal(PRODUCT).inputFiles() + warehouse.log.frame().inputFiles()
        )

    file_counts = []
    for run in (4, 2, 3):
        batch_df = make_table_df(
            spark, PRODUCT.extract_table, [make_change_row(run, "U", str(run))]
        )
        load_extract_batch(PRODUCT, batch_df, warehouse, f"batch-{run}")
        consolidate_history(PRODUCT, warehouse, f"tidy-{run}")
        file_counts.append(count_input_files())
    assert file_counts == [2, 2, 2] and warehouse.log.frame().count() == 6
    expected = [version("2", 2, 3), version("3", 3, 4), version("4", 4)]
    assert values(warehouse.history(PRODUCT), *VERSION_COLUMNS) == expected


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (ChangeActivity, "change_count", [(1,)] * 5),
        (partial(PendingChanges, since=0), "last_version", [(5,)]),
    ],
)
def test_monitor_compacts_earlier_batches(
    spark, tmp_path, monkeypatch, kind, column, expected
):
    monkeypatch.setattr("starkeep.streaming.monitors.BATCHES_PER_GATHERING", 2)
    monitor = kind(spark, str(tmp_path / "monitor"))
    harness = FileStreamHarness(
        spark, tmp_path, tables.CHANGE_LOG, partial(monitor.start, partitions=1)
    )
    for change_version in (1, 5, 2, 4, 3):
        harness.deliver(make_change_log_row(change_version, "U"))
    harness.replay_last_batch()
    assert values(monitor.result(), column) == expected
    assert len({Path(file).parent for file in monitor.result().inputFiles()}) == 2
