"""Tests for dimension history loads: stored output, validation and recovery from interruption."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from starkeep import errors
from starkeep.model import source as tables
from starkeep.model.dimension import Dimension, ScdType
from starkeep.operators.changes import build_dependencies
from starkeep.operators.sets import filter_by_keys
from starkeep.plans.changes.log import trim_log
from starkeep.plans.dimensions import CUSTOMER, PRODUCT
from starkeep.plans.dimensions.backlog import merge_backlog
from starkeep.plans.dimensions.loads import (
    consolidate_history,
    full_resync,
    incremental_load,
    initial_load,
    stage_changes,
)
from starkeep.plans.dimensions.presentation import build_dimension_view
from starkeep.session import run_concurrently
from starkeep.streaming.loads import load_log_batch
from starkeep.warehouse import RunKind, Warehouse
from tests.rows import has_same_rows, make_table_df, values
from tests.staged import VERSION_COLUMNS, make_change_row, version

FIRST_CUSTOMER_KEY = {"customer_id": 1}


@pytest.fixture
def seeded(shop, warehouse):
    initial_load(CUSTOMER, shop.source(), warehouse, "first")
    return warehouse


def set_aside(warehouse, dimension):
    quarantined_df = warehouse.set_aside(dimension.job, dimension.set_aside_table)
    return values(quarantined_df, "ct_key", "reason")


def test_initial_load_quarantines_customers_without_exactly_one_office(shop, warehouse):
    shop.add_office(1, 300)
    shop.delete(tables.ADDRESS_LINKS, customer_id=2)
    run = initial_load(CUSTOMER, shop.source(), warehouse, "first")
    assert set_aside(warehouse, CUSTOMER) == [
        (1, "several_rows"),
        (1, "several_rows"),
        (2, "missing_main_office_address_line1"),
    ]
    assert (run.rows_added, run.rows_set_aside, run.sync_ct_version) == (
        3,
        3,
        shop.version,
    )
    assert warehouse.staging.pending() == []


def test_strict_warehouse_loads_nothing_if_any_row_is_invalid(spark, shop, tmp_path):
    shop.add_office(1, 300)
    strict_warehouse = Warehouse(spark, str(tmp_path), max_set_aside=0)
    with pytest.raises(errors.TooManyQuarantinedRowsError):
        initial_load(CUSTOMER, shop.source(), strict_warehouse, "first")
    assert (
        strict_warehouse.history(CUSTOMER).isEmpty()
        and strict_warehouse.log.frame().isEmpty()
    )


def test_initial_load_is_idempotent_for_same_run_id_and_rejects_new_id(shop, seeded):
    assert initial_load(CUSTOMER, shop.source(), seeded, "first").run_number == 1
    with pytest.raises(errors.AlreadyInitializedError):
        initial_load(CUSTOMER, shop.source(), seeded, "second")


def test_incremental_load_requires_previous_run(shop, warehouse):
    with pytest.raises(errors.NotInitializedError):
        incremental_load(CUSTOMER, shop.source(), warehouse, "next")


def test_rejects_path_traversal_in_run_id(shop, warehouse):
    with pytest.raises(ValueError):
        initial_load(CUSTOMER, shop.source(), warehouse, "../../elsewhere")


def test_deleted_customer_is_flagged_until_reinserted(shop, seeded):
    def get_flags():
        customer_df = build_dimension_view(CUSTOMER, seeded.history(CUSTOMER)).where(
            "customer_id = 1"
        )
        return values(customer_df, "row_current_flag", "row_deleted_flag")

    shop.delete(tables.CUSTOMERS, **FIRST_CUSTOMER_KEY)
    incremental_load(CUSTOMER, shop.source(), seeded, "deleted")
    assert get_flags() == [(False, True)]
    shop.insert(tables.CUSTOMERS, **FIRST_CUSTOMER_KEY)
    incremental_load(CUSTOMER, shop.source(), seeded, "created")
    assert get_flags() == [(False, False), (True, False)]


def test_uncommitted_run_is_not_visible_and_retry_includes_newer_changes(
    spark, shop, seeded
):
    before_df = seeded.history(CUSTOMER)
    shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone="early")
    load, staged = stage_changes(CUSTOMER, shop.source(), seeded, "next")
    load.merge(staged)

    reopened_warehouse = Warehouse(spark, seeded.folder.path)
    assert has_same_rows(reopened_warehouse.history(CUSTOMER), before_df)
    shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone="late")
    run = incremental_load(CUSTOMER, shop.source(), reopened_warehouse, "next")
    customer_df = seeded.history(CUSTOMER).where("customer_id = 1")
    assert values(customer_df, "phone", "row_current_flag") == [
        (None, False),
        ("late", True),
    ]
    assert (run.table_rows, run.last_key) == (6, 6)
    assert reopened_warehouse.staging.pending() == []
    with pytest.raises(errors.StarkeepError, match="is logged"):
        stage_changes(CUSTOMER, shop.source(), reopened_warehouse, "next")


def test_runs_write_only_changed_versions_until_consolidation(spark, shop, seeded):
    for phone in ("one", "two"):
        shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone=phone)
        incremental_load(CUSTOMER, shop.source(), seeded, phone)
        assert seeded.read(CUSTOMER.history_table, [phone]).count() == 2
    before_df = seeded.history(CUSTOMER)

    consolidate_history(CUSTOMER, seeded, "tidy")
    after_df = seeded.history(CUSTOMER)
    assert has_same_rows(after_df, before_df)
    assert {Path(file).parent.name for file in after_df.inputFiles()} == {"run_id=tidy"}
    assert seeded.history(CUSTOMER, as_of_run=2).count() == 6
    assert seeded.log.synced_version(CUSTOMER.job) == shop.version


def test_expired_changes_block_incremental_load_until_resync(shop, seeded, tmp_path):
    shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone="lost")
    trim_time = shop.clock + timedelta(days=3)
    trimmed_source = trim_log(shop.source(), str(tmp_path / "log"), now=trim_time)
    log_tables = (tables.CHANGE_LOG, tables.CHANGE_RETENTION)
    source = shop.source().replacing(
        {table: trimmed_source.read(table) for table in log_tables}
    )
    with pytest.raises(errors.ChangesExpiredError):
        incremental_load(CUSTOMER, source, seeded, "next")

    assert full_resync(CUSTOMER, source, seeded, "resync").rows_added == 1
    resynced_df = seeded.history(CUSTOMER)
    assert (
        incremental_load(CUSTOMER, source, seeded, "next").sync_ct_version
        == shop.version
    )
    full_resync(CUSTOMER, source, seeded, "again")
    assert has_same_rows(seeded.history(CUSTOMER), resynced_df)


def test_repeated_trim_preserves_retention_metadata(shop, tmp_path):
    trimmed_once = trim_log(
        shop.source(), str(tmp_path), now=shop.clock + timedelta(days=3)
    )
    trimmed_twice = trim_log(trimmed_once, str(tmp_path))
    assert has_same_rows(
        trimmed_twice.read(tables.CHANGE_RETENTION),
        trimmed_once.read(tables.CHANGE_RETENTION),
    )


def test_version_timestamps_use_warehouse_time_zone(spark, shop, seeded):
    shop.clock = datetime(2024, 7, 1, 11, 59)
    shop.update(tables.CUSTOMERS, FIRST_CUSTOMER_KEY, phone="new")
    lima_warehouse = Warehouse(spark, seeded.folder.path, zone="America/Lima")
    _, staged = stage_changes(CUSTOMER, shop.source(), lima_warehouse, "next")
    assert values(staged.rows, "ct_last_mod_time") == [(datetime(2024, 7, 1, 7),)]


def test_new_dimension_requires_only_a_declaration(shop, warehouse):
    model_dimension = Dimension(
        name="model",
        own_table=tables.MODELS,
        fields=tables.MODELS.fields,
        rules={"model_name": ScdType.ORIGINAL},
        entity=lambda source, keys=None: filter_by_keys(
            source.read(tables.MODELS), keys
        ),
        dependencies=lambda source: build_dependencies(
            source.read(tables.DESCRIPTION_LINKS),
            "product_model_id",
            ("description", ["product_description_id"]),
        ),
        related_tables=("description",),
        lineage={"dim_model": {"model": ["model_name"]}},
    )
    initial_load(model_dimension, shop.source(), warehouse, "first")
    shop.update(tables.MODELS, {"product_model_id": 2}, model_name="Short Rake")
    shop.update(
        tables.DESCRIPTIONS, {"product_description_id": 1}, description_text="new"
    )
    incremental_load(model_dimension, shop.source(), warehouse, "next")
    name_counts_df = (
        build_dimension_view(model_dimension, warehouse.history(model_dimension))
        .groupBy("model_name")
        .count()
    )
    assert values(name_counts_df) == [
        ("Long Rake", 2),
        ("Plain Apron", 2),
        ("Sundries", 1),
    ]


@pytest.mark.parametrize("runs_per_pass", [2, 32])
def test_backlog_is_merged_in_run_order_exactly_once(
    spark, warehouse, tmp_path, runs_per_pass
):
    def write_and_merge(subdir, *rows):
        make_table_df(spark, PRODUCT.extract_table, rows).write.parquet(
            str(tmp_path / "in" / subdir)
        )
        return merge_backlog(PRODUCT, str(tmp_path / "in"), warehouse, runs_per_pass)

    conflicting_rows = [
        make_change_row(4, "U", "x", key=2),
        make_change_row(4, "U", "y", key=2),
    ]
    rows = [
        make_change_row(5, "D"),
        make_change_row(4, "U", "b"),
        make_change_row(4, "U", "b"),
        make_change_row(2, "I", "a"),
    ]
    runs = write_and_merge("nested/first", *rows, *conflicting_rows)
    assert [(run.sync_ct_version, run.rows_added) for run in runs] == [
        (2, 1),
        (4, 1),
        (5, 0),
    ]
    assert set_aside(warehouse, PRODUCT) == [(2, "several_rows")] * 2

    assert [
        run.sync_ct_version
        for run in write_and_merge("second", make_change_row(6, "I", "c"))
    ] == [6]
    assert values(warehouse.history(PRODUCT), "surrogate_key", *VERSION_COLUMNS) == [
        (1, *version("a", 2, 4)),
        (2, *version("b", 4, 5)),
        (3, *version("c", 6)),
    ]
    with pytest.raises(errors.OutOfOrderError):
        write_and_merge("late", make_change_row(3, "U", "late"))


def test_runs_per_pass_does_not_affect_run_log_or_history_snapshots(spark, tmp_path):
    rows = [
        make_change_row(run, "UUDI"[run % 4], str(run), key=run % 3)
        for run in range(1, 13)
    ]
    rows += [make_change_row(run, "U", "rival", key=run % 3) for run in (2, 9)]
    make_table_df(spark, PRODUCT.extract_table, rows).write.parquet(
        input_path := str(tmp_path / "in")
    )

    def run_merge(runs_per_pass: int) -> tuple:
        warehouse = Warehouse(spark, str(tmp_path / str(runs_per_pass)))
        runs = merge_backlog(PRODUCT, input_path, warehouse, runs_per_pass)
        snapshots = [values(warehouse.history(PRODUCT, run.run_number)) for run in runs]
        assert list(map(len, snapshots)) == [run.table_rows for run in runs]
        assert [run.run_number for run in runs if run.rows_set_aside] == [2, 9]
        return runs, snapshots

    result_1, result_6, result_12 = run_concurrently(
        spark, *(partial(run_merge, size) for size in (1, 6, 12))
    )
    assert result_1 == result_6 == result_12


def test_rejects_run_id_used_by_different_run_kind(shop, seeded):
    consolidate_history(CUSTOMER, seeded, "day2")
    with pytest.raises(errors.RunIdConflictError):
        incremental_load(CUSTOMER, shop.source(), seeded, "day2")


def test_batch_load_after_streaming_requires_resync(shop, seeded):
    shop.add_customer(6)
    source = shop.source()
    load_log_batch(CUSTOMER, source.read(tables.CHANGE_LOG), source, seeded, "streamed")
    consolidate_history(CUSTOMER, seeded, "tidy")
    with pytest.raises(errors.OutOfOrderError):
        incremental_load(CUSTOMER, source, seeded, "next")
    full_resync(CUSTOMER, source, seeded, "resync")
    incremental_load(CUSTOMER, source, seeded, "next")
    assert seeded.history(CUSTOMER).where("customer_id = 6").count() == 1


def test_run_log_is_compacted_when_file_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("starkeep.warehouse.run_log.MAX_LOG_FILES", 2)
    log, job = warehouse.log, CUSTOMER.job
    for i in range(6):
        log.append(log.last(job).followed_by(str(i), RunKind.STREAM, warehouse.now()))
        assert len(log.frame().inputFiles()) <= 2
    reopened_log = Warehouse(spark, warehouse.folder.path).log
    assert [run.run_number for run in reopened_log.runs(job)] == [1, 2, 3, 4, 5, 6]
