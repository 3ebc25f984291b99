"""End-to-end CLI tests, from snapshotting the source to querying the warehouse."""

import json
import shutil

import pytest

from starkeep.cli import main
from starkeep.plans.defaults import LAST_SYNC_VERSION
from starkeep.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str) -> str:
        assert main(args) == 0
        return capsys.readouterr().out

    return run_command


def parse_json_lines(output: str) -> list[dict]:
    return [json.loads(line) for line in output.splitlines()]


def test_snapshot_adopt_sync_and_query(spark, run, small_folder, tmp_path):
    source_arg = f"--source={tmp_path}/landed"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    run("snapshot", f"--source={small_folder}", f"--output={tmp_path}/landed")
    run(
        "adopt",
        f"--source={small_folder}",
        f"--version={LAST_SYNC_VERSION}",
        warehouse_arg,
    )
    sync_runs = parse_json_lines(
        run("sync", source_arg, warehouse_arg, "--run-id=monday")
    )
    assert all(entry["rows_added"] for entry in sync_runs)

    input_arg = f"--input={small_folder}/product_extract.parquet"
    merge_runs = parse_json_lines(
        run("merge-backlog", "--dimension=product", input_arg, warehouse_arg)
    )
    run("consolidate", "--run-id=tidy", warehouse_arg)
    run(
        "sql",
        warehouse_arg,
        "--query=SELECT * FROM dim_product",
        f"--save-to={tmp_path}/products",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/products").count()
        == merge_runs[-1]["table_rows"]
    )
    output = run("sql", warehouse_arg, "--query=SELECT count(*) FROM fact_sales")
    assert f"|{sync_runs[-1]['table_rows']} " in output


def test_initial_dimension_loads_then_streaming_loads(
    spark, run, small_folder, tmp_path
):
    source_arg = f"--source={small_folder}"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"

    def stage_input(table: str) -> str:
        (tmp_path / table).mkdir()
        shutil.copy(f"{small_folder}/{table}.parquet", tmp_path / table)
        return f"--input={tmp_path / table}"

    for dimension_arg in ("--dimension=customer", "--dimension=product"):
        run(
            "load-dimension",
            dimension_arg,
            "--mode=initial",
            "--run-id=first",
            source_arg,
            warehouse_arg,
        )
    run(
        "stream-changes",
        "--dimension=customer",
        stage_input("change_log"),
        source_arg,
        warehouse_arg,
    )
    run(
        "stream-extracts",
        "--dimension=product",
        stage_input("product_extract"),
        warehouse_arg,
    )
    run("stream-orders", stage_input("order_header"), source_arg, warehouse_arg)

    run_log = Warehouse(spark, f"{tmp_path}/warehouse").log.report().collect()
    assert [(entry.run_kind, entry.rows_added > 0) for entry in run_log] == [
        ("initial", True),
        ("stream", False),
        ("initial", True),
        ("journal", True),
        ("stream", True),
    ]


def test_error_prints_message_and_returns_nonzero_exit_code(
    spark, small_folder, tmp_path, capsys
):
    assert (
        main(
            [
                "sync",
                f"--source={small_folder}",
                f"--warehouse={tmp_path}",
                "--run-id=a",
            ]
        )
        == 1
    )
    assert "run its initial load first" in capsys.readouterr().err
