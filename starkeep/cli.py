"""Run warehouse jobs from the command line."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from starkeep.errors import StarkeepError
from starkeep.functions.clock import WAREHOUSE_ZONE
from starkeep.model.sales import FACT_SALES
from starkeep.model.source import CHANGE_LOG, ORDER_HEADERS
from starkeep.plans.changes.log import trim_log
from starkeep.plans.dimensions import DIMENSIONS, loads
from starkeep.plans.dimensions.backlog import merge_backlog
from starkeep.plans.maintenance.repair import publish_repairs
from starkeep.plans.sales.loads import load_sales
from starkeep.plans.sync import jobs
from starkeep.plans.sync.snapshot import snapshot_source
from starkeep.session import build_session
from starkeep.sources.readers import CatalogSource, JdbcSource, ParquetSource, Source
from starkeep.sources.sinks import VersionedTableStore
from starkeep.streaming.history import stream_history
from starkeep.streaming.loads import stream_change_log, stream_facts
from starkeep.streaming.runner import read_file_stream
from starkeep.warehouse import Run, Warehouse

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_LOAD_FUNCTIONS = {
    "initial": loads.initial_load,
    "incremental": loads.incremental_load,
    "resync": loads.full_resync,
}

_OPTIONS = {
    "source": {
        "required": True,
        "help": "a folder of Parquet tables, catalog:DATABASE, or a .json file of JDBC settings",
    },
    "warehouse": {"required": True, "help": "the warehouse's folder"},
    "zone": {
        "default": WAREHOUSE_ZONE,
        "help": "the time zone in which orders are dated",
    },
    "max-set-aside": {"type": int, "help": "fail a run that would set aside more rows"},
    "run-id": {"required": True, "help": "names the run; repeat it to restart the run"},
    "dimension": {"required": True, "choices": list(_DIMENSIONS)},
    "mode": {"default": "incremental", "choices": list(_LOAD_FUNCTIONS)},
    "version": {
        "required": True,
        "type": int,
        "help": "the change version the tables stand at",
    },
    "input": {"required": True, "help": "the folder in which the files arrive"},
    "output": {"required": True, "help": "the folder to publish to"},
    "database": {"required": True, "help": "the catalog database that holds the views"},
    "interval": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "query": {"required": True, "help": "Spark SQL over the warehouse's views"},
    "save-to": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
}
_WAREHOUSE_OPTIONS = ("warehouse", "zone", "max-set-aside")


def open_source(spark: SparkSession, location: str) -> Source:
    """Open the source given by a CLI argument. A versioned store resolves to its latest version."""
    if location.endswith(".json"):
        return JdbcSource(
            spark, **json.loads(Path(location).read_text(encoding="utf-8"))
        )
    if location.startswith("catalog:"):
        return CatalogSource(spark, location.removeprefix("catalog:"))
    return VersionedTableStore(spark, location).latest() or ParquetSource(
        spark, location
    )


def _print_runs(*runs: Run) -> None:
    for run in runs:
        print(json.dumps(asdict(run), default=str))


def _bootstrap(args: Namespace) -> None:
    """Build the warehouse from scratch."""
    _print_runs(*jobs.bootstrap(args.source, args.warehouse))


def _import_warehouse(args: Namespace) -> None:
    """Import the dimension histories and any facts from an existing warehouse."""
    histories = {dim: args.source.read(dim.history_table) for dim in DIMENSIONS}
    facts = (
        args.source.read(FACT_SALES)
        if args.source.has(FACT_SALES)
        else args.warehouse.facts()
    )
    _print_runs(*jobs.adopt_warehouse(histories, facts, args.warehouse, args.version))


def _sync(args: Namespace) -> None:
    """Load changed customers and products, then newly shipped orders."""
    _print_runs(*jobs.daily_sync(args.source, args.warehouse, args.run_id))


def _backfill(args: Namespace) -> None:
    """Backfill initial versions of missing customers and products, and load their orders."""
    _print_runs(*jobs.backfill(args.source, args.warehouse, args.run_id))


def _publish(args: Namespace) -> None:
    """Publish the dimensions and facts as catalog views that subsequent runs refresh."""
    jobs.publish_warehouse(args.warehouse, args.database)


def _repair_history(args: Namespace) -> None:
    """Publish both dimension histories with overlaps resolved, plus a surrogate key mapping."""
    histories = {dim: args.warehouse.history(dim) for dim in DIMENSIONS}
    print(
        publish_repairs(
            histories, VersionedTableStore(args.warehouse.spark, args.output)
        ).folder.path
    )


def _load_dimension(args: Namespace) -> None:
    """Load a single dimension in the selected mode."""
    _print_runs(
        _LOAD_FUNCTIONS[args.mode](
            args.dimension, args.source, args.warehouse, args.run_id
        )
    )


def _load_sales(args: Namespace) -> None:
    """Append shipped orders that are missing from the fact table."""
    _print_runs(load_sales(args.source, args.warehouse, args.run_id))


def _merge_backlog(args: Namespace) -> None:
    """Merge staged change files into a dimension history, in run order."""
    _print_runs(*merge_backlog(args.dimension, args.input, args.warehouse))


def _compact(args: Namespace) -> None:
    """Compact per-run directories to speed up table reads."""
    _print_runs(*jobs.compact_warehouse(args.warehouse, args.run_id))


def _stream_changes(args: Namespace) -> None:
    """Stream incoming change-log files into a dimension history."""
    change_log = read_file_stream(args.warehouse.spark, CHANGE_LOG, args.input)
    query = stream_change_log(
        args.dimension, change_log, args.source, args.warehouse, args.interval
    )
    query.awaitTermination()


def _stream_extracts(args: Namespace) -> None:
    """Stream staged change files into a dimension history."""
    changes = read_file_stream(
        args.warehouse.spark, args.dimension.extract_table, args.input
    )
    stream_history(
        args.dimension, changes, args.warehouse, args.interval
    ).awaitTermination()


def _stream_orders(args: Namespace) -> None:
    """Update the fact table from a stream of order headers."""
    headers = read_file_stream(args.warehouse.spark, ORDER_HEADERS, args.input)
    stream_facts(headers, args.source, args.warehouse, args.interval).awaitTermination()


def _snapshot(args: Namespace) -> None:
    """Write a consistent snapshot of the source at a single change version."""
    print(snapshot_source(args.source, args.output).folder.path)


def _trim_change_log(args: Namespace) -> None:
    """Publish the change log without entries older than the retention period."""
    print(trim_log(args.source, args.output).folder.path)


def _run_sql(args: Namespace) -> None:
    """Query dim_customer, dim_product, fact_sales, run_log and column_lineage."""
    jobs.register_views(args.warehouse)
    result = args.warehouse.spark.sql(args.query)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=False)


_COMMANDS: dict[str, tuple[Callable[[Namespace], None], Sequence[str]]] = {
    "bootstrap": (_bootstrap, ("source", *_WAREHOUSE_OPTIONS)),
    "adopt": (_import_warehouse, ("source", "version", *_WAREHOUSE_OPTIONS)),
    "sync": (_sync, ("source", "run-id", *_WAREHOUSE_OPTIONS)),
    "backfill": (_backfill, ("source", "run-id", *_WAREHOUSE_OPTIONS)),
    "publish": (_publish, ("database", *_WAREHOUSE_OPTIONS)),
    "repair": (_repair_history, ("output", *_WAREHOUSE_OPTIONS)),
    "load-dimension": (
        _load_dimension,
        ("dimension", "mode", "source", "run-id", *_WAREHOUSE_OPTIONS),
    ),
    "load-sales": (_load_sales, ("source", "run-id", *_WAREHOUSE_OPTIONS)),
    "merge-backlog": (_merge_backlog, ("dimension", "input", *_WAREHOUSE_OPTIONS)),
    "consolidate": (_compact, ("run-id", *_WAREHOUSE_OPTIONS)),
    "stream-changes": (
        _stream_changes,
        ("dimension", "input", "source", "interval", *_WAREHOUSE_OPTIONS),
    ),
    "stream-extracts": (
        _stream_extracts,
        ("dimension", "input", "interval", *_WAREHOUSE_OPTIONS),
    ),
    "stream-orders": (
        _stream_orders,
        ("input", "source", "interval", *_WAREHOUSE_OPTIONS),
    ),
    "snapshot": (_snapshot, ("source", "output")),
    "trim-log": (_trim_change_log, ("source", "output")),
    "sql": (_run_sql, ("query", "save-to", *_WAREHOUSE_OPTIONS)),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starkeep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if it raises ``StarkeepError``, else 0."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if "source" in args:
        args.source = open_source(spark, args.source)
    if "warehouse" in args:
        args.warehouse = Warehouse(spark, args.warehouse, args.zone, args.max_set_aside)
    if "dimension" in args:
        args.dimension = _DIMENSIONS[args.dimension]
    try:
        args.run(args)
    except StarkeepError as error:
        print(f"starkeep: {error}", file=sys.stderr)
        return 1
    return 0
