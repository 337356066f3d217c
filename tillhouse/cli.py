"""Command-line interface for running warehouse jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audits.landing import file_arrivals
from tillhouse.models.feeds import CUSTOMERS, FEED_BY_NAME, FEEDS, ORDERS, Feed
from tillhouse.models.rules import RULES
from tillhouse.models.vault import SAT_CUSTOMER, SAT_ORDER
from tillhouse.operators.increments import Lookback
from tillhouse.plans.build import (
    BuildFailed,
    BuildReport,
    MartRefresh,
    build,
    run_daily,
)
from tillhouse.plans.export import export_feeds
from tillhouse.plans.inspection import check_warehouse, describe_warehouse
from tillhouse.plans.inventory import land_and_snapshot
from tillhouse.plans.landing import import_landing, land_files
from tillhouse.plans.maintenance import compact_warehouse, unused_folders
from tillhouse.plans.optional import OPTIONAL_TABLES
from tillhouse.plans.retraction import StreamsInTheWay, retract
from tillhouse.plans.vault import backfill_satellite
from tillhouse.plans.warehouse import (
    LAYER_BY_TABLE,
    LAYERS,
    RELATIONS,
    Warehouse,
    open_landing_extract,
)
from tillhouse.queries import (
    audits,
    customers,
    inventory,
    marts,
    orders,
    predictions,
    staging,
    vault,
)
from tillhouse.queries.relations import open_source
from tillhouse.session import StepsFailed, build_session
from tillhouse.sources.batch_files import LINES, WHOLE_FILES, BatchStore
from tillhouse.sources.tables import MissingTable
from tillhouse.streaming import files, history, revenue
from tillhouse.streaming import orders as order_streams

# Exit codes. 2 is reserved for argparse usage errors.
DONE, STEP_FAILED, CHECK_FAILED = 0, 1, 3
EXPECTED_ERRORS = (
    StepsFailed,
    MissingTable,
    StreamsInTheWay,
    FileNotFoundError,
    AnalysisException,
)

STREAMS = {
    "order-vault": history.start_order_vault,
    "customer-dimension": history.start_customer_dimension,
    "inventory-history": history.start_inventory_history,
    "daily-revenue": revenue.start_daily_revenue,
    "closed-days": revenue.start_closed_days,
    "deduplication": order_streams.start_deduplication,
    "stall-alerts": order_streams.start_stall_alerts,
    "customer-matching": order_streams.start_customer_matching,
}

SATELLITES = {
    SAT_CUSTOMER.name: (SAT_CUSTOMER, CUSTOMERS),
    SAT_ORDER.name: (SAT_ORDER, ORDERS),
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        staging,
        vault,
        marts,
        orders,
        customers,
        inventory,
        audits,
        predictions,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    warehouse = Warehouse(
        spark or build_session(settings=spark_conf), options.warehouse
    )
    try:
        return options.run(warehouse, options) or DONE
    except EXPECTED_ERRORS as error:
        if isinstance(error, BuildFailed):
            _print_report(error.report)
        print(error, file=sys.stderr)
        return STEP_FAILED


def _arrivals(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Report file arrivals by day. Fails if any day has no files."""
    store = BatchStore(warehouse.spark, options.files)
    arrivals = file_arrivals(
        store, warehouse.landed, _select_feeds(options), options.date
    ).collect()
    for row in sorted(arrivals):
        print(
            f"{row.dataset} {row.folder_date}: {row.files} files, {row.pending_files} waiting"
        )
    return DONE if arrivals and all(row.arrived for row in arrivals) else CHECK_FAILED


def _land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append new batch files to the landing tables."""
    framing = WHOLE_FILES if options.whole_files else LINES
    land_files(
        warehouse,
        options.files,
        options.run_time,
        _select_feeds(options),
        options.days,
        framing,
    )


def _import(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Import a landing table extract from another warehouse."""
    import_landing(
        warehouse,
        open_landing_extract(warehouse.spark, options.extract),
        _select_feeds(options),
    )


def _snapshot(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest new inventory files, then take a snapshot."""
    land_and_snapshot(warehouse, options.files, options.run_time)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Refresh the selected layers (all by default) and run their data quality rules."""
    relations = [name for layer in options.layer or LAYERS for name in LAYERS[layer]]
    return _print_report(
        build(
            warehouse, None, relations, _build_refresh_config(options), options.run_id
        )
    )


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Fully rebuild only the named relations from their current inputs."""
    return _print_report(build(warehouse, relations=options.relation, rebuild=True))


def _retract(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Remove deliveries from the landing tables and all downstream tables."""
    return _print_report(
        retract(warehouse, warehouse.spark.read.parquet(options.deliveries))
    )


def _check(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run all column tests against the current warehouse and store the results."""
    results = check_warehouse(warehouse)
    results.orderBy(*results.columns).show(len(RULES), truncate=False)
    return DONE if results.where("status != 'pass'").isEmpty() else CHECK_FAILED


def _catalog(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Store and show every column's type, size, nulls, distinct values and tests."""
    catalog = describe_warehouse(warehouse)
    catalog.orderBy("relation", "column_name").show(catalog.count(), truncate=False)


def _daily(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest new files and build all layers."""
    refresh_config = _build_refresh_config(options)
    return _print_report(
        run_daily(
            warehouse, options.files, options.run_time, refresh_config, options.days
        )
    )


def _maintain(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Refresh optional tables after a build."""
    for name in options.table:
        OPTIONAL_TABLES[name](warehouse)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill a satellite's history with out-of-order staged loads."""
    satellite, feed = SATELLITES[options.satellite]
    staged_df = warehouse.read(feed.staging_table)
    backfill_df = staged_df.where(F.to_date("loaded_at").between(*options.load_dates))
    actions = backfill_satellite(warehouse, satellite, staged_df, backfill_df)
    actions.groupBy("action").count().show()


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact small files left by frequent runs. Must not run concurrently with other jobs."""
    compact_warehouse(warehouse).show(len(LAYER_BY_TABLE), truncate=False)


def _unused(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List folders left by superseded versions and aborted writes, for retention cleanup."""
    for folder in unused_folders(warehouse, options.keep_versions):
        print(folder)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Export the staged records as batch files."""
    staged_loads = open_source(warehouse.spark, warehouse.root).loads
    file_counts = export_feeds(
        warehouse.spark, staged_loads, options.files, _select_feeds(options)
    )
    for dataset, count in file_counts.items():
        print(f"{dataset}: {count} new files")


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stream batch files into the landing tables."""
    files.start_ingest(warehouse, options.files, options.every).awaitTermination()


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a streaming job on the landing tables."""
    STREAMS[options.job](warehouse, options.every).awaitTermination()


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a predefined query on a warehouse or a landing extract."""
    query = QUERIES[options.name]
    query_kwargs = {"as_of": options.as_of} if options.as_of else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no --as-of.")
    _write_or_show(query(warehouse.spark, warehouse.root, **query_kwargs), options)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL on the stored tables."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _select_feeds(options: argparse.Namespace) -> Sequence[Feed]:
    return (
        [FEED_BY_NAME[name] for name in options.dataset] if options.dataset else FEEDS
    )


def _build_refresh_config(options: argparse.Namespace) -> MartRefresh:
    if options.lookback_hours is None:
        if options.exact_cutoff or options.incremental_inventory:
            raise SystemExit(
                "--exact-cutoff and --incremental-inventory need --lookback-hours."
            )
        return MartRefresh()
    lookback = Lookback(options.lookback_hours, whole_days=not options.exact_cutoff)
    return MartRefresh(lookback, lookback if options.incremental_inventory else None)


def _print_report(report: BuildReport) -> int:
    for relation, loaded_at, row_count in report.out_of_turn_loads().toLocalIterator():
        print(
            f"REPAIRED {relation}: {row_count} rows came out of turn under {loaded_at}"
        )
    problems = report.problems()
    for entry in problems:
        print(f"{entry.status.upper()} {entry.relation} {entry.step}: {entry.message}")
    built_count = report.entries.where("status = 'success'").count()
    print(
        f"Built {built_count} relations, with {len(problems)} errors and failed rules."
    )
    return CHECK_FAILED if problems else DONE


ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "files": {"help": "root folder of the batch files"},
    "extract": {"help": "folder with <dataset>_raw.parquet"},
    "job": {"choices": STREAMS},
    "table": {"choices": OPTIONAL_TABLES, "nargs": "+"},
    "relation": {"choices": RELATIONS, "nargs": "+"},
    "deliveries": {"help": "Parquet with dataset, file_name and load_ts"},
    "satellite": {"choices": SATELLITES},
    "load_dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "the first and the last",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "a query in which each table goes by its plain name"},
    "--conf": {
        "action": "append",
        "default": [],
        "help": "a Spark setting, as name=value",
    },
    "--dataset": {"choices": FEED_BY_NAME, "action": "append", "help": "default: all"},
    "--date": {"type": date.fromisoformat, "help": "only this day's folder"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "only these days",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "load time, in UTC",
    },
    "--whole-files": {
        "action": "store_true",
        "help": "read each file as one JSON document",
    },
    "--layer": {"choices": LAYERS, "action": "append", "help": "default: all"},
    "--run-id": {
        "help": "give a repeated run the same id, and finished marts are left alone"
    },
    "--lookback-hours": {
        "type": int,
        "help": "refresh the marts by a look-back, such as 48",
    },
    "--exact-cutoff": {
        "action": "store_true",
        "help": "do not widen the look-back to midnight",
    },
    "--incremental-inventory": {
        "action": "store_true",
        "help": "look back on inventory too",
    },
    "--keep-versions": {"type": int, "default": 1, "help": "default: %(default)s"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date of a score or prediction",
    },
    "--output": {"help": "write the result to this new Parquet folder"},
    "--rows": {"type": int, "default": 20, "help": "rows to show without --output"},
}
REFRESH_ARGUMENTS = ("--lookback-hours", "--exact-cutoff", "--incremental-inventory")

COMMANDS = {
    "arrivals": (_arrivals, "files", "--dataset", "--date"),
    "land": (_land, "files", "--run-time", "--dataset", "--days", "--whole-files"),
    "import": (_import, "extract", "--dataset"),
    "snapshot": (_snapshot, "files", "--run-time"),
    "build": (_build, "--layer", "--run-id", *REFRESH_ARGUMENTS),
    "daily": (_daily, "files", "--run-time", "--days", *REFRESH_ARGUMENTS),
    "rebuild": (_rebuild, "relation"),
    "retract": (_retract, "deliveries"),
    "check": (_check,),
    "catalog": (_catalog,),
    "maintain": (_maintain, "table"),
    "backfill": (_backfill, "satellite", "load_dates"),
    "compact": (_compact,),
    "unused": (_unused, "--keep-versions"),
    "export": (_export, "files", "--dataset"),
    "watch": (_watch, "files", "--every"),
    "stream": (_stream, "job", "--every"),
    "query": (_query, "name", "--as-of", "--output", "--rows"),
    "sql": (_sql, "statement", "--output", "--rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in ("warehouse", *arguments, "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
