"""Helpers for building small test inputs and comparing results as multisets of rows."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.feeds import FEEDS

LANDING_ARROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("raw_data", pa.string()),
        ("load_ts", pa.timestamp("us")),
    ]
)


def get_data_dir(scale_factor: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def parse_ts(text: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD HH:MM`` as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def make_load(load_time: str, *records: object, file: str | None = None) -> list[tuple]:
    """Build landing rows for one file. Dicts are serialized to JSON; str and None pass through."""
    payloads = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    return [
        (file or f"{load_time}.json", payload, parse_ts(load_time))
        for payload in payloads
    ]


def make_order(
    order_id, customer_id, amount, status, event_time, **extra_fields
) -> dict:
    order_time = event_time and parse_ts(event_time).isoformat()
    fields = {
        "order_id": order_id,
        "customer_id": customer_id,
        "amount": amount,
        "status": status,
    }
    return {**fields, "order_time": order_time, **extra_fields}


def make_customer(customer_id, name, email, created_at="2026-01-01") -> dict:
    return {
        "customer_id": customer_id,
        "name": name,
        "email": email,
        "created_at": created_at,
    }


def make_product(product_id, stock, unit_cost, event_time, name="item") -> dict:
    fields = {"product_id": product_id, "product_name": name, "stock": stock}
    return {
        **fields,
        "unit_cost": unit_cost,
        "updated_at": event_time and parse_ts(event_time).isoformat(),
    }


def _to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(LANDING_ARROW_SCHEMA.names, row)) for row in rows],
        LANDING_ARROW_SCHEMA,
    )


def landed(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = "file_name string, raw_data string, load_ts timestamp_ntz"
    return spark.createDataFrame(_to_arrow_table(rows), schema)


def generate_orders(spark: SparkSession, count: int, day: int) -> DataFrame:
    """Generate landing rows for ``count`` orders across 50 customers, loaded on ``day`` of May."""
    fields = (
        f"'order_id', id, 'customer_id', id % 50, 'amount', id + {day}, 'status', 'placed', "
        "'order_time', date_add(DATE '2026-04-01', int(id % 29))"
    )
    return spark.range(count, numPartitions=2).selectExpr(
        f"'{day}.json' AS file_name",
        f"to_json(named_struct({fields})) AS raw_data",
        f"TIMESTAMP_NTZ '2026-05-{day:02d}' AS load_ts",
    )


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and records written for each shuffle."""

    def walk_plan(plan) -> list[tuple[list[str], int]]:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return walk_plan(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return walk_plan(plan.plan())
        children = plan.children()
        records_written = plan.metrics().get("shuffleRecordsWritten")
        metrics = [
            metric
            for i in range(children.size())
            for metric in walk_plan(children.apply(i))
        ]
        if records_written.isDefined():
            metrics.append(
                (list(plan.schema().fieldNames()), records_written.get().value())
            )
        return metrics

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return walk_plan(execution.executedPlan())


def write_extract(folder: Path, **rows_by_feed: Iterable[tuple]) -> str:
    """Write the three landing tables as an extract. Omitted feeds are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        table = _to_arrow_table(rows_by_feed.get(feed.name, []))
        pq.write_table(table, folder / f"{feed.landing_table}.parquet")
    return str(folder)


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> str:
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def run_queries_concurrently(
    queries: Mapping[str, Callable[..., DataFrame]], spark: SparkSession, source: str
) -> dict[str, Future[pa.Table]]:
    """Run queries in a thread pool. On small inputs they are latency-bound, not CPU-bound."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, source).toArrow(), query)
            for name, query in queries.items()
        }


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with a view for each Parquet table in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows sorted with nulls first, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
