"""End-to-end tests that build and query the warehouse through the CLI."""

import json

import pytest

from tests.helpers import assert_tables_equal, parse_ts, make_order, make_product, rows
from tillhouse.cli import CHECK_FAILED, DONE, STEP_FAILED, main
from tillhouse.models.marts import daily_revenue
from tillhouse.operators.increments import Lookback
from tillhouse.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    assert main(["import", root, awkward], spark) == DONE
    assert main(["build", root], spark) == CHECK_FAILED
    return Warehouse(spark, root)


def test_stored_tables_can_be_queried_by_name(spark, built, tmp_path):
    statement = "SELECT customer_id FROM dim_customer WHERE is_current"
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["sql", built.root, statement, "--output", output_path], spark.newSession()
        )
        == DONE
    )
    assert_tables_equal(
        spark.read.parquet(output_path),
        built.read("hub_customer").select("customer_id"),
    )


def test_lookback_prunes_partitions_and_pushes_down_filter(built, capsys):
    cutoff = Lookback().cutoff(
        built.read("mart_daily_revenue"), "last_order_processed_at"
    )
    daily_revenue(built.read("stg_orders"), cutoff).explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    scan = dict(line.split(": ", 1) for line in plan_lines if ": " in line)
    assert ">= 2026-06-01" in scan["PartitionFilters"]
    assert "GreaterThanOrEqual(order_timestamp" in scan["PushedFilters"]
    assert "hash" not in scan["ReadSchema"]


def test_redundant_backfill_and_compaction_leave_rows_unchanged(spark, built):
    original_tables = {
        name: built.read(name) for name in ("sat_order_details", "vault_load_log")
    }
    date_range = ["2026-03-01", "2026-03-31"]
    assert (
        main(["backfill", built.root, "sat_order_details", *date_range], spark) == DONE
    )
    assert main(["compact", built.root], spark) == DONE
    for name, original_df in original_tables.items():
        assert_tables_equal(built.read(name), original_df)


def test_exported_files_can_be_streamed_into_another_warehouse(
    spark, built, warehouse, tmp_path
):
    export_dir = str(tmp_path / "files")
    assert (
        main(["export", built.root, export_dir, "--dataset", "orders"], spark) == DONE
    )
    assert main(["watch", warehouse.root, export_dir], spark) == DONE
    assert main(["stream", warehouse.root, "order-vault"], spark) == DONE
    assert_tables_equal(
        *(wh.read("hub_order").select("order_id") for wh in (warehouse, built))
    )


def test_layer_build_fails_when_upstream_table_is_missing(spark, warehouse, capsys):
    assert main(["build", warehouse.root, "--layer", "snapshots"], spark) == STEP_FAILED
    assert "stg_inventory has not been built" in capsys.readouterr().err


def test_land_fails_when_source_directory_is_missing(spark, warehouse, tmp_path):
    args = [
        "land",
        warehouse.root,
        str(tmp_path / "nowhere"),
        "--run-time",
        "2026-05-03",
    ]
    assert main(args, spark) == STEP_FAILED
