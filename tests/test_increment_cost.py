"""Tests that the shuffle volume of an incremental load scales with batch size, not history size."""

import pytest
from pyspark.sql import DataFrameWriter

from tillhouse.models.feeds import ORDERS
from tillhouse.models.staging import staged_loads
from tillhouse.models.vault import RAW_VAULT
from tillhouse.operators.keys import (
    bloom_prefilter,
    filter_new_keys,
    bloom_semi_join,
    exclude_keys,
)
from tillhouse.plans.vault import load_vault_table
from tillhouse.plans.warehouse import Warehouse

BATCH_ROWS = 20


def generate_landing_records(spark, row_count, day):
    fields = f"'order_id', id, 'customer_id', id, 'product_id', id, 'amount', {day}, 'stock', {day}"
    return spark.range(row_count, numPartitions=2).selectExpr(
        "'file' AS file_name",
        f"to_json(named_struct({fields})) AS raw_data",
        f"TIMESTAMP_NTZ '2026-05-0{day}' AS load_ts",
    )


def count_shuffled_rows(plan) -> int:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(plan.plan())
    children = plan.children()
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def load_vault(warehouse, landing):
    for model in RAW_VAULT[ORDERS]:
        load_vault_table(warehouse, model, staged_loads(landing, ORDERS))


@pytest.mark.parametrize("run", [load_vault])
def test_shuffle_volume_does_not_grow_with_history(
    spark, tmp_path, settings, monkeypatch, run
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = DataFrameWriter.parquet
    shuffled_rows = {2000: 0, 20_000: 0}

    def measure_and_write(writer, *args, **kwargs):
        execution = writer._df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        shuffled_rows[history_size] += count_shuffled_rows(execution.executedPlan())
        original_write(writer, *args, **kwargs)

    for history_size in shuffled_rows:
        warehouse = Warehouse(spark, f"{tmp_path}/{history_size}")
        history = generate_landing_records(spark, history_size, 1)
        run(warehouse, history)
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", measure_and_write)
            run(
                warehouse, history.union(generate_landing_records(spark, BATCH_ROWS, 2))
            )
    assert (
        BATCH_ROWS
        <= shuffled_rows[20_000]
        <= 1.1 * shuffled_rows[2000]
        <= 20 * BATCH_ROWS
    )


def test_bloom_filter_false_positives_do_not_affect_results(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillhouse.operators.keys.BLOOM_WORDS", 4)
    stored = spark.range(1000)
    batch = spark.range(100)
    assert 100 < bloom_semi_join(stored, batch, ["id"]).count() < 1000
    assert sorted(exclude_keys(stored, batch, ["id"]).collect()) == [
        (n,) for n in range(100, 1000)
    ]


@pytest.mark.parametrize(("limit", "rows_met"), [("1m", 1000), ("1k", 10)])
def test_bloom_prefilter_applies_only_to_large_tables_and_preserves_results(
    spark, settings, limit, rows_met
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    stored = spark.range(1000).selectExpr("-id AS value", "id")
    batch = spark.range(990, 1002)
    assert bloom_prefilter(stored, batch, ["id"]).count() == rows_met
    assert sorted(filter_new_keys(batch, stored, ["id"]).collect()) == [
        (1000,),
        (1001,),
    ]
    assert set(exclude_keys(stored, batch, ["id"]).collect()) == {
        (-n, n) for n in range(990)
    }
