"""Tests for incremental loads of the Data Vault, customer dimension and inventory snapshot."""

from datetime import datetime

from tests.helpers import (
    assert_tables_equal,
    parse_ts,
    make_customer,
    landed,
    make_load,
    make_order,
    make_product,
    rows,
)
from tillhouse.models.feeds import CUSTOMERS, ORDERS
from tillhouse.models.staging import stage, staged_loads
from tillhouse.models.vault import HUB_CUSTOMER, SAT_CUSTOMER
from tillhouse.plans import vault

# Synthetic email addresses.
A, B = "a@mail.example", "b@mail.example"

SINGLE_CUSTOMER_LOADS = [
    *make_load("05-01", make_customer("c1", "Ana", A)),
    *make_load("05-02", make_customer("c1", "Ana", A)),
    *make_load("05-03", make_customer("c1", "Ana", B)),
    *make_load("05-04", make_customer("c1", "Ana", B, created_at="2020-01-01")),
    *make_load(
        "05-05", make_customer("c1", "Ana", A), make_customer(None, "Nobody", B)
    ),
]


def stage_customer_loads(spark, landing):
    return staged_loads(landed(spark, landing), CUSTOMERS)


def test_scd2_versions_reverted_changes_and_ignores_untracked_columns(spark, warehouse):
    for row_count in (2, 3, 6):
        for model in (HUB_CUSTOMER, SAT_CUSTOMER):
            vault.load_vault_table(
                warehouse,
                model,
                stage_customer_loads(spark, SINGLE_CUSTOMER_LOADS[:row_count]),
            )

    hub = warehouse.read("hub_customer")
    ((hash_key, first_seen),) = rows(hub, "hash_customer_id", "loaded_at")
    assert (len(hash_key), first_seen) == (16, parse_ts("05-01"))
    dimension = vault.rebuild_customer_dimension(warehouse)
    assert rows(dimension, "valid_from", "valid_to", "email", "is_current") == [
        (parse_ts("05-01"), parse_ts("05-03"), A, False),
        (parse_ts("05-03"), parse_ts("05-05"), B, False),
        (parse_ts("05-05"), datetime(9999, 12, 31, 23, 59, 59), A, True),
    ]


def test_new_rows_excludes_stored_rows(spark):
    staged = stage(landed(spark, SINGLE_CUSTOMER_LOADS), CUSTOMERS)
    for model in (HUB_CUSTOMER, SAT_CUSTOMER):
        assert model.new_rows(staged, stored=model.new_rows(staged)).isEmpty()


def test_incremental_run_reads_only_new_loads_and_detects_backdated_loads(
    spark, warehouse
):
    progress = (
        stage_customer_loads(spark, SINGLE_CUSTOMER_LOADS[:3]).since(None).progress
    )
    assert (
        stage_customer_loads(spark, SINGLE_CUSTOMER_LOADS[:3]).since(progress) is None
    )
    assert (
        stage_customer_loads(spark, SINGLE_CUSTOMER_LOADS).since(progress).rows.count()
        == 3
    )

    backdated = make_load("04-01", make_customer("c0", "Eve", None))
    for landing in (SINGLE_CUSTOMER_LOADS, SINGLE_CUSTOMER_LOADS + backdated):
        vault.load_vault_table(
            warehouse, HUB_CUSTOMER, stage_customer_loads(spark, landing)
        )
    assert rows(warehouse.read("hub_customer"), "customer_id") == [("c0",), ("c1",)]


def test_rerun_completes_interrupted_vault_load(spark, warehouse, stopped_before):
    order_loads = [
        *make_load(
            "05-01",
            make_order("o1", "c1", 5, "placed", "05-01"),
            make_order("o2", None, 5, None, None),
        ),
        *make_load("05-02", make_order("o1", "c2", 5, "shipped", "05-01")),
    ]
    feeds = stage_customer_loads(spark, SINGLE_CUSTOMER_LOADS), staged_loads(
        landed(spark, order_loads), ORDERS
    )
    with stopped_before("link_order_customer"):
        vault.load_raw_vault(warehouse, *feeds)
    vault.load_raw_vault(warehouse, *feeds)
    assert rows(
        warehouse.read("vault_load_log"), "relation", "rows_appended", "rows_stored"
    ) == [
        ("hub_customer", 1, 1),
        ("hub_order", 2, 2),
        ("link_order_customer", 2, 2),
        ("sat_customer_details", 3, 3),
        ("sat_order_details", 3, 3),
    ]


def test_backfill_inserts_and_removes_versions_idempotently(spark, warehouse):
    skipped_load = SINGLE_CUSTOMER_LOADS[2:3]
    incomplete_loads = [row for row in SINGLE_CUSTOMER_LOADS if row not in skipped_load]
    vault.load_vault_table(
        warehouse, SAT_CUSTOMER, stage_customer_loads(spark, incomplete_loads)
    )
    staged = stage_customer_loads(spark, SINGLE_CUSTOMER_LOADS).rows
    missing = stage_customer_loads(spark, skipped_load).rows

    def run_backfill():
        actions = vault.backfill_satellite(warehouse, SAT_CUSTOMER, staged, missing)
        return [
            (loaded_at.day, action)
            for loaded_at, action in rows(actions, "loaded_at", "action")
        ]

    assert run_backfill() == [(1, "kept"), (3, "inserted"), (4, "removed"), (5, "kept")]
    assert run_backfill() == [(1, "kept"), (3, "kept"), (5, "kept")]
    assert_tables_equal(
        warehouse.read(SAT_CUSTOMER.name), SAT_CUSTOMER.new_rows(staged)
    )


FIRST_INVENTORY_LOAD = make_load(
    "05-01",
    make_product("sold", 10, 5, "05-01"),
    make_product("renamed", 4, 20, "05-01", name="old"),
    make_product("priced", 2, None, "05-01"),
    make_product("silent", 1, 100, "05-01"),
)
SECOND_INVENTORY_LOAD = make_load(
    "05-05",
    make_product("sold", 7, 5, "05-05"),
    make_product("renamed", 4, 20, "05-05", name="new"),
    make_product("priced", 2, 8, "05-05"),
    make_product("added", 3, 10, "05-05"),
)
