"""Stateful jobs on the order stream: deduplication, stalled-order alerts and customer matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import hours
from tillhouse.models.feeds import CUSTOMERS, OPEN_STATUSES, ORDERS, union_feed_reports
from tillhouse.models.staging import stage
from tillhouse.models.vault import HUB_CUSTOMER
from tillhouse.operators.history import next_version_start
from tillhouse.operators.keys import latest_per_key, filter_new_keys, bloom_semi_join
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import cached
from tillhouse.streaming.runner import (
    is_batch_committed,
    landing_stream,
    latest_load_time,
    start_job,
)

REDELIVERY_HOURS = 48
STALLED_AFTER_HOURS = 168
CUSTOMER_WAIT_HOURS = 48


def start_deduplication(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate order records against those seen in the preceding ``REDELIVERY_HOURS``.

    The closed rows of ``deduplicated_orders`` are the output. Its open rows are the deduplication
    state: the latest occurrence of each record, evicted once it falls outside the window.
    """
    order_stream = landing_stream(warehouse, ORDERS)
    return start_job(warehouse, "deduplication", order_stream, drop_redeliveries, every)


def drop_redeliveries(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    table = warehouse.open_rows_table("deduplicated_orders")
    if is_batch_committed(table, batch_id):
        return
    dedup_keys = ["order_id", "order_hashdiff"]
    columns = [
        *dedup_keys,
        "loaded_at",
        "order_status",
        "order_amount",
        "payment_method",
    ]
    orders_df = (
        stage(landed, ORDERS).dropna(subset="order_id").select(*columns).distinct()
    )
    events_df = _union_with_state(
        orders_df.withColumn("is_new", F.lit(True)), table.open_rows()
    )

    window = Window.partitionBy(*dedup_keys).orderBy("loaded_at")
    expires_at = F.col("loaded_at") + hours(REDELIVERY_HOURS)
    is_duplicate = (F.lag(expires_at).over(window) >= F.col("loaded_at")).eqNullSafe(
        True
    )
    has_expired = (expires_at < latest_load_time(landed)).eqNullSafe(True)
    is_latest = F.lead("loaded_at").over(window).isNull()
    should_emit = F.col("is_new") & ~is_duplicate
    keep_in_state = is_latest & ~has_expired
    # A record that is both emitted and kept in state is written twice: once closed, once open.
    open_flags = F.array(F.when(should_emit, False), F.when(keep_in_state, True))
    result_df = events_df.withColumn("copies", open_flags).select(
        *columns, F.explode(F.array_compact("copies")).alias("is_open")
    )
    table.advance(result_df, F.col("is_open"), batch_id=batch_id)


def start_stall_alerts(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Emit an alert when an open order receives no new record for ``STALLED_AFTER_HOURS``.

    ``stalled_orders`` stores alerts as closed rows and pending timers as open rows.
    """
    order_stream = landing_stream(warehouse, ORDERS)
    return start_job(warehouse, "stall_alerts", order_stream, fire_deadlines, every)


def fire_deadlines(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    table = warehouse.open_rows_table("stalled_orders")
    if is_batch_committed(table, batch_id):
        return
    orders_df = stage(landed, ORDERS).dropna(subset="order_id")
    updates_df = latest_per_key(
        orders_df, ["order_id", "loaded_at"], ["source_file_name", "order_hashdiff"]
    ).select("order_id", "order_status", F.col("loaded_at").alias("last_seen_at"))

    deadline = F.col("last_seen_at") + hours(STALLED_AFTER_HOURS)
    is_superseded = (
        next_version_start("order_id", "last_seen_at") <= deadline
    ).eqNullSafe(True)
    timers_df = (
        _union_with_state(updates_df, table.open_rows())
        .withColumn("is_cancelled", is_superseded)
        .where(F.col("order_status").isin(*OPEN_STATUSES) & ~F.col("is_cancelled"))
        .select(*updates_df.columns, deadline.alias("stalled_at"))
    )
    timed_out = (F.col("stalled_at") < latest_load_time(landed)).eqNullSafe(True)
    table.advance(timers_df, ~timed_out, batch_id=batch_id)


def start_customer_matching(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Join orders to customer records, which may arrive up to ``CUSTOMER_WAIT_HOURS`` later.

    The outcome in ``order_customer_matches`` is 'known' if the customer was loaded no later than
    the order, 'arrived' if it was loaded within the timeout, and 'unmatched' otherwise. Pending
    matches are stored as open rows. Timeouts are driven by the customer feed's load time, so lag in
    that feed does not expire them early.
    """
    stream = union_feed_reports(
        lambda feed: landing_stream(warehouse, feed), [CUSTOMERS, ORDERS]
    )
    return start_job(warehouse, "customer_matching", stream, match_customers, every)


def match_customers(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    match_table = warehouse.open_rows_table("order_customer_matches")
    if is_batch_committed(match_table, batch_id):
        return
    hub_table = warehouse.table("seen_customers")
    customers_df = landed.where(F.col("dataset") == CUSTOMERS.name)
    hub_table.append(
        HUB_CUSTOMER.new_rows(
            stage(customers_df, CUSTOMERS), hub_table.read_if_exists()
        )
    )
    lookup_df = hub_table.read().select(
        "customer_id", F.col("loaded_at").alias("first_seen_at")
    )

    keys = ["order_id", "customer_id"]
    orders_df = stage(landed.where(F.col("dataset") == ORDERS.name), ORDERS).dropna(
        subset=keys
    )
    incoming_df = orders_df.select(*keys, F.col("loaded_at").alias("order_loaded_at"))
    grouped = _union_with_state(incoming_df, match_table.open_rows()).groupBy(*keys)
    pending_df = filter_new_keys(
        grouped.agg(F.min("order_loaded_at").alias("order_loaded_at")),
        match_table.closed_rows(),
        keys,
    )

    order_ts = F.col("order_loaded_at")
    customer_ts = F.col("first_seen_at")
    deadline = order_ts + hours(CUSTOMER_WAIT_HOURS)
    outcome = F.when(customer_ts <= order_ts, "known").when(
        customer_ts <= deadline, "arrived"
    )
    timed_out = (deadline <= latest_load_time(customers_df)).eqNullSafe(True)
    with cached(pending_df):
        lookup_df = bloom_semi_join(lookup_df, pending_df, ["customer_id"])
        result_df = lookup_join(
            pending_df, lookup_df, "customer_id", spread_by="order_id"
        ).select(
            *incoming_df.columns,
            outcome.otherwise("unmatched").alias("outcome"),
            F.when(customer_ts <= deadline, F.greatest(customer_ts, order_ts)).alias(
                "matched_at"
            ),
        )
        match_table.advance(
            result_df, F.col("matched_at").isNull() & ~timed_out, batch_id=batch_id
        )


def _union_with_state(df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    return (
        df if state_df is None else df.unionByName(state_df, allowMissingColumns=True)
    )
