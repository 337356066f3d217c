"""Retract mistakenly loaded deliveries from an existing warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.feeds import FEEDS, Feed
from tillhouse.operators.comparison import DIGEST, GROUP, with_digests
from tillhouse.operators.keys import (
    filter_new_keys,
    bloom_semi_join,
    union_all,
    exclude_keys,
)
from tillhouse.plans.build import BuildReport, build
from tillhouse.plans.landing import log_unlogged_files
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import create_literal_df, materialize, run_concurrently

DELIVERY_KEY = ["file_name", "load_ts"]

# Columns that identify a row's source delivery, or at least its load.
_LOAD_METADATA_COLUMNS = ("source_file_name", "loaded_at", "valid_from")


class StreamsInTheWay(RuntimeError):
    """Streams have read the landing tables and would reprocess a rewritten table as new rows."""


def retract(warehouse: Warehouse, deliveries: DataFrame) -> BuildReport:
    """Delete each (dataset, file_name, load_ts) from landing and repair the downstream tables.

    The deliveries are recorded first and their files stay in ``file_log``, so neither a landing run
    nor an import re-ingests them. The build then recomputes the affected keys and dates.
    Retraction is idempotent, and an interrupted run can be completed by rerunning it.
    """
    if jobs := warehouse.streams_on_landing():
        raise StreamsInTheWay(
            f"Remove the checkpoints and tables of the streams {jobs} first."
        )
    log_unlogged_files(warehouse)
    retraction_log = warehouse.table("retracted_deliveries")
    existing_df = retraction_log.read()
    requested_df = (
        deliveries.select(*existing_df.columns)
        .to(existing_df.schema)
        .dropna()
        .distinct()
    )
    retraction_log.append(
        filter_new_keys(requested_df, existing_df, existing_df.columns)
    )
    steps = {
        feed.name: partial(
            _delete_retracted_rows, warehouse, feed, retraction_log.read()
        )
        for feed in FEEDS
    }
    run_concurrently(warehouse.spark, steps)
    return build(warehouse)


def count_row_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each relation's rows before and after, and rows removed and added, including duplicates.

    Digests are first summed per delivery. Individual rows are compared only where the sums differ.
    """
    digests = union_all(
        with_digests(side[name], _LOAD_METADATA_COLUMNS).select(
            F.lit(name).alias("relation"), GROUP, *DIGEST, F.lit(sign).alias("sign")
        )
        for name in before
        for side, sign in ((before, -1), (after, 1))
    )
    group_keys = ["relation", GROUP]
    net_change = F.col("gain")
    sum_exprs = [
        "sum(sign)",
        *(f"sum(sign * CAST({digest_col} AS decimal(20, 0)))" for digest_col in DIGEST),
    ]
    group_stats = materialize(
        digests.groupBy(*group_keys).agg(
            F.count_if(F.col("sign") < 0).alias("rows_before"),
            F.count_if(F.col("sign") > 0).alias("rows_after"),
            F.expr(" OR ".join(f"{sum_expr} != 0" for sum_expr in sum_exprs)).alias(
                "differs"
            ),
        ),
        "groups",
    )
    changes = (
        bloom_semi_join(digests, group_stats.where("differs"), group_keys)
        .groupBy("relation", *DIGEST)
        .agg(F.sum("sign").alias("gain"))
        .select(
            "relation",
            F.greatest(-net_change, F.lit(0)).alias("rows_removed"),
            F.greatest(net_change, F.lit(0)).alias("rows_added"),
        )
    )
    relation_names_df = create_literal_df(
        digests.sparkSession, [(name,) for name in before], "relation string"
    )
    count_columns = ("rows_before", "rows_after", "rows_removed", "rows_added")
    return (
        union_all([relation_names_df, group_stats, changes], fill_missing=True)
        .groupBy("relation")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
    )


def _delete_retracted_rows(
    warehouse: Warehouse, feed: Feed, retracted: DataFrame
) -> None:
    table = warehouse.table(feed.landing_table)
    feed_retractions = retracted.where(F.col("dataset") == feed.name)
    landed_df = table.read()
    candidate_keys = (
        bloom_semi_join(landed_df, feed_retractions, DELIVERY_KEY)
        .select(*DELIVERY_KEY)
        .distinct()
    )
    if not candidate_keys.join(feed_retractions, DELIVERY_KEY, "left_semi").isEmpty():
        retraction_count = table.properties.get("retractions", 0) + 1
        table.replace(
            exclude_keys(landed_df, feed_retractions, DELIVERY_KEY),
            retractions=retraction_count,
        )
