"""Find which points of a timeline were neighbours as the points arrived out of order."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillhouse.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_neighbours_as_of_arrival(points: DataFrame) -> DataFrame:
    """Add the nearest times ``before`` and ``after`` each (key, time, known) row, as of ``known``.

    Times must be numeric and unique per key. Points are range-partitioned evenly, regardless of
    key boundaries, and searched locally. Only those that reach a partition boundary without a match
    are searched again across partitions: one per ``known`` value and side of a partition.
    """
    initial_df = points.selectExpr(
        "key",
        "time",
        "known",
        "if(false, time, NULL) AS before",
        "if(false, time, NULL) AS after",
    ).selectExpr("*", "false AS at_a_cut")
    searched_df = initial_df.repartitionByRange("key", "time").mapInArrow(
        _search_slice, initial_df.schema
    )
    local_df = materialize(searched_df, "slices")
    boundary_df = (
        local_df.where("at_a_cut")
        .groupBy("key")
        .applyInArrow(_fill_neighbours, local_df.schema)
    )
    return local_df.where("NOT at_a_cut").union(boundary_df).drop("at_a_cut")


def _search_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        points = _fill_neighbours(pa.Table.from_batches(batches))
        keys = points["key"]
        is_boundary_key = pc.or_(pc.equal(keys, keys[0]), pc.equal(keys, keys[-1]))
        is_unresolved = pc.or_(points["before"].is_null(), points["after"].is_null())
        yield from _replace_column(
            points, "at_a_cut", pc.and_(is_boundary_key, is_unresolved)
        ).to_batches()


def _fill_neighbours(points: pa.Table) -> pa.Table:
    """Fill null ``before`` and ``after`` values by searching within ``points``."""
    points = points.sort_by([("key", "ascending"), ("time", "ascending")])
    keys, arrival_ranks = (
        pc.rank(points[n], tiebreaker="dense").to_numpy() for n in ("key", "known")
    )
    indices = np.arange(len(keys))
    for side, order in (("before", indices), ("after", indices[::-1])):
        nearest = _find_previous_smaller_or_equal(arrival_ranks[order])[order]
        matches = order[nearest]
        times = points["time"].take(
            pa.array(matches, mask=(nearest < 0) | (keys[matches] != keys))
        )
        points = _replace_column(points, side, pc.coalesce(points[side], times))
    return points


def _find_previous_smaller_or_equal(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's nearest preceding smaller or equal value, or -1."""
    nearest = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values))
    while len(pending):
        pending = pending[values[nearest[pending]] > values[pending]]
        nearest[pending] = nearest[nearest[pending]]
        pending = pending[nearest[pending] >= 0]
    return nearest


def _replace_column(table: pa.Table, name: str, values: pa.ChunkedArray) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, values)
