"""Select the input of an incremental run: new loads by load time, a lookback by event time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from threading import Lock
from typing import NotRequired, TypedDict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tillhouse.functions.times import (
    hours,
    from_utc_ntz,
    to_utc_ntz,
    timestamp_ntz_literal,
)
from tillhouse.operators.keys import (
    bloom_semi_join,
    bloom_anti_join,
    union_all,
    exclude_keys,
)
from tillhouse.session import materialize
from tillhouse.sources.tables import Table

LOOKBACK_HOURS = 48

# A delivery is one source file within one load.
DELIVERY_KEY = ["source_file_name", "loaded_at"]


class MissingRowsError(RuntimeError):
    """A source has fewer rows than were already processed, with no retraction recorded."""


class Progress(TypedDict):
    """Checkpoint of how much of its source a table has processed, stored with the table's rows."""

    loaded_through: str | None
    rows: int
    retractions: NotRequired[int]
    source_versions: NotRequired[dict[str, int]]


@dataclass(frozen=True)
class Increment:
    """The rows that a run must process, and the checkpoint to store with its result.

    Normally these are the loads after the watermark. If rows arrived out of order or were
    retracted, the increment ``overlaps`` processed data and ``rows`` is the whole source.
    ``added`` and ``removed`` then hold the changes, if they are known.
    """

    rows: DataFrame
    progress: Progress
    overlaps: bool
    added: DataFrame | None = None
    removed: DataFrame | None = None
    follows: str | None = None

    def changed(self) -> DataFrame | None:
        """Return the added and removed rows, or None if they are unknown."""
        if not self.overlaps:
            return self.rows
        return (
            self.added if self.removed is None else self.added.unionByName(self.removed)
        )

    def out_of_turn(self) -> DataFrame | None:
        """Count the late-arriving ``rows`` of each load at or before the previous watermark."""
        if self.added is None or self.follows is None:
            return None
        late_df = self.added.where(
            F.col("loaded_at") <= timestamp_ntz_literal(self.follows)
        )
        return late_df.groupBy("loaded_at").agg(F.count("*").alias("rows"))

    def repair(
        self, table: Table, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the result of ``transform`` on the whole source, recomputing only changed keys."""
        changed_df = self.changed()
        if changed_df is None:
            return transform(self.rows)
        return recompute_changed_keys(
            table.read(), self.rows, changed_df, key, transform
        )

    def repair_derived(
        self, table: Table, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repair a table holding exactly the output of ``transform``, without shuffling its rows.

        Recomputing an unchanged key is harmless here, so Bloom filter false positives are safe.
        """
        changed_df = self.changed()
        if changed_df is None:
            return transform(self.rows)
        recomputed_df = transform(bloom_semi_join(self.rows, changed_df, [key]))
        return bloom_anti_join(table.read(), changed_df, [key]).unionByName(
            recomputed_df
        )


def recompute_changed_keys(
    stored_df: DataFrame,
    source_df: DataFrame,
    changed_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``stored_df`` with each key in ``changed_df`` recomputed from all its source rows.

    A change in the middle of a key's history can affect which later rows count as versions.
    """
    keys_df = materialize(changed_df.select(key).distinct(), "changed-keys")
    recomputed_df = transform(bloom_semi_join(source_df, keys_df, [key])).join(
        keys_df, key, "left_semi"
    )
    return exclude_keys(stored_df, keys_df, [key]).unionByName(recomputed_df)


class Loads:
    """An incrementally loaded source whose rows have a ``loaded_at`` timestamp.

    ``load_times`` optionally provides the same timestamps in a form cheaper to scan than ``rows``.
    ``retractions`` counts how many times rows have been deliberately removed.
    """

    def __init__(
        self, rows: DataFrame, load_times: DataFrame | None = None, retractions: int = 0
    ):
        self.rows = rows
        self.load_times = rows if load_times is None else load_times
        self.retractions = retractions
        self._counts: dict[str | None, Row] = {}
        self._counting = Lock()

    def before(self, cutoff: Column) -> Loads:
        """Return the loads with ``loaded_at`` strictly before ``cutoff``."""
        is_earlier = F.col("loaded_at") < cutoff
        return Loads(
            self.rows.where(is_earlier),
            self.load_times.where(is_earlier),
            self.retractions,
        )

    def latest_time(self) -> Column:
        """Return the maximum ``loaded_at`` as a scalar subquery."""
        return self.load_times.agg(F.max("loaded_at")).scalar()

    def pending_for(self, table: Table, rebuild: bool = False) -> Increment | None:
        """Return the increment ``table`` has not processed yet, or all rows for a ``rebuild``."""
        if rebuild:
            return replace(self.since(None), overlaps=True)
        return self.since(table.properties.get("progress"))

    def since(self, checkpoint: Progress | None) -> Increment | None:
        """Return the increment since ``checkpoint``, or None if nothing has changed.

        Normally this is the loads after the watermark, with the filter pushed down to the scan. If
        older loads gained rows or had rows retracted, it is the whole source, so none are missed.
        """
        watermark = checkpoint and checkpoint["loaded_through"]
        is_new = (
            F.col("loaded_at") > timestamp_ntz_literal(watermark)
            if watermark
            else F.lit(True)
        )
        # Cache the counts, since concurrently loaded tables usually share a watermark.
        with self._counting:
            if watermark not in self._counts:
                aggregates = (
                    F.max("loaded_at").cast("string"),
                    F.count("*"),
                    F.count_if(is_new),
                )
                self._counts[watermark] = self.load_times.agg(*aggregates).first()
        max_loaded_at, row_count, new_count = self._counts[watermark]
        progress = Progress(
            loaded_through=max_loaded_at, rows=row_count, retractions=self.retractions
        )
        if checkpoint:
            if (
                checkpoint.get("retractions", 0) != self.retractions
                or row_count - new_count > checkpoint["rows"]
            ):
                return Increment(self.rows, progress, overlaps=True, follows=watermark)
            if row_count - new_count < checkpoint["rows"]:
                raise MissingRowsError(
                    f"{checkpoint['rows']} rows were loaded by {watermark}, and some are gone."
                )
            if not new_count:
                return None
        return Increment(self.rows.where(is_new), progress, overlaps=False)


class TableLoads(Loads):
    """Loads backed by a stored table. A run reads only the files written since the previous run."""

    def __init__(self, table: Table, as_loads: Callable[[DataFrame], Loads] = Loads):
        self._table = table
        self._version = table.version
        self._as_loads = as_loads
        self._identity = table.identity
        self._appended: dict[int, Loads | None] = {}
        all_loads = as_loads(table.read(self._version))
        retractions = table.properties_at(self._version).get("retractions", 0)
        super().__init__(all_loads.rows, all_loads.load_times, retractions)

    def since(self, checkpoint: Progress | None) -> Increment | None:
        last_version = (checkpoint or {}).get("source_versions", {}).get(self._identity)
        if last_version == self._version:
            return None
        if last_version and (appended := self._appended_after(last_version)):
            increment = self._continued(checkpoint, appended)
        elif (increment := super().since(checkpoint)) and increment.overlaps:
            if last_version and self._table.is_intact(last_version):
                increment = replace(increment, **self._differences_from(last_version))
        if increment:
            increment.progress["source_versions"] = {self._identity: self._version}
        return increment

    def _appended_after(self, version: int) -> Loads | None:
        with self._counting:
            if version not in self._appended:
                df = self._table.read_appended(version, self._version)
                self._appended[version] = None if df is None else self._as_loads(df)
        return self._appended[version]

    def _continued(self, checkpoint: Progress, appended: Loads) -> Increment:
        watermark = checkpoint["loaded_through"]
        increment = appended.since(Progress(loaded_through=watermark, rows=0))
        if increment is None:
            return Increment(appended.rows, checkpoint.copy(), overlaps=False)
        progress = Progress(
            loaded_through=max(watermark or "", increment.progress["loaded_through"]),
            rows=checkpoint["rows"] + increment.progress["rows"],
            retractions=self.retractions,
        )
        if increment.overlaps:
            return replace(
                increment, rows=self.rows, progress=progress, added=appended.rows
            )
        return replace(increment, progress=progress)

    def _differences_from(self, version: int) -> dict[str, DataFrame]:
        """Return the previous and current rows of each delivery whose row count has changed."""
        previous = self._as_loads(self._table.read(version))
        signed_df = union_all(
            loads.load_times.select(*DELIVERY_KEY, F.lit(sign).alias("sign"))
            for loads, sign in ((previous, -1), (self, 1))
        )
        diff_df = (
            signed_df.groupBy(*DELIVERY_KEY)
            .agg(F.sum("sign").alias("gain"))
            .where("gain != 0")
        )
        deliveries_df = materialize(diff_df, "deliveries")
        return {
            name: bloom_semi_join(df, deliveries_df, DELIVERY_KEY)
            .join(deliveries_df, DELIVERY_KEY, "left_semi")
            .select(*df.columns)
            for name, df in (("removed", previous.rows), ("added", self.rows))
        }


@dataclass(frozen=True)
class Lookback:
    """The window before its latest event that a mart reaggregates to pick up late-arriving rows.

    Whole days are overwritten, so a cutoff at noon would replace that day with only its afternoon.
    ``whole_days`` prevents this by truncating the cutoff to midnight.
    """

    hours: int = LOOKBACK_HOURS
    whole_days: bool = True

    def cutoff(self, stored_df: DataFrame | None, watermark_col: str) -> Column | None:
        """Return the cutoff as a literal for predicate pushdown, or None without a watermark."""
        if stored_df is None:
            return None
        is_tz_aware = isinstance(
            stored_df.schema[watermark_col].dataType, TimestampType
        )
        cutoff = (
            to_utc_ntz(F.max(watermark_col)) if is_tz_aware else F.max(watermark_col)
        ) - hours(self.hours)
        if self.whole_days:
            cutoff = F.to_date(cutoff).cast(TimestampNTZType())
        (cutoff_str,) = stored_df.agg(cutoff.cast("string")).first()
        if cutoff_str is None:
            return None
        return (
            from_utc_ntz(timestamp_ntz_literal(cutoff_str))
            if is_tz_aware
            else timestamp_ntz_literal(cutoff_str)
        )
