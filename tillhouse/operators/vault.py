"""Data Vault loaders (Linstedt and Olschimke, 2015): hubs, links and satellites.

Each vault table is declared once, and its ``new_rows`` returns the staged rows to append.
Rows that are already stored are never returned again, so loads are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import hash_key
from tillhouse.operators.history import filter_changed_rows, history_window
from tillhouse.operators.keys import (
    first_per_key,
    repartition_by_key,
    latest_per_key,
    bloom_prefilter,
    filter_new_keys,
)

LOADED_AT = "loaded_at"
RECORD_SOURCE = "source_file_name"


@dataclass(frozen=True)
class Hub:
    """One row per business key, with its first load time and record source.

    ``hashed`` optionally lists the input columns of the hash key.
    """

    name: str
    hash_key: str
    business_key: str
    record_source: tuple[str, ...] = (RECORD_SOURCE,)
    hashed: tuple[str, ...] = ()

    def new_rows(
        self, staged_df: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        audit_cols = [LOADED_AT, *self.record_source]
        keyed_df = staged_df.dropna(subset=self.business_key)
        df = keyed_df.select(self.hash_key, self.business_key, *audit_cols)
        return filter_new_keys(
            first_per_key(df, [self.hash_key], audit_cols), stored, [self.hash_key]
        )

    def gathered(self, staged_df: DataFrame) -> DataFrame:
        """Repartition for ``new_rows``, leaving the hash key out of the shuffle where possible."""
        key = hash_key(*self.hashed) if self.hashed else F.col(self.hash_key)
        columns = [self.hash_key, self.business_key, LOADED_AT, *self.record_source]
        keyed_df = staged_df.dropna(subset=self.business_key).select(*columns)
        return repartition_by_key(keyed_df, key, self.new_rows).withColumn(
            self.hash_key, key
        )


@dataclass(frozen=True)
class Link:
    """One row per combination of business keys. The keys need not exist in their hubs yet."""

    name: str
    hash_key: str
    hubs: tuple[Hub, ...]

    def new_rows(
        self, staged_df: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        hub_keys = [hub.hash_key for hub in self.hubs]
        df = self._keyed(staged_df).select(
            self.hash_key, *hub_keys, LOADED_AT, RECORD_SOURCE
        )
        return filter_new_keys(self._first(df), stored, [self.hash_key])

    def gathered(self, staged_df: DataFrame) -> DataFrame:
        """Repartition ``staged_df`` by hash key for ``new_rows``."""
        return repartition_by_key(
            self._keyed(staged_df), F.col(self.hash_key), self._first
        )

    def _keyed(self, staged_df: DataFrame) -> DataFrame:
        return staged_df.dropna(subset=[hub.business_key for hub in self.hubs])

    def _first(self, df: DataFrame) -> DataFrame:
        order = [LOADED_AT, RECORD_SOURCE, *(hub.hash_key for hub in self.hubs)]
        return first_per_key(df, [self.hash_key], order)


@dataclass(frozen=True)
class Satellite:
    """One row per version of a hub key's attributes. A changed hashdiff starts a new version.

    ``hashed`` optionally lists the payload columns in the hashdiff, in the order they are hashed.
    """

    name: str
    hub: Hub
    hashdiff: str
    payload: tuple[str, ...]
    hashed: tuple[str, ...] = ()

    @property
    def hash_key(self) -> str:
        return self.hub.hash_key

    @property
    def columns(self) -> list[str]:
        return [self.hash_key, self.hashdiff, *self.payload, LOADED_AT, RECORD_SOURCE]

    @property
    def precedence(self) -> list[str]:
        """Tie-breaker columns for duplicate keys within a load. The highest-sorting row is kept."""
        return [RECORD_SOURCE, self.hashdiff, *self.payload]

    def new_rows(
        self, staged_df: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        """Return the versions that are newer than their key's latest stored version."""
        if stored is None:
            return self.versions(staged_df).select(*self.columns)
        candidates_df = bloom_prefilter(stored, staged_df, [self.hash_key])
        latest_df = latest_per_key(candidates_df, [self.hash_key], [LOADED_AT]).select(
            self.hash_key,
            F.col(LOADED_AT).alias("_since"),
            F.col(self.hashdiff).alias("_stored"),
        )
        previous_hashdiff = F.lag(self.hashdiff).over(
            history_window(self.hash_key, LOADED_AT)
        )
        return (
            self._one_per_load(staged_df)
            .join(latest_df, self.hash_key, "left")
            .where(F.col("_since").isNull() | (F.col(LOADED_AT) > F.col("_since")))
            .withColumn("_before", F.coalesce(previous_hashdiff, "_stored"))
            .where(~F.col(self.hashdiff).eqNullSafe(F.col("_before")))
            .select(*self.columns)
        )

    def gathered(self, staged_df: DataFrame) -> DataFrame:
        """Repartition narrow rows once, so that ``new_rows`` avoids two shuffles of wide rows."""
        keyed_df = staged_df.dropna(subset=self.hub.business_key)
        df = repartition_by_key(keyed_df, F.col(self.hash_key), self._one_per_load)
        # Hashes do not compress, so recomputing the hashdiff is cheaper than shuffling it.
        return (
            df.withColumn(self.hashdiff, hash_key(*self.hashed)) if self.hashed else df
        )

    def versions(self, staged_df: DataFrame) -> DataFrame:
        """Return all staged versions with their business key, like ``with_hub`` without a join."""
        df = self._one_per_load(staged_df).select(*self.columns, self.hub.business_key)
        return filter_changed_rows(df, self.hash_key, LOADED_AT, [self.hashdiff])

    def with_hub(self, satellite_df: DataFrame, hub_df: DataFrame) -> DataFrame:
        """Join stored versions to their business key. Hub rows without a version are dropped."""
        return satellite_df.join(
            hub_df.select(self.hash_key, self.hub.business_key), self.hash_key
        )

    def _one_per_load(self, staged_df: DataFrame) -> DataFrame:
        keyed_df = staged_df.dropna(subset=self.hub.business_key)
        return latest_per_key(keyed_df, [self.hash_key, LOADED_AT], self.precedence)


VaultTable = Hub | Link | Satellite
