"""Parquet tables with atomic writes.

Plain Parquet cannot be overwritten by a query that reads it, and an interrupted append leaves
partial output. Each write is therefore staged in a hidden directory and committed by renaming it
to ``commit=N``. A manifest in that directory lists the directories that make up the new version.
Files in use are never modified or deleted, so a failed job leaves the previous version readable.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.keys import bloom_prefilter, exclude_keys
from tillhouse.session import materialize
from tillhouse.sources.filesystem import FileSystem

COMMIT_PREFIX = "commit="
PENDING_PREFIX = "_pending-"
MANIFEST = "_manifest.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPACTED_FILE_BYTES = 128 * 2**20
# Below this size, opening a file costs more than reading it, by Spark's default estimate.
SMALL_FILE_BYTES = 4 * 2**20
# IDs are hex strings, which the default Snappy codec cannot compress.
COMPRESSION = "zstd"


class MissingTable(LookupError):
    """The table has never been written or is missing data files."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table during this write."""


class Table:
    """A versioned Parquet table at ``path``, optionally partitioned by ``partition_by``.

    Keyword arguments to the write methods are committed with the data as ``properties``, which
    jobs use to track progress. With a declared ``schema``, the table reads as empty before its
    first write. ``written`` tracks the directories this run created and is allowed to expire.

    The ``computed`` property maps column names to SQL expressions over the other columns. Once it
    is set, those columns are omitted from the data files and computed on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
        write_options: Mapping[str, str] | None = None,
        written: set[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = schema
        self.write_options = {"compression": COMPRESSION, **(write_options or {})}
        self._written = set() if written is None else written
        self._files = FileSystem(spark, path)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 before the first write."""
        latest_commit = self._files.last_name(self.path, COMMIT_PREFIX)
        return int(latest_commit.removeprefix(COMMIT_PREFIX)) if latest_commit else 0

    @property
    def properties(self) -> dict[str, Any]:
        return self.properties_at(self.version)

    @property
    def identity(self) -> str | None:
        """A unique ID to detect a table recreated at the same path, as version numbers restart."""
        return self._manifest(self.version).get("identity")

    def properties_at(self, version: int) -> dict[str, Any]:
        return self._manifest(version)["properties"]

    def has_version(self, version: int) -> bool:
        """Return whether the version's manifest exists. Its data may still have expired."""
        return not version or self._files.exists(
            f"{self.path}/{_commit_name(version)}/{MANIFEST}"
        )

    def is_intact(self, version: int | None = None) -> bool:
        """Return whether the table exists with all its files. A missing file reads as no rows."""
        version = self.version if version is None else version
        if not version or not self.has_version(version):
            return False
        file_counts = self._manifest(version)["folders"].items()
        return all(
            self._files.count_data_files(f"{self.path}/{f}") == n
            for f, n in file_counts
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        df = self.read_if_exists(version)
        if df is not None:
            return df
        if self.schema is None:
            raise MissingTable(f"{self.path} has not been built yet.")
        return self.spark.read.schema(self.schema).parquet()

    def read_if_exists(self, version: int | None = None) -> DataFrame | None:
        """Like ``read``, but return None before the first write."""
        version = self.version if version is None else version
        manifest = self._manifest(version)
        return self._scan(manifest, manifest["folders"]) if version else None

    def read_appended(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the rows appended between two versions, or None if any rows were replaced."""
        manifest = self._manifest(to_version)
        from_version += manifest["properties"].get("compacted_at") == from_version + 1
        if not self.has_version(from_version):
            return None
        baseline = set(self._manifest(from_version)["folders"])
        if not baseline <= set(manifest["folders"]):
            return None
        return self._scan(
            manifest, [name for name in manifest["folders"] if name not in baseline]
        )

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        self._commit(rows, properties, keep=lambda folder: True)

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows, properties, keep=None)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[str | None], **properties: Any
    ) -> None:
        """Drop the partitions listed in ``values`` and append ``rows`` in a single commit."""
        suffixes = tuple(
            f"/{self.partition_by}={value or NULL_PARTITION}" for value in values
        )
        self._commit(
            rows, properties, keep=lambda folder: not folder.endswith(suffixes)
        )

    def compact(self) -> None:
        """Compact the small files written since the last compaction.

        Older data and directories whose average file size is large enough are not rewritten.
        """
        version = self.version
        manifest = self._manifest(version)
        last_compaction = _commit_name(manifest["properties"].get("compacted_at", 0))
        recent = {
            f: n
            for f, n in manifest["folders"].items()
            if _commit_of(f) > last_compaction
        }
        sizes = {folder: self._files.size(f"{self.path}/{folder}") for folder in recent}
        to_compact = {
            f: n for f, n in recent.items() if sizes[f] < n * SMALL_FILE_BYTES
        }
        num_tasks = (
            sum(sizes[folder] for folder in to_compact) // COMPACTED_FILE_BYTES + 1
        )
        num_partitions = len({folder.partition("/")[2] for folder in to_compact})
        if num_tasks + num_partitions - 1 >= sum(to_compact.values()):
            return
        if not self.is_intact(version):
            raise MissingTable(
                f"{self.path} has lost data files; build it again first."
            )
        df = self._scan(manifest, to_compact)
        if self.partition_by and num_tasks > 1:
            df = df.repartitionByRange(
                num_tasks, self.partition_by, F.xxhash64(*df.columns)
            )
        self._commit(
            df.coalesce(num_tasks),
            {"compacted_at": version + 1},
            lambda f: f not in to_compact,
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories left by failed writes or not referenced by any retained version."""
        return self._unused(self._files.names_in(self.path), keep_versions)

    def expire(self, keep_versions: int = 1) -> None:
        """Delete the ``unused_folders`` written by this run, leaving those of other runs intact."""
        for folder in self._unused(sorted(self._written), keep_versions):
            self._files.remove(folder)
            self._written.discard(folder.removeprefix(f"{self.path}/"))

    def count_files(self) -> tuple[int, int]:
        """Return the number of data files on disk and the number used by the current version."""
        write_dirs = filter(_is_commit_or_pending, self._files.names_in(self.path))
        folders = (
            f"{self.path}/{d}{suffix}"
            for d in write_dirs
            for suffix in self._parts_of(d)
        )
        total_files = sum(map(self._files.count_data_files, folders))
        return total_files, sum(self._manifest(self.version)["folders"].values())

    def _unused(self, names: Iterable[str], keep_versions: int) -> list[str]:
        latest = self.version
        retained = [
            v
            for v in range(latest, 0, -1)[: max(keep_versions, 1)]
            if self.has_version(v)
        ]
        referenced = {
            folder for v in retained for folder in self._manifest(v)["folders"]
        }
        required_commits = {*map(_commit_of, referenced), *map(_commit_name, retained)}
        candidates = (
            name + suffix
            for name in filter(_is_commit_or_pending, names)
            for suffix in (self._parts_of(name) if name in required_commits else [""])
        )
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _parts_of(self, name: str) -> list[str]:
        """Return a write's partition path suffixes, or one empty suffix if unpartitioned."""
        if not self.partition_by:
            return [""]
        entries = self._files.names_in(f"{self.path}/{name}")
        return [
            f"/{entry}"
            for entry in entries
            if entry.startswith(f"{self.partition_by}=")
        ]

    def _manifest(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"folders": {}, "properties": {}}
        return json.loads(
            self._files.read_text(f"{self.path}/{_commit_name(version)}/{MANIFEST}")
        )

    def _scan(self, manifest: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{name}" for name in folders]
        computed = manifest["properties"].get("computed", {})
        exprs = (
            f"{computed[n]} AS `{n}`" if n in computed else f"`{n}`"
            for n in schema.names
        )
        return reader.parquet(*paths).selectExpr(*exprs)

    def _commit(
        self,
        rows: DataFrame,
        properties: dict[str, Any],
        keep: Callable[[str], bool] | None,
    ) -> None:
        version = self.version
        # A full overwrite can recover a table whose latest manifest is missing.
        prev_manifest = self._manifest(
            version if keep or self.has_version(version) else 0
        )
        retained_folders = {
            f: n for f, n in prev_manifest["folders"].items() if keep and keep(f)
        }
        name = _commit_name(version + 1)
        pending_name = f"{PENDING_PREFIX}{uuid.uuid4().hex}"
        pending_path = f"{self.path}/{pending_name}"
        properties = {**prev_manifest["properties"], **properties}
        df = rows.drop(*properties.get("computed", {}))

        self._written.add(pending_name)
        df.write.options(**self.write_options).parquet(
            pending_path, partitionBy=self.partition_by
        )
        new_folders = {
            name + suffix: self._files.count_data_files(pending_path + suffix)
            for suffix in self._parts_of(pending_name)
        }
        manifest = {
            "identity": prev_manifest.get("identity") or uuid.uuid4().hex,
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders | new_folders,
            "properties": properties,
        }
        self._files.create_text(f"{pending_path}/{MANIFEST}", json.dumps(manifest))

        if self._files.exists(f"{self.path}/{name}"):
            raise ConcurrentWriteError(
                f"{self.path} changed during this write; run the job again."
            )
        self._files.rename(pending_path, f"{self.path}/{name}")
        self._written.discard(pending_name)
        self._written.add(name)


class OpenRowsTable(Table):
    """A table partitioned into immutable closed rows and mutable open rows.

    Streaming jobs store their output as closed rows and their state as open rows. Each write
    overwrites the open rows and appends the newly closed ones, so its cost does not grow with the
    size of the history.
    """

    def __init__(self, spark: SparkSession, path: str, written: set[str] | None = None):
        super().__init__(spark, path, partition_by="is_open", written=written)

    def open_rows(self) -> DataFrame | None:
        """Return the rows that may still change, or None before the first write."""
        return self._read_part("is_open=true")

    def closed_rows(self) -> DataFrame | None:
        """Return the finalized rows, or None before the first write."""
        return self._read_part("is_open=false")

    def read_if_exists(self, version: int | None = None) -> DataFrame | None:
        df = super().read_if_exists(version)
        return None if df is None else df.drop("is_open")

    def advance(self, rows: DataFrame, is_open: Column, **properties: Any) -> None:
        """Replace the open rows with ``rows``; those matching ``is_open`` remain open."""
        self.replace_partitions(
            rows.withColumn("is_open", is_open), ["true"], **properties
        )

    def _read_part(self, partition: str) -> DataFrame | None:
        if not (version := self.version):
            return None
        manifest = self._manifest(version)
        folders = [folder for folder in manifest["folders"] if partition in folder]
        return self._scan(manifest, folders).drop("is_open")


class VersionsTable(OpenRowsTable):
    """An SCD Type 2 table with one open version per ``key``.

    ``is_open`` is the SQL predicate that identifies open versions, which are hash-partitioned by
    key into ``buckets`` directories. A merge processes only the keys in its batch and rewrites only
    the buckets that contain changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        is_open: str,
        buckets: int = 8,
        written: set[str] | None = None,
    ):
        super().__init__(spark, path, written)
        self.key = key
        self._is_open = is_open
        self._buckets = buckets

    def replace(self, rows: DataFrame, **properties: Any) -> None:
        super().replace(
            self._placed(rows, self._buckets), buckets=self._buckets, **properties
        )

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame | None], DataFrame],
        **properties: Any,
    ) -> None:
        """Apply ``merge_fn`` to the open versions of the batch's keys and upsert the result."""
        open_df = self.open_rows()
        if open_df is None:
            self.replace(merge_fn(None), **properties)
            return
        buckets = self.properties["buckets"]
        target_df = bloom_prefilter(open_df, batch_df, [self.key])
        changes_df = materialize(merge_fn(target_df).exceptAll(target_df), "changes")
        affected = [
            b for (b,) in changes_df.select(self._bucket(buckets)).distinct().collect()
        ]
        manifest = self._manifest(self.version)
        folders = [
            folder for folder in manifest["folders"] if folder.endswith(tuple(affected))
        ]
        unchanged_df = exclude_keys(
            self._scan(manifest, folders), changes_df, [self.key]
        )
        merged_df = self._placed(changes_df, buckets).unionByName(unchanged_df)
        self.replace_partitions(merged_df, affected, **properties)

    def _bucket(self, buckets: int) -> Column:
        return F.expr(f"concat('true-', pmod(hash({self.key}), {buckets}))")

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        partition_value = F.when(
            F.expr(self._is_open), self._bucket(buckets)
        ).otherwise("false")
        return rows.withColumn("is_open", partition_value)


def _is_commit_or_pending(name: str) -> bool:
    return name.startswith((COMMIT_PREFIX, PENDING_PREFIX))


def _commit_name(version: int) -> str:
    return f"{COMMIT_PREFIX}{version:08d}"


def _commit_of(folder: str) -> str:
    return folder.partition("/")[0]
