"""A versioned Parquet store with atomic multi-table commits and idempotent runs.

Parquet has no transactions, so a commit writes to new folders and then publishes a manifest
listing the current files of every table. Data files are never overwritten or deleted: an
append writes only its new rows, and a delete rewrites only the files containing deleted rows.
A store supports one writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ridelog.model import SCHEMAS, SESSION_ORDER, STORE_TABLES, Changes, Edit, Tables
from ridelog.operators.edits import apply_edit
from ridelog.operators.joins import lookup_join, filter_by_range
from ridelog.operators.skew import estimate_input_bytes, is_broadcastable
from ridelog.sources.files import (
    VersionLog,
    exists,
    glob_paths,
    path_of_uri,
    qualify_path,
)
from ridelog.sources.scratch import create_scratch_dir, scratch_scope, run_concurrently
from ridelog.sources.tables import (
    read_parquet,
    read_table,
    create_small_dataframe,
    table_path,
    write_parquet,
)

# When this many consecutive appends are small in total, the next append compacts them.
_MAX_SMALL_APPENDS = 32
# Delete keys above this fraction of a table's size hit nearly every file, so pruning is skipped.
_FULL_REWRITE_SHARE = 0.05


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version: table schemas and paths, each run's last step, the next rider id.

    `generation` counts how often the store has been reset. Only the latest run's results are
    listed as tables; `results_in` maps each run to the version that lists its results.
    """

    tables: dict[str, dict] = field(default_factory=dict)
    runs: dict[str, int] = field(default_factory=dict)
    next_rider_id: int | None = None
    generation: int = 0
    results_in: dict[str, int] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"the store has no table {name!r}")
        entry = self.tables[name]
        return read_parquet(spark, StructType.fromJson(entry["schema"]), entry["paths"])


def _manifest_entry(schema: StructType, paths: list[str], version: int = 0) -> dict:
    return {"schema": schema.jsonValue(), "paths": paths, "version": version}


@dataclass(frozen=True)
class Run:
    """A committed run."""

    store: Store
    run_id: str

    def has(self, name: str) -> bool:
        """Return whether the run wrote a result with this name."""
        return f"runs/{self.run_id}/{name}" in self._listing.tables

    def result(self, name: str = "outcomes") -> DataFrame:
        """Read one of the run's results, such as its outcomes or its quarantined rows."""
        return self._listing.read(self.store.spark, f"runs/{self.run_id}/{name}")

    @property
    def version(self) -> int:
        """The version in which the run last wrote results."""
        return self.store._contents.results_in.get(self.run_id, self.store.version)

    @property
    def _listing(self) -> _Manifest:
        return self.store._contents_at(self.version)


class Store:
    """The store at `root`, or a temporary store in scratch space if no root is given.

    A store with no versions is initialized from the tables in `start_from`. It references their
    files instead of copying them, never modifies them, and ignores files added there later.
    Compaction removes the dependency on those files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        start_from: str | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root) if root else create_scratch_dir(spark)
        self._versions = VersionLog(spark, self.root)
        self.version = self._versions.latest()
        if self.version:
            self._contents = _Manifest(**self._versions.read(self.version))
        else:
            self._contents = (
                _initial_manifest(spark, start_from) if start_from else _Manifest()
            )

    def __contains__(self, name: str) -> bool:
        return name in self._contents.tables

    def is_current(self, derived_table: str, *source_tables: str) -> bool:
        """Return whether a derived table exists and is at least as recent as all its sources."""
        versions = {
            name: entry["version"] for name, entry in self._contents.tables.items()
        }
        return derived_table in versions and all(
            versions[name] <= versions[derived_table] for name in source_tables
        )

    def digest(self, name: str) -> str:
        """Return a short hash of a table's current paths and estimated size."""
        listing = repr((self.paths()[name], estimate_input_bytes(self.read(name))))
        return hashlib.sha256(listing.encode()).hexdigest()[:16]

    def aside(self, job_name: str) -> Store:
        """Return a separate store for a read-only job's results, to avoid write conflicts."""
        return Store(self.spark, f"{self.root}/_results/{job_name}")

    def stream_checkpoint(self, run_id: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_streams/{self._contents.generation}/{run_id}"

    def paths(self) -> dict[str, list[str]]:
        """Return the current files and folders of each table."""
        return {name: entry["paths"] for name, entry in self._contents.tables.items()}

    def live_paths(self) -> list[str]:
        """List all files and folders referenced by the current version."""
        return [path for paths in self.paths().values() for path in paths]

    def written_folders(self, table_pattern: str = "[!_]*") -> list[str]:
        """List the data folders of matching tables, including incomplete and unreferenced ones."""
        return glob_paths(
            self.spark, self.root, f"{table_pattern}/[0-9]*-{'[0-9a-f]' * 32}"
        )

    def tables_at(self, version: int) -> Tables:
        """Return the snapshot at `version`, which is readable until its files are cleaned up."""
        manifest = self._contents_at(version)
        return Tables(partial(manifest.read, self.spark), manifest.next_rider_id)

    def tables(self) -> Tables:
        """Return the current snapshot, which stays readable and unchanged after later commits."""
        return Tables(
            partial(self._contents.read, self.spark), self._contents.next_rider_id
        )

    def read(self, name: str, or_empty: StructType | str | None = None) -> DataFrame:
        """Read a current table. If it is missing, return an empty one with schema `or_empty`, if given."""
        if name not in self and or_empty is not None:
            return create_small_dataframe(self.spark, [], or_empty)
        return self._contents.read(self.spark, name)

    def run_once(
        self, run_id: str, compute_changes: Callable[[Tables], Changes], step: int = 0
    ) -> Run:
        """Compute and commit changes to the current tables, unless this step is already committed."""
        if self._contents.runs.get(run_id, step - 1) < step:
            with scratch_scope(self.spark):
                self.commit(run_id, compute_changes(self.tables()), step)
        return Run(self, run_id)

    def commit(
        self, run_id: str, changes: Changes, step: int = 0, afresh: bool = False
    ) -> Run:
        """Write all edits and results, then publish them as one new version.

        `afresh` resets the store: the new version omits all other tables and the run history.
        """
        next_rider_id = changes.next_rider_id
        if next_rider_id is None and "riders" in changes.edits and "riders" in self:
            # Capture the next id before riders are deleted, or the highest id could be reused.
            next_rider_id = self.tables().next_rider_id
        base = (
            _Manifest(generation=self._contents.generation + 1)
            if afresh
            else self._contents
        )
        next_rider_id = base.next_rider_id if next_rider_id is None else next_rider_id
        new_entries = self._write_changes(run_id, changes)
        if changes.follow_up:
            staged_tables = Tables(
                partial(_Manifest(base.tables | new_entries).read, self.spark),
                next_rider_id,
            )
            new_entries |= self._write_changes(run_id, changes.follow_up(staged_tables))
        has_results = any(name.startswith("runs/") for name in new_entries)
        retained_entries = {
            name: entry
            for name, entry in base.tables.items()
            if not name.startswith("runs/") or name.startswith(f"runs/{run_id}/")
        }
        self._publish(
            tables=retained_entries | new_entries,
            runs=base.runs | {run_id: step},
            results_in=base.results_in
            | ({run_id: self.version + 1} if has_results else {}),
            next_rider_id=next_rider_id,
            generation=base.generation,
        )
        return Run(self, run_id)

    def gather(self, paths_by_table: Mapping[str, list[str]]) -> None:
        """Compact the given paths into one new folder per table, without changing any rows."""

        def compact_table(name: str) -> dict:
            entry = self._contents.tables[name]
            compacted_paths = set(paths_by_table[name])
            rows = read_parquet(
                self.spark, self.read(name).schema, paths_by_table[name]
            )
            retained_paths = [
                path for path in entry["paths"] if path not in compacted_paths
            ]
            return entry | {"paths": [*retained_paths, self._write_folder(name, rows)]}

        if names := [name for name, paths in paths_by_table.items() if paths]:
            new_entries = run_concurrently(
                self.spark, [partial(compact_table, name) for name in names]
            )
            self._publish(
                tables=self._contents.tables
                | dict(zip(names, new_entries, strict=True))
            )

    def drop(self, name: str) -> None:
        """Drop a table from the store if it exists."""
        if name in self:
            tables = self._contents.tables
            self._publish(
                tables={table: tables[table] for table in tables if table != name}
            )

    def _contents_at(self, version: int) -> _Manifest:
        if version == self.version:
            return self._contents
        return _Manifest(**self._versions.read(version))

    def _publish(self, **updates) -> None:
        manifest = replace(self._contents, **updates)
        self._versions.publish(self.version + 1, asdict(manifest))
        self.version, self._contents = self.version + 1, manifest

    def _write_changes(self, run_id: str, changes: Changes) -> dict[str, dict]:
        edits = dict(changes.edits)
        for name, rows in changes.results.items():
            edits[f"runs/{run_id}/{name}"] = Edit(rows, replace=True)
        new_entries = run_concurrently(
            self.spark, [partial(self._write, *item) for item in edits.items()]
        )
        return dict(zip(edits, new_entries, strict=True))

    def _write(self, name: str, edit: Edit) -> dict:
        if edit.replace or name not in self:
            retained_paths, rows = [], edit.add
        else:
            stored = self.read(name)
            entry = self._contents.tables[name]
            retained_paths, rewrite_paths = _split_files(
                stored, entry["paths"], edit.remove
            )
            if not rewrite_paths and edit.add is None:
                return entry
            rows = apply_edit(
                read_parquet(self.spark, stored.schema, rewrite_paths), edit
            )
        return _manifest_entry(
            rows.schema,
            [*retained_paths, self._write_folder(name, rows)],
            self.version + 1,
        )

    def _write_folder(self, name: str, rows: DataFrame) -> str:
        folder = f"{self.root}/{name}/{self.version + 1}-{uuid4().hex}"
        output_rows = (
            rows.sortWithinPartitions(SESSION_ORDER) if name == "sessions" else rows
        )
        write_parquet(output_rows, folder)
        return folder


def _split_files(
    stored: DataFrame, paths: list[str], delete_keys: DataFrame | None
) -> tuple[list[str], list[str]]:
    """Split a table's paths into those to retain and those to rewrite when deleting keys."""
    if delete_keys is None:
        older_paths = paths[:-_MAX_SMALL_APPENDS]
        recent_paths = paths[-_MAX_SMALL_APPENDS:]
        if older_paths and is_broadcastable(
            read_parquet(stored.sparkSession, stored.schema, recent_paths)
        ):
            return older_paths, recent_paths
        return paths, []
    files = {path_of_uri(uri) for uri in stored.inputFiles()}
    has_few_keys = is_broadcastable(delete_keys) or estimate_input_bytes(
        delete_keys
    ) <= _FULL_REWRITE_SHARE * estimate_input_bytes(stored)
    if (
        len(files) < 2
        or not has_few_keys
        or (len(paths) > _MAX_SMALL_APPENDS and is_broadcastable(stored))
    ):
        return [], paths
    keys_with_file = stored.select(
        *delete_keys.columns, col("_metadata.file_path").alias("_file")
    )
    candidates = (
        keys_with_file
        if is_broadcastable(stored)
        else filter_by_range(keys_with_file, delete_keys, *delete_keys.columns)
    )
    matches = lookup_join(
        candidates, delete_keys, delete_keys.columns, "left_semi", null_safe=True
    )
    matched_files = {
        path_of_uri(uri) for (uri,) in matches.select("_file").distinct().collect()
    }
    if not matched_files <= files:
        raise RuntimeError(
            f"scanned files are missing from the listing: {sorted(matched_files - files)}"
        )
    return sorted(files - matched_files), sorted(matched_files)


def _initial_manifest(spark: SparkSession, location: str) -> _Manifest:
    version_log = VersionLog(spark, location)
    if version := version_log.latest():
        source_manifest = _Manifest(**version_log.read(version))
        tables = {
            name: source_manifest.tables[name] | {"version": 0} for name in STORE_TABLES
        }
        return _Manifest(tables, next_rider_id=source_manifest.next_rider_id)

    def list_files(name: str) -> list[str]:
        """List a table's files. A missing table keeps its path, so only jobs that read it fail."""
        path = qualify_path(spark, table_path(location, name))
        if not exists(spark, path):
            return [path]
        return sorted(map(path_of_uri, read_table(spark, location, name).inputFiles()))

    return _Manifest(
        {
            name: _manifest_entry(SCHEMAS[name], list_files(name))
            for name in STORE_TABLES
        }
    )


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the four tables of a store or of a plain folder of input tables."""
    store = Store(spark, location)
    return (
        store.tables()
        if store.version
        else Tables(partial(read_table, spark, location))
    )
