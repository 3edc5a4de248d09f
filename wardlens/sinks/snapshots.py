"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot overwrite a table while reading it, and an interrupted overwrite loses data. Each
update therefore writes only its changes, to new directories, and then commits a small manifest
listing the directories of every table. Until that manifest exists, readers and reruns see the
previous snapshot. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from wardlens.runtime.files import Location, ManagedFolder
from wardlens.runtime.parallel import run_concurrently
from wardlens.runtime.workspace import local_table
from wardlens.schemas import LONG, conform_to_schema, struct_of, select_fields
from wardlens.sinks.parquet import COMPRESSION

MAX_FOLDERS = 12
"""A partition with this many directories is compacted into one before more rows are added."""

_PART, _VERSION = "part", "written_in"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``partition_by`` is a low-cardinality SQL expression with path-safe, non-null values.
    ``key`` names the non-null columns by which :meth:`Draft.upsert` replaces groups of rows.
    """

    name: str
    schema: StructType
    partition_by: str = "'all'"
    key: tuple[str, ...] = ()

    @property
    def replaced_keys(self) -> "Table":
        """The tombstone table, holding the keys whose older rows are superseded."""
        return Table(f"{self.name}_replaced", select_fields(self.schema, self.key))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        values = rows.selectExpr(f"string({self.partition_by})").distinct()
        return sorted(value for (value,) in values.collect())


@dataclass
class Snapshot:
    """A store's tables and job metadata as of one version. Version 0 is empty."""

    spark: SparkSession
    root: str
    version: int
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def partitions(self, table: Table) -> list[str]:
        return sorted(self.folders.get(table.name, {}))

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty.

        If given, ``among`` filters the rows with a semi join before tombstones are applied.
        """
        rows = self._open(table, self._folders_of(table, partitions))
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi").select(rows.columns)
        if tombstone_folders := self._folders_of(table.replaced_keys):
            tombstones = self._open(table.replaced_keys, tombstone_folders)
            key_conditions = [rows[name] == tombstones[name] for name in table.key]
            is_older = rows[_VERSION] < tombstones[_VERSION]
            rows = rows.join(tombstones, [*key_conditions, is_older], "left_anti")
        return rows.drop(_VERSION)

    def used_folders(self) -> set[str]:
        """Return the top-level data directories, one per write, that this version references."""
        folder_lists = (
            folders for table in self.folders.values() for folders in table.values()
        )
        return {
            folder.rpartition("/")[0] for folders in folder_lists for folder in folders
        }

    def _folders_of(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        partition_folders = self.folders.get(table.name, {})
        selected_parts = partition_folders if partitions is None else partitions
        return [
            folder
            for part in selected_parts
            for folder in partition_folders.get(part, [])
        ]

    def _open(self, table: Table, folders: Collection[str]) -> DataFrame:
        schema = struct_of(table.schema, **{_VERSION: LONG})
        if not folders:
            return local_table(self.spark, [], schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


@dataclass
class Draft(Snapshot):
    """The next, uncommitted version. Reads include its pending changes."""

    made: dict[str, ManagedFolder] = field(default_factory=dict)

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite a table, or only the given partitions, and return the written rows."""
        # Tag the rows with the previous version so an upsert in this version can supersede them.
        new_folders = self._write(table, rows, self.version - 1)
        partition_folders = self.folders.get(table.name, {})
        retained_parts = (
            set()
            if partitions is None
            else set(partition_folders).difference(partitions)
        )
        if retained_parts.intersection(new_folders):
            raise ValueError(
                f"Rows for {table.name} fall into partitions that are not replaced"
            )
        self.folders[table.name] = {
            part: partition_folders[part] for part in retained_parts
        } | {part: [folder] for part, folder in new_folders.items()}
        if partitions is None and self.has(table.replaced_keys):
            self.folders[table.replaced_keys.name] = {}
        return self._open(table, new_folders.values()).drop(_VERSION)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table and return the written rows."""
        self._compact(table)
        return self._add(table, rows)

    def upsert(self, table: Table, rows: DataFrame, replaced: DataFrame) -> DataFrame:
        """Tombstone earlier versions' rows with a key in ``replaced``, then append ``rows``.

        This is merge-on-read: only the tombstones and new rows are written, and readers filter
        out the superseded rows. Returns the appended rows.
        """
        self._compact(table)
        writes = {"rows": partial(self._add, table, rows)}
        if self.partitions(table):
            writes["keys"] = partial(self._add, table.replaced_keys, replaced)
        return run_concurrently(self.spark, **writes)["rows"]

    def _compact(self, table: Table) -> None:
        partition_folders = self.folders.get(table.name, {})
        if len(self._folders_of(table.replaced_keys)) >= MAX_FOLDERS - 1:
            self.replace(table, self.read(table))
        elif to_compact := [
            part
            for part, folders in partition_folders.items()
            if len(folders) >= MAX_FOLDERS
        ]:
            self.replace(table, self.read(table, to_compact), to_compact)

    def _add(self, table: Table, rows: DataFrame) -> DataFrame:
        new_folders = self._write(table, rows, self.version)
        partition_folders = self.folders.setdefault(table.name, {})
        for part, folder in new_folders.items():
            partition_folders.setdefault(part, []).append(folder)
        return self._open(table, new_folders.values()).drop(_VERSION)

    def _write(self, table: Table, rows: DataFrame, version: int) -> dict[str, str]:
        managed_folder = ManagedFolder(
            self.spark, f"{self.root}/{table.name}", str(self.version)
        )
        self.made[folder := f"{table.name}/{managed_folder.name}"] = managed_folder
        metadata_cols = {
            _VERSION: lit(version).cast("bigint"),
            _PART: expr(table.partition_by),
        }
        output_df = conform_to_schema(rows, table.schema).withColumns(metadata_cols)
        output_df.write.partitionBy(_PART).parquet(
            f"{self.root}/{folder}", compression=COMPRESSION
        )
        return {
            name.removeprefix(f"{_PART}="): f"{folder}/{name}"
            for name in Location(self.spark, f"{self.root}/{folder}").children()
            if name.startswith(f"{_PART}=")
        }


class SnapshotStore:
    """The versioned tables of one job, stored under a single root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made: dict[str, ManagedFolder] = {}
        manifests = [
            name for name in self._at("versions").children() if name.endswith(".json")
        ]
        self._version = int(manifests[-1].removesuffix(".json")) if manifests else 0

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        while self._listing(self._version + 1).exists():
            self._version += 1
        return self._snapshot(self._version)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.latest().read(table, partitions)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft of the next version, and commit it only if the block succeeds."""
        latest = self.latest()
        version = latest.version + 1
        draft = Draft(
            self.spark, self.root, version, latest.folders, latest.notes, self._made
        )
        yield draft
        manifest = {"folders": draft.folders, "notes": draft.notes}
        self._listing(draft.version).publish_text(json.dumps(manifest))

    def expire(self, versions_kept: int = 2) -> None:
        """Delete directories written by this instance that the latest versions do not reference."""
        latest_version = self.latest().version
        retained = (
            self._snapshot(max(latest_version - age, 0))
            for age in range(max(versions_kept, 1))
        )
        for folder in set(self._made).difference(
            *(snapshot.used_folders() for snapshot in retained)
        ):
            self._made.pop(folder).remove()

    def unused_folders(self) -> list[str]:
        """List directories from any writer that the latest version does not reference.

        Nothing is deleted.
        """
        latest = self.latest()
        existing = {
            f"{table_name}/{name}"
            for table_name in latest.folders
            for name in self._at(table_name).children()
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(existing - latest.used_folders())
        ]

    def _snapshot(self, version: int) -> Snapshot:
        manifest = json.loads(self._listing(version).read_text()) if version else {}
        return Snapshot(self.spark, self.root, version, **manifest)

    def _listing(self, version: int) -> Location:
        return self._at(f"versions/{version:012d}.json")

    def _at(self, relative: str) -> Location:
        return Location(self.spark, f"{self.root}/{relative}")
