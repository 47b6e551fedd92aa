"""Versioned Parquet tables with atomic full and partition-level overwrites.

Overwriting a Parquet folder in place deletes the old rows before the new ones exist. Instead, Spark writes every
load to a new folder (``stage``), and the table then switches to it by adding one small numbered pointer file
(``commit``). Loads delete nothing, so data stays available after a failed load and to in-flight readers. A table
supports one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.operators.cleanse import conform_to_schema
from smeltery.runtime import (
    estimate_size_bytes,
    is_small,
    create_literal_df,
    get_checkpoint_dir,
    tuned,
)
from smeltery.sources import catalog, files
from smeltery.sources.schemas import MAX_TEXT_LENGTH

# The folder name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WHOLE_TABLE = ""
# Boolean column that flags the rows ``Table.stage_except`` excludes.
SET_ASIDE = "set_aside"

NAMESPACE_PREFIX_KEY = "spark.smeltery.namespacePrefix"

# Below this average row count per file, avoiding small files is worth a shuffle.
MIN_ROWS_PER_FILE = 10_000
# Maximum number of open files per task in an unsorted write.
MAX_OPEN_FILES = 8

CommitMetadata = Mapping[str, Any]

# Data folders written by this run, keyed by name. Only these may be deleted.
_written_folders: dict[str, files.ManagedFolder] = {}


@dataclass(frozen=True)
class Version:
    """A table snapshot: the folder of each partition, plus commit metadata in ``notes``.

    A staged version has no ``number`` yet, unless it is based on the current version and must directly follow it.
    A version in a multi-table commit becomes visible only once its ``release`` marker file exists.
    """

    schema_json: str
    partition_by: str | None
    folders: dict[str, str]
    notes: dict[str, Any]
    number: int = 0
    release: str | None = None

    @property
    def content_id(self) -> str:
        """An identifier that changes whenever any data is rewritten."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL, " ".join(sorted(self.folders.values()))
        ).hex

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def has_layout_of(self, other: "Version") -> bool:
        """Return whether two versions have the same schema and partitioning."""
        return (self.schema_json, self.partition_by) == (
            other.schema_json,
            other.partition_by,
        )


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _to_partition_names(values: Collection[Any]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}


class Table:
    """A Parquet table in one layer of a warehouse."""

    def __init__(
        self, spark: SparkSession, namespace: str, layer_folder: str, table: str
    ):
        self.spark = spark
        self.namespace = namespace
        self.name = f"{namespace}.{table}"
        self.checkpoint_folder = f"{layer_folder}/{table}/stream"
        self.replay_folder = f"{layer_folder}/{table}/replayed"
        self._layer_folder = layer_folder
        self._warehouse_folder = posixpath.dirname(layer_folder)
        self._data = f"{layer_folder}/{table}/data"
        self._pointers = f"{layer_folder}/{table}/versions"
        self._registered: Version | None = None

    def version(self, number: int | None = None) -> Version | None:
        """Return a committed version, by default the current one, or None if there is none."""
        for candidate in [number] if number else range(self.next_number() - 1, 0, -1):
            version = Version(
                **json.loads(files.read_text(self.spark, self._pointer(candidate)))
            )
            if version.release is None or files.exists(
                self.spark, f"{self._warehouse_folder}/{version.release}"
            ):
                return version
        return None

    def next_number(self) -> int:
        """Return the version number of the next commit."""
        latest_pointer = files.last_glob_match(self.spark, f"{self._pointers}/*.json")
        return (
            int(posixpath.basename(latest_pointer).removesuffix(".json")) + 1
            if latest_pointer
            else 1
        )

    def current(self) -> Version:
        """Return the current version, or raise ``LookupError`` if there is none."""
        current = self.version()
        if current is None:
            raise LookupError(
                f"{self.name} has not been loaded into {self._layer_folder}"
            )
        return current

    def exists(self) -> bool:
        """Return whether the table has been declared or loaded."""
        return self.version() is not None

    def has_columns(self, schema: StructType) -> bool:
        """Return whether the table exists and contains every column in ``schema`` with a matching type."""
        current = self.version()
        return current is not None and set(schema.toNullable()) <= set(current.schema)

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        current = self.version()
        return current.notes if current else {}

    def read(
        self, version: Version | None = None, partitions: Collection[Any] | None = None
    ) -> DataFrame:
        """Read the current or a given version, pruning the scan to ``partitions`` if provided."""
        version = version or self.current()
        partition_names = (
            version.folders.keys()
            if partitions is None
            else _to_partition_names(partitions)
        )
        return self._scan(version, partition_names).select(*version.schema.names)

    def stored_bytes(self) -> int:
        """Return the size of the current version's files."""
        current = self.current()
        return estimate_size_bytes(self._scan(current, current.folders))

    def stage(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Write rows to a new folder. They are not visible to readers until ``commit``."""
        write_folder = self._new_write()
        # Hash buckets are sized in stored bytes, so a higher compression ratio would make every merge rewrite more rows.
        codec = (
            None if "buckets" in (notes or {}) else get_compression_codec(self.spark)
        )
        df.write.parquet(
            f"{self._data}/{write_folder}", partitionBy=partition_by, compression=codec
        )
        if partition_by is None:
            folders = {WHOLE_TABLE: write_folder}
        else:
            entries = files.list_folder(self.spark, f"{self._data}/{write_folder}")
            folders = {
                unquote(name.partition("=")[2]): f"{write_folder}/{name}"
                for name in entries
                if "=" in name
            }
        return Version(
            df.schema.toNullable().json(), partition_by, folders, dict(notes or {})
        )

    def stage_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        emptied: Collection[Any] = (),
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Stage a version that overwrites the partitions present in ``df`` and drops any others in ``emptied``.

        The files of all other partitions are neither read nor written.
        """
        current = self.version()
        if current is None:
            return self.stage(df, partition_by, notes)
        if current.partition_by != partition_by:
            raise ValueError(
                f"{self.name} is partitioned by {current.partition_by}, not by {partition_by}"
            )
        staged = self.stage(
            conform_to_schema(df, current.schema),
            partition_by,
            current.notes | dict(notes or {}),
        )
        dropped = _to_partition_names(emptied)
        retained_folders = {
            value: folder
            for value, folder in current.folders.items()
            if value not in dropped
        }
        return replace(
            staged, folders=retained_folders | staged.folders, number=current.number + 1
        )

    def stage_share(
        self,
        source_table: "Table",
        staged: Version,
        partition_value: str,
        schema: StructType,
    ) -> Version:
        """Stage one partition of an uncommitted write as this table's full contents, without moving its files."""
        folder = f"{source_table._data}/{staged.folders.get(partition_value) or source_table._new_write()}"
        files.make_folder(self.spark, folder)
        folders = {WHOLE_TABLE: posixpath.relpath(folder, self._data)}
        return Version(schema.toNullable().json(), None, folders, staged.notes)

    def stage_except(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> tuple[Version, DataFrame]:
        """Stage a full overwrite with the rows where ``SET_ASIDE`` is false, and also return the excluded rows.

        Both sets are written in one pass. Excluded rows stay on disk, outside the table, until ``discard_set_aside``.
        """
        with concurrent_partition_writers(self.spark):
            partitioned = self.stage(df, SET_ASIDE, notes)
        schema = df.drop(SET_ASIDE).schema
        staged, excluded = (
            self.stage_share(self, partitioned, value, schema)
            for value in ("false", "true")
        )
        return staged, self.read(excluded)

    def add_to(self, staged: Version, df: DataFrame) -> None:
        """Append rows to an unpartitioned version that is staged but not yet committed."""
        df.write.mode("append").parquet(
            self._paths(staged)[WHOLE_TABLE],
            compression=get_compression_codec(self.spark),
        )

    def discard_set_aside(self) -> None:
        """Delete the rows that ``stage_except`` excluded during this run."""
        for name in files.list_folder(self.spark, self._data):
            if write_folder := _written_folders.get(name):
                write_folder.remove_subfolder(f"{SET_ASIDE}=true")

    def commit(self, staged: Version, release: str | None = None) -> Version:
        """Durably commit a staged version as the current one and register it in the catalog.

        With a ``release`` marker, the commit is only prepared; ``Warehouse.commit_together`` completes it.
        """
        if staged.number and staged.number != self.current().number + 1:
            raise RuntimeError(
                f"{self.name} was changed by another writer while some of its partitions were staged"
            )
        version = replace(staged, number=self.next_number(), release=release)
        files.publish_text(
            self.spark, self._pointer(version.number), json.dumps(asdict(version))
        )
        if release is None:
            self.register(version)
        return version

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Atomically overwrite the whole table. A failed write leaves the existing data intact."""
        return self.commit(self.stage(df, partition_by, notes))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        emptied: Collection[Any] = (),
        notes: CommitMetadata | None = None,
    ) -> Version:
        """Atomically overwrite the partitions present in ``df`` and drop any others in ``emptied``."""
        return self.commit(self.stage_partitions(df, partition_by, emptied, notes))

    def declare(
        self,
        schema: StructType,
        partition_by: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Ensure the table exists with these columns. If any are missing, it is recreated empty."""
        if self.has_columns(schema):
            self.register()
            return
        folders = {} if partition_by else {WHOLE_TABLE: self._new_write()}
        files.make_folder(self.spark, f"{self._data}/{folders.get(WHOLE_TABLE, '')}")
        self.commit(
            Version(
                schema.toNullable().json(), partition_by, folders, dict(notes or {})
            )
        )

    def append_folder(self, schema: StructType) -> str:
        """Declare the table and return the folder that log writers and streaming sinks append files to."""
        self.declare(schema)
        return f"{self._data}/{self.current().folders[WHOLE_TABLE]}"

    def append(self, df: DataFrame) -> None:
        """Add rows to an append-only table, such as a log."""
        df.write.mode("append").parquet(self.append_folder(df.schema))
        self.spark.catalog.refreshTable(self.name)

    def register(self, version: Version | None = None) -> None:
        """Point the table's catalog entry at the current or a given version, for instance in a new session."""
        version = version or self.current()
        registered = self._registered
        if version == registered:
            return
        is_persistent = not files.is_scratch(self._warehouse_folder)
        catalog.create_namespace(
            self.spark, self.namespace, self._layer_folder, reserve=is_persistent
        )
        partition_col = version.partition_by
        paths = self._paths(version)
        has_same_layout = registered is not None and version.has_layout_of(registered)
        if partition_col is None and has_same_layout:
            catalog.relocate_table(self.spark, self.name, paths[WHOLE_TABLE])
        elif partition_col is None:
            catalog.register_table(
                self.spark, self.name, version.schema, paths[WHOLE_TABLE]
            )
        elif has_same_layout and registered.folders.items() <= version.folders.items():
            catalog.add_partitions(
                self.spark,
                self.name,
                partition_col,
                self._paths(version, without=registered.folders),
            )
        else:
            catalog.register_partitions(
                self.spark, self.name, version.schema, self._data, partition_col, paths
            )
        self._registered = version

    def needed_writes(self, retained_versions: Collection[int] = ()) -> set[str]:
        """Return the folder names, at any depth, referenced by the current version or ``retained_versions``."""
        versions = [
            version
            for version in map(self.version, (None, *retained_versions))
            if version
        ]
        return {
            part
            for version in versions
            for folder in version.folders.values()
            for part in folder.split("/")
        }

    def unused_folders(self, retained_versions: Collection[int] = ()) -> list[str]:
        """List folders from superseded or failed loads that no current or retained version references."""
        referenced = self.needed_writes(retained_versions)
        return [
            f"{self._data}/{name}"
            for name in files.list_folder(self.spark, self._data)
            if name not in referenced
        ]

    def _new_write(self) -> str:
        # Hive-style name=value folders let one scan combine partitions from different writes.
        folder = files.ManagedFolder(self.spark, self._data, "write=w")
        _written_folders[folder.name] = folder
        return folder.name

    def _scan(self, version: Version, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self._data}/{folder}"
            for value, folder in version.folders.items()
            if value in partitions
        ]
        if not paths:
            return create_literal_df(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema)
        return (
            reader.option("basePath", self._data) if version.partition_by else reader
        ).parquet(*paths)

    def _paths(
        self, version: Version, without: Collection[str] = ()
    ) -> catalog.Partitions:
        return {
            None if value == NULL_PARTITION else value: f"{self._data}/{folder}"
            for value, folder in version.folders.items()
            if value not in without
        }

    def _pointer(self, number: int) -> str:
        return f"{self._pointers}/{number:010d}.json"


class Warehouse:
    """A folder of stored tables, with one subfolder and one catalog namespace per layer.

    Without a ``folder``, a scratch folder is created under ``spark.checkpoint.dir`` for the application's lifetime.
    A ``prefix`` such as ``"test_"`` is prepended to every namespace, so that several warehouses can share a
    metastore. It defaults to the session's ``spark.smeltery.namespacePrefix``. If a persistent warehouse has reserved
    those namespaces, a scratch warehouse appends ``scratch_`` to its prefix to avoid a collision.
    """

    LAYERS = ("bronze", "silver", "gold", "quarantine", "audit")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, prefix: str | None = None
    ):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, folder or files.ScratchFolder(spark, get_checkpoint_dir(spark)).path
        )
        self.prefix = (
            spark.conf.get(NAMESPACE_PREFIX_KEY, "") if prefix is None else prefix
        )
        namespaces = [self.prefix + layer for layer in self.LAYERS]
        if files.is_scratch(self.folder) and any(
            catalog.is_reserved(spark, name) for name in namespaces
        ):
            self.prefix += "scratch_"
        self._handles: dict[tuple[str, str], Table] = {}

    def table(self, layer: str, table: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
        handle = Table(
            self.spark, f"{self.prefix}{layer}", f"{self.folder}/{layer}", table
        )
        return self._handles.setdefault((layer, table), handle)

    def tables(self) -> list[Table]:
        """Return every table that has been declared or loaded."""
        candidates = [
            self.table(layer, name)
            for layer in self.LAYERS
            for name in files.list_folder(self.spark, f"{self.folder}/{layer}")
        ]
        return [table for table in candidates if table.exists()]

    def commit_together(self, staged: Mapping[Table, Version]) -> None:
        """Atomically commit versions of several tables. A marker file, written last, makes them all visible."""
        release = f"audit/_releases/{uuid.uuid4().hex}.txt"
        versions = {
            table: table.commit(version, release) for table, version in staged.items()
        }
        files.publish_text(
            self.spark,
            f"{self.folder}/{release}",
            "\n".join(table.name for table in staged),
        )
        for table, version in versions.items():
            table.register(version)


def delete_owned_folders(folders: Collection[str]) -> list[str]:
    """Delete the given unused folders if this run wrote them, and return the ones that were skipped."""
    managed_folders = {
        folder: _written_folders.pop(posixpath.basename(folder), None)
        for folder in folders
    }
    for managed_folder in filter(None, managed_folders.values()):
        managed_folder.remove()
    return [
        folder
        for folder, managed_folder in managed_folders.items()
        if managed_folder is None
    ]


def cluster_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows by a partition column before a write to avoid small files.

    Adaptive query execution splits any partition that is too large for one task.
    """
    return df.hint("rebalance", F.col(partition_col))


def needs_clustering(df: DataFrame, partition_col: str) -> bool:
    """Scan the partition column to check whether a write would produce small files without ``cluster_by_partition``."""
    if is_small(df):
        return True
    avg_rows_per_file = (
        df.groupBy(F.spark_partition_id(), partition_col)
        .count()
        .agg(F.avg("count"))
        .first()[0]
    )
    return (avg_rows_per_file or 0) < MIN_ROWS_PER_FILE


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers, so tasks writing to a few partitions need not buffer and sort their rows."""
    return tuned(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def collect_partition_values(df: DataFrame, partition_col: str) -> list[str | None]:
    """Collect the distinct values of a partition column: one short string per table partition."""
    return [
        row[0]
        for row in df.select(partition_col)
        .distinct()
        .select(F.col(partition_col).cast("string"))
        .collect()
    ]


def full_refresh(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite a table, so that reruns are idempotent, and return the stored rows."""
    return table.read(table.replace(df))


def overwrite_with_schema(
    df: DataFrame,
    table: Table,
    schema: StructType,
    max_length: int | None = MAX_TEXT_LENGTH,
) -> DataFrame:
    """Overwrite a table, enforcing ``schema``. Any nonconforming row fails the load."""
    return full_refresh(conform_to_schema(df, schema, max_length), table)
