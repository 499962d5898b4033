"""Versioned Parquet tables with atomic commits.

Parquet files are immutable, and overwriting a table destroys it if the job fails midway. Writes
therefore follow the write-audit-publish pattern: new data is staged in a new directory, can be
audited there, and is only then published under the table name::

    <location>/<table>/data-<id>/          data files of one version
    <location>/<table>/versions/<n>.json   data directory, schema and tag of version n

The latest metadata file in ``versions`` defines the table. In the Spark catalog, the table is a
view of that version, which a single statement can repoint even if the schema changes. Any SQL can
therefore use the table name, and a process that starts with an empty catalog can recover the
tables. Like a streaming checkpoint, this requires a file system with atomic renames and a single
writer per table at a time.

Data that includes ``BUCKET_COLUMN`` is partitioned by it. A new version of a bucketed table only
needs to write some buckets, and references the rest in the directories of earlier versions.
"""

from __future__ import annotations

import atexit
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scrubwell.session import is_local, with_setting
from scrubwell.sources.folders import TempLocation, Location
from scrubwell.sources.scratch import get_scratch_folder

BUCKET_COLUMN = "_bucket"
# Maximum number of buckets a task can write concurrently without sorting its rows.
MAX_OPEN_BUCKETS = 32

# At this many data directories, the next version compacts all but the first to keep reads cheap.
_MOST_FOLDERS = 24


class TableError(RuntimeError):
    """Raised when a table operation is rejected."""


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    folder: str | None = None
    columns: str | None = None
    tag: str | None = None
    # For bucketed tables, maps each data directory to its active buckets.
    buckets: dict[str, list[int]] | None = None


@dataclass(frozen=True)
class UncommittedWrite:
    """Staged data that is not visible to readers of the table until it is published."""

    table: str
    rows: DataFrame
    folder: TempLocation
    based_on: int
    buckets: dict[str, list[int]] | None = None


class Database:
    """Manages the tables of one catalog database, stored under ``location``.

    Of the versions written by this instance, the last ``keep_versions`` per table are retained
    for in-flight readers. Files from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        keep_versions: int = 3,
    ) -> None:
        if keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")
        self.spark = spark
        self.name = _normalize_identifier(name)
        self.location = Location.of(
            spark, location or f"{_get_warehouse_dir(spark)}/{self.name}.db"
        )
        self._keep_versions = keep_versions
        self._registered: dict[str, int] = {}
        # Per directory written by this instance, how many of its later versions don't reference it.
        self._written: dict[str, dict[TempLocation, int]] = defaultdict(dict)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_to_sql_literal(self.location)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Database:
        """Create an empty database that is dropped when the application exits."""
        name = f"scrubwell_{uuid.uuid4().hex}"
        atexit.register(_drop_temp_database, spark, name)
        return cls(spark, name, (get_scratch_folder(spark) / name).uri)

    def qualified(self, table: str) -> str:
        """Return the qualified name of ``table`` for use in SQL and ``spark.table``."""
        return f"`{self.name}`.`{_normalize_identifier(table)}`"

    def exists(self, table: str) -> bool:
        """Return whether ``table`` has a committed version and has not since been dropped."""
        return self._current(table).folder is not None

    def tag(self, table: str) -> str | None:
        """Return the tag of the current version, such as the ID of the run that wrote it."""
        return self._current(table).tag

    def read(self, table: str) -> DataFrame:
        """Read the current version of ``table``."""
        return self.spark.table(self.expose(table))

    def read_buckets(self, table: str, buckets: Sequence[int]) -> DataFrame:
        """Read the given buckets of ``table`` without opening or listing the others."""
        current = self._require(table)
        requested_buckets = set(buckets)
        paths = [
            (self._home(table) / f"{dir_name}/{BUCKET_COLUMN}={bucket}").uri
            for dir_name, bucket_ids in (current.buckets or {}).items()
            for bucket in requested_buckets.intersection(bucket_ids)
        ]
        return self.spark.read.schema(current.columns).parquet(*paths)

    def expose(self, table: str) -> str:
        """Ensure the stored ``table`` is registered in the catalog and return its qualified name."""
        self._require(table)
        return self.qualified(table)

    def holds(self, table: str, source_table: str) -> bool:
        """Return whether catalog table ``source_table`` is ``table`` or reads any of its files."""
        metadata = self.spark.catalog.getTable(source_table)
        if ((metadata.database or "").lower(), metadata.name.lower()) == (
            self.name,
            _normalize_identifier(table),
        ):
            return True
        if not self.exists(table):
            return False
        return not set(self.read(table).inputFiles()).isdisjoint(
            self.spark.table(source_table).inputFiles()
        )

    def link(self, table: str, path: str) -> str:
        """Register existing Parquet files as an external table and return its qualified name.

        This class never writes to those files.
        """
        location_sql = _to_sql_literal(Location.of(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} USING parquet LOCATION {location_sql}"
        )
        return self.qualified(table)

    def create(
        self,
        table: str,
        schema: StructType,
        exist_ok: bool = False,
        tag: str | None = None,
        bucketed: bool = False,
    ) -> None:
        """Create an empty table in which every column is nullable."""
        current = self._writable(table)
        if current.folder is not None:
            if exist_ok:
                return
            raise TableError(f"{self.qualified(table)} exists already")
        data_dir = self._home(table).fresh_child("data")
        data_dir.make_folder()
        version = _TableVersion(
            current.number + 1, data_dir.name, _to_nullable_ddl(schema), tag
        )
        self._adopt(table, data_dir, replace(version, buckets={} if bucketed else None))

    def create_like(self, table: str, source_table: str) -> None:
        """Create an empty table with the schema of the catalog table ``source_table``."""
        self.create(table, self.spark.table(source_table).schema)

    def insert(
        self, table: str, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Insert ``df`` by position, or into the given ``columns`` with all others set to null."""
        backing_table = self._files_of(table, self._plain(table).number)
        column_list = (
            "" if columns is None else f"({', '.join(f'`{name}`' for name in columns)})"
        )
        self.spark.sql(
            f"INSERT INTO {backing_table} {column_list} TABLE {{rows}}", rows=df
        )

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> bool:
        """Atomically append ``df``, matching columns by name.

        Passing a ``batch`` name makes the append idempotent: a retry returns False without
        evaluating ``df``.
        """
        current = self._plain(table)
        batch_dir = (
            self._home(table) / f"{current.folder}/batch-{batch or uuid.uuid4().hex}"
        )
        if batch_dir.exists():
            return False
        schema = self.spark.table(self.qualified(table)).schema
        staging_dir = self._home(table).fresh_child("pending")
        df.select(*schema.names).to(schema).write.parquet(staging_dir.uri)
        staging_dir.move_to(batch_dir)
        self.spark.catalog.refreshTable(self._files_of(table, current.number))
        return True

    def draft(
        self,
        table: str,
        df: DataFrame,
        stale_buckets: Sequence[int] | None = None,
        rebalance: bool = True,
    ) -> UncommittedWrite:
        """Stage the next version of ``table`` without making it visible to readers.

        If ``stale_buckets`` is given, ``df`` overwrites those buckets and is appended to the rest.
        If ``rebalance`` is False, there is no shuffle and each task writes a file per bucket it has.
        """
        current = self._writable(table)
        data_dir = self._home(table).fresh_child("data")
        if BUCKET_COLUMN not in df.columns:
            df.write.parquet(data_dir.uri)
            staged_df = self.spark.read.schema(df.schema).parquet(data_dir.uri)
            return UncommittedWrite(table, staged_df, data_dir, current.number)

        buckets_by_dir = (
            {} if stale_buckets is None else self._buckets_besides(table, stale_buckets)
        )
        if len(buckets_by_dir) >= _MOST_FOLDERS:
            for delta_dir in list(buckets_by_dir)[1:]:
                delta_df = self.spark.sql(
                    self._select(table, "*", delta_dir, buckets_by_dir.pop(delta_dir))
                )
                df = df.unionByName(delta_df)
        output_df = df.hint("rebalance", BUCKET_COLUMN) if rebalance else df
        with with_setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_BUCKETS
        ):
            output_df.write.partitionBy(BUCKET_COLUMN).parquet(data_dir.uri)
        name_parts = [name.partition("=") for name in data_dir.entry_names()]
        if written_buckets := sorted(
            int(value) for column, _, value in name_parts if column == BUCKET_COLUMN
        ):
            buckets_by_dir[data_dir.name] = written_buckets
        staged_df = self.spark.read.schema(df.schema).parquet(data_dir.uri)
        return UncommittedWrite(
            table, staged_df, data_dir, current.number, buckets_by_dir
        )

    def publish(self, staged: UncommittedWrite, tag: str | None = None) -> None:
        """Atomically commit ``staged``. A failure leaves either the old or the new version."""
        schema_ddl = _to_nullable_ddl(staged.rows.drop(BUCKET_COLUMN).schema)
        version = _TableVersion(
            staged.based_on + 1, staged.folder.name, schema_ddl, tag, staged.buckets
        )
        self._adopt(staged.table, staged.folder, version)

    def replace(self, table: str, df: DataFrame, tag: str | None = None) -> None:
        """Create or replace ``table`` with the contents of ``df``."""
        self.publish(self.draft(table, df), tag)

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite ``table`` with ``transform``, such as an update, delete or schema change."""
        self.replace(table, transform(self.read(table)))

    def add_columns(self, table: str, columns: StructType) -> None:
        """Append all-null columns to the schema without rewriting any data."""
        schema = self.read(table).schema
        names = [name.lower() for name in schema.names + columns.names]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise TableError(
                f"{self.qualified(table)} has a column {duplicates[0]!r} already"
            )
        current = self._plain(table)
        schema_ddl = _to_nullable_ddl(StructType(schema.fields + columns.fields))
        self._record(
            table,
            replace(current, number=current.number + 1, columns=schema_ddl, tag=None),
        )
        self._require(table)

    def drop(self, table: str) -> None:
        """Drop ``table`` but keep its files. Safe if it is missing or only partially written."""
        current = self._writable(table)
        if current.folder is not None:
            self._record(table, _TableVersion(current.number + 1))
        if object_type := self._catalog_kind(table):
            self.spark.sql(f"DROP {object_type} {self.qualified(table)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._files_of(table, current.number)}")

    def _home(self, table: str) -> Location:
        return self.location / _normalize_identifier(table)

    def _current(self, table: str) -> _TableVersion:
        version_number = (self._home(table) / "versions").entry_count()
        if version_number < 1:
            return _TableVersion()
        return _TableVersion(
            **json.loads(
                (self._home(table) / f"versions/{version_number}.json").read_text()
            )
        )

    def _require(self, table: str) -> _TableVersion:
        current = self._current(table)
        if current.folder is None:
            raise TableError(
                f"{self.qualified(table)} is not stored under {self.location.uri}"
            )
        self._register(table, current)
        return current

    def _writable(self, table: str) -> _TableVersion:
        current = self._current(table)
        if current.number == 0 and self.spark.catalog.tableExists(
            self.qualified(table)
        ):
            raise TableError(f"{self.qualified(table)} was made by someone else")
        return current

    def _plain(self, table: str) -> _TableVersion:
        current = self._require(table)
        if current.buckets is not None:
            raise TableError(
                f"{self.qualified(table)} is stored in buckets; change it by a draft"
            )
        return current

    def _buckets_besides(
        self, table: str, stale_buckets: Sequence[int]
    ) -> dict[str, list[int]]:
        buckets_by_dir = self._current(table).buckets
        if buckets_by_dir is None:
            raise TableError(f"{self.qualified(table)} is not stored in buckets")
        remaining = {
            dir_name: sorted(set(ids).difference(stale_buckets))
            for dir_name, ids in buckets_by_dir.items()
        }
        return {dir_name: ids for dir_name, ids in remaining.items() if ids}

    def _catalog_kind(self, table: str) -> str | None:
        name = self.qualified(table)
        if not self.spark.catalog.tableExists(name):
            return None
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise TableError(f"{name} was made by someone else")
        return "VIEW" if table_type == "VIEW" else "TABLE"

    def _files_of(self, table: str, version_number: int) -> str:
        """Return the name of the external table backing the view.

        User table names cannot start with an underscore, so the name cannot collide with one.
        """
        return f"`{self.name}`.`_{_normalize_identifier(table)}_v{version_number}`"

    def _select(
        self, table: str, columns: str, dir_name: str, buckets: Sequence[int]
    ) -> str:
        path = (self._home(table) / dir_name).uri.replace("`", "``")
        bucket_list = ", ".join(map(str, buckets))
        return f"SELECT {columns} FROM parquet.`{path}` WHERE {BUCKET_COLUMN} IN ({bucket_list})"

    def _adopt(
        self, table: str, data_dir: TempLocation, version: _TableVersion
    ) -> None:
        self._record(table, version)
        self._register(table, version)
        versions_since_use = self._written[_normalize_identifier(table)]
        versions_since_use[data_dir] = 0
        for tracked_dir in list(versions_since_use):
            is_referenced = tracked_dir == data_dir or tracked_dir.name in (
                version.buckets or ()
            )
            versions_since_use[tracked_dir] = (
                0 if is_referenced else versions_since_use[tracked_dir] + 1
            )
            if versions_since_use[tracked_dir] >= self._keep_versions:
                tracked_dir.remove()
                del versions_since_use[tracked_dir]

    def _record(self, table: str, version: _TableVersion) -> None:
        metadata_file = self._home(table).fresh_child("note")
        metadata_file.write_text(json.dumps(vars(version)))
        try:
            metadata_file.move_to(self._home(table) / f"versions/{version.number}.json")
        except FileExistsError:
            raise TableError(
                f"{self.qualified(table)} was changed by another writer"
            ) from None

    def _register(self, table: str, version: _TableVersion) -> None:
        """Create or update the catalog view of ``table`` so that it points to ``version``."""
        name = self.qualified(table)
        if self._registered.get(name) == version.number:
            return
        if version.buckets:
            columns = f"* EXCEPT ({BUCKET_COLUMN})"
            subqueries = [
                self._select(table, columns, *entry)
                for entry in version.buckets.items()
            ]
            query = " UNION ALL ".join(subqueries)
        else:
            backing_table = self._files_of(table, version.number)
            location_sql = _to_sql_literal(self._home(table) / version.folder)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {backing_table} ({version.columns}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {location_sql}"
            )
            query = f"SELECT * FROM {backing_table}"
        object_type = self._catalog_kind(table)
        if object_type == "TABLE":
            self.spark.sql(f"DROP TABLE {name}")
        # Avoid CREATE OR REPLACE, which drops the view before recreating it.
        self.spark.sql(
            f"{'ALTER' if object_type == 'VIEW' else 'CREATE'} VIEW {name} AS {query}"
        )
        if version.number > 1:
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._files_of(table, version.number - 1)}"
            )
        self._registered[name] = version.number


def scan_table(
    spark: SparkSession, table: str, database: str | None = None
) -> DataFrame:
    """Read a catalog table from ``database``, defaulting to the session's current database."""
    return spark.table(table if database is None else f"`{database}`.`{table}`")


def _get_warehouse_dir(spark: SparkSession) -> str:
    """Return the Spark warehouse directory, rejecting the local default on a cluster."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_default = warehouse_dir.startswith("file:") and warehouse_dir.endswith(
        "/spark-warehouse"
    )
    if is_default and not is_local(spark.sparkContext.master):
        raise TableError(
            "give a location or set spark.sql.warehouse.dir to a shared folder"
        )
    return warehouse_dir


def _drop_temp_database(spark: SparkSession, name: str) -> None:
    if SparkSession.getActiveSession() is spark:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise TableError(
            f"names start with a letter and hold letters, digits and _: {name!r}"
        )
    return name.lower()


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _to_sql_literal(location: Location) -> str:
    """Return the location's URI as an escaped SQL string literal."""
    return "'" + location.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
