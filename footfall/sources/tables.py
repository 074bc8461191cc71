"""Catalog table operations: creation, schema evolution, appends and overwrites."""

import dataclasses
import json
import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.sources.commits import STAGING_MARKER, VISIBLE_FILES_GLOB, append_files
from footfall.sources.paths import SharedPath
from footfall.sources.scratch import materialized

FILE_FORMATS = ("parquet", "orc")

# Name of the marker file, or table property, that identifies the streaming job writing to a table.
WRITER_MARKER = "_writer"

# Marks a table version directory as fully written. New versions are ignored until this file exists.
_COMPLETE_MARKER = "_complete"

# Table directories created by this process. Version cleanup only deletes files from these.
_own_folders: set[SharedPath] = set()


class ColumnTypeChanged(ValueError):
    """Raised when a job's column type differs from the type in the target table."""


@dataclass(frozen=True)
class Table:
    """A table identified by its catalog name. Without ``location``, the catalog determines the storage path.

    A file-based table can be partitioned by one column, which Spark discovers from the directory
    names. Replacing its data writes a new version directory and atomically updates the catalog
    location. Any other ``provider``, such as Iceberg, relies on its own transactions.
    """

    spark: SparkSession = field(repr=False, compare=False)
    name: str
    location: str | None = None
    provider: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def plain_files(self) -> bool:
        return self.provider in FILE_FORMATS

    def companion(self, suffix: str) -> "Table":
        """Return a companion table with ``suffix`` appended to this table's name and location."""
        location = self.location and f"{self.location.rstrip('/')}_{suffix}"
        return dataclasses.replace(
            self, name=f"{self.name}_{suffix}", location=location
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh the table and return its committed rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def folder(self) -> SharedPath:
        """Return the table's storage location from the catalog."""
        details = self._details()
        if details.get("partition_columns"):
            raise ValueError(
                f"{self.name} lists its partitions in the catalog, which would not follow its files"
            )
        return SharedPath(self.spark, details["location"])

    def partition_column(self) -> str | None:
        return _infer_partition_column(self.folder()) if self.plain_files else None

    def has_data(self) -> bool:
        return (
            bool(self.folder().first(VISIBLE_FILES_GLOB))
            if self.plain_files
            else not self.read().isEmpty()
        )

    def writer_mark(self) -> str | None:
        """Return the marker of the streaming job that writes to the table. It survives rewrites but not a drop."""
        if self.plain_files:
            return (self.folder() / WRITER_MARKER).read_text()
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            WRITER_MARKER
        )

    def mark_writer(self, marker: str) -> None:
        if self.plain_files:
            (self.folder() / WRITER_MARKER).write_text(marker)
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{WRITER_MARKER}' = {to_sql_literal(marker)})"
            )

    def superseded_folders(self) -> list[str]:
        """List superseded version directories and orphaned staging directories for their owner to clean up."""
        if not self.plain_files:
            return []
        current = self.folder()
        paths = _list_complete_versions(current) + _first_version_path(current).glob(
            f"{{,.version-*}}{STAGING_MARKER}*"
        )
        return [
            str(path)
            for path in paths
            if path.name != current.name and path.first("/{[!_.]*,_temporary}")
        ]

    def retire_own_versions(self) -> None:
        """Delete superseded versions created by this process. Queries still reading them will fail."""
        for folder in _own_folders & {
            SharedPath(self.spark, uri) for uri in self.superseded_folders()
        }:
            # The first version's directory is the caller-supplied location, so delete only its contents.
            for path in (
                folder.glob("/*") if folder == _first_version_path(folder) else [folder]
            ):
                path.discard()
            _own_folders.remove(folder)

    def declare(self, schema: StructType | str) -> "Table":
        """Create the database and table, or add missing columns. Existing data at the location is preserved."""
        if self.exists():
            self.add_missing_columns(schema)
        else:
            self._create(schema, self._newest_version())
        return self

    def declare_view(self, query: str, **companions: str) -> list["Table"]:
        """Declare companion tables, given as ``suffix=schema``, create a view over them and return the tables.

        The query references each companion as ``{suffix}``. The view definition is also saved at the location
        so ``attach`` can restore it.
        """
        tables = {
            suffix: self.companion(suffix).declare(schema)
            for suffix, schema in companions.items()
        }
        names = {suffix: table.name for suffix, table in tables.items()}
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query.format(**names)}")
        definition = {"query": query, **companions}
        if self.location and definition != self._noted_view():
            (
                SharedPath(self.spark, self.location) / f"_view-{time.time_ns()}"
            ).write_text(json.dumps(definition))
        return list(tables.values())

    def attach(self) -> "Table":
        """Register any table or view stored at the location, for catalogs that do not persist across sessions."""
        if not self.location or not self.plain_files or self.exists():
            return self
        folder = self._newest_version()
        if definition := self._noted_view():
            self.declare_view(**definition)
        elif folder.is_file() or folder.first(VISIBLE_FILES_GLOB):
            self._create(
                self.spark.read.load(
                    str(folder), self.provider, mergeSchema=True
                ).schema,
                folder,
            )
        return self

    def create_from(self, rows: DataFrame, partition_by: str | None = None) -> "Table":
        """Create the table from ``rows``, replacing any existing data."""
        self.declare(rows.schema).replace(rows, partition_by)
        return self

    def recreate(self, schema: StructType | str) -> None:
        """Drop the table and recreate it empty. An external table gets a new version directory."""
        details = (
            self._details()
            if self.plain_files and not self.location and self.exists()
            else {}
        )
        location = (
            details["location"] if details.get("type") == "EXTERNAL" else self.location
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        folder = (
            _next_version_path(SharedPath(self.spark, location)) if location else None
        )
        if folder:
            (folder / _COMPLETE_MARKER).write_text("")
            _own_folders.add(folder)
        self._create(schema, folder)

    def add_missing_columns(self, schema: StructType | str) -> list[str]:
        """Add missing columns and return their names. No files are rewritten; existing rows read them as null.

        Column type changes are rejected, since the table could not read files written with the new type.
        """
        schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        table_types = {
            col.name.lower(): col.dataType for col in self.read().schema.toNullable()
        }
        if changed := [
            col.name
            for col in schema
            if table_types.get(col.name.lower(), col.dataType) != col.dataType
        ]:
            raise ColumnTypeChanged(
                f"{self.name} has other types for the columns {changed}; declare it anew"
            )
        missing = StructType(
            [col for col in schema if col.name.lower() not in table_types]
        )
        if missing:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({missing.toDDL()})")
        return missing.names

    def append(
        self,
        rows: DataFrame,
        commit_marker: SharedPath | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append rows. Calls with the same ``commit_marker`` are idempotent."""
        if self.plain_files:
            folder = self.folder()
            append_files(
                self._writer(rows, folder, partition_by), folder, commit_marker
            )
            self.spark.catalog.refreshTable(self.name)
        elif commit_marker:
            raise ValueError(
                f"{self.name}: this job needs a table in one of the formats {FILE_FORMATS}"
            )
        else:
            rows.writeTo(self.name).append()

    def replace(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> SharedPath | None:
        """Atomically replace the table's data with ``rows``, which may be derived from the table itself.

        Returns the new version directory, or None if the provider manages its own versions.
        """
        if not self.plain_files:
            rows.writeTo(self.name).overwrite(F.lit(True))
            return None
        old_dir = self.folder()
        new_dir = _next_version_path(old_dir)
        old_size = old_dir.size()
        marker = (old_dir / WRITER_MARKER).read_text()
        self._writer(rows, old_dir, partition_by).save(str(new_dir))
        if old_dir.size() != old_size:
            new_dir.discard()
            raise RuntimeError(
                f"{self.name} changed while it was being rewritten; stop its writer first"
            )
        if marker:
            (new_dir / WRITER_MARKER).write_text(marker)
        (new_dir / _COMPLETE_MARKER).write_text("")
        _own_folders.add(new_dir)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(new_dir)}"
        )
        return new_dir

    def overwrite(self, rows: DataFrame, partitions: Collection | None = None) -> None:
        """Run INSERT OVERWRITE on the given partitions, or the whole table, deleting the old files.

        ``rows`` must belong to those partitions and may be derived from them.
        """
        column = self.partition_column()
        marker = self.writer_mark()
        if partitions is not None and column is None:
            raise ValueError(f"{self.name} has no partitions")
        with materialized(rows.to(self.read().schema)) as staged_df:
            if partitions is None:
                self._insert_overwrite(
                    staged_df, "WITH (partitionOverwriteMode = 'static')"
                )
            else:
                self._insert_overwrite(
                    staged_df, "WITH (partitionOverwriteMode = 'dynamic')"
                )
                # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
                for value in set(partitions) - {
                    written
                    for (written,) in staged_df.select(column).distinct().collect()
                }:
                    partition_spec = f"`{column}` = {'NULL' if value is None else to_sql_literal(value)}"
                    self._insert_overwrite(
                        staged_df.drop(column).limit(0), f"PARTITION ({partition_spec})"
                    )
        if marker and not self.writer_mark():
            self.mark_writer(marker)

    def _insert_overwrite(self, rows: DataFrame, clause: str) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {clause} TABLE {{rows}}", rows=rows
        )

    def _details(self) -> dict:
        [(details,)] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).collect()
        return json.loads(details)

    def _noted_view(self) -> dict | None:
        definition_files = SharedPath(self.spark, self.location).glob("/_view-*")
        return (
            json.loads(definition_files[-1].read_text()) if definition_files else None
        )

    def _newest_version(self) -> SharedPath | None:
        if not self.location:
            return None
        first_version = SharedPath(self.spark, self.location).absolute
        return [first_version, *_list_complete_versions(first_version)][-1]

    def _writer(
        self, rows: DataFrame, folder: SharedPath, partition_by: str | None = None
    ) -> DataFrameWriter:
        column = partition_by or _infer_partition_column(folder)
        writer = rows.write.format(self.provider)
        return writer.partitionBy(column) if column else writer

    def _create(self, schema: StructType | str, folder: SharedPath | None) -> None:
        if database := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        if folder and not folder.exists():
            folder.make_folder()
            _own_folders.add(folder)
        columns = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING {self.provider}"
        )
        if folder:
            statement += f" LOCATION {to_sql_literal(folder)}"
        if self.properties:
            pairs = ", ".join(
                f"{to_sql_literal(key)} = {to_sql_literal(value)}"
                for key, value in self.properties.items()
            )
            statement += f" TBLPROPERTIES ({pairs})"
        self.spark.sql(statement)


def to_sql_literal(value: object) -> str:
    """Quote a value as a SQL string literal, for DDL clauses that do not support parameter binding."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _infer_partition_column(folder: SharedPath) -> str | None:
    partition_dir = folder.first(f"{VISIBLE_FILES_GLOB}=*")
    return partition_dir and partition_dir.name.partition("=")[0]


def _first_version_path(folder: SharedPath) -> SharedPath:
    return folder.parent / folder.name.partition(".version-")[0]


def _next_version_path(folder: SharedPath) -> SharedPath:
    return SharedPath(
        folder.spark, f"{_first_version_path(folder)}.version-{time.time_ns()}"
    )


def _list_complete_versions(folder: SharedPath) -> list[SharedPath]:
    """List a table's complete version directories, oldest first."""
    first_version = _first_version_path(folder)
    later_versions = [
        marker.parent for marker in first_version.glob(f".version-*/{_COMPLETE_MARKER}")
    ]
    return (
        [first_version, *later_versions] if first_version.exists() else later_versions
    )
