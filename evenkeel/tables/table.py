"""A versioned table built from ordinary Spark writes, whose files are never modified or deleted::

    <path>/data/<write>/part-*.parquet     data files
    <path>/bounds/<write>/part-*.parquet   size and key bounds of each data file, if the table has a layout
    <path>/versions/<number>.json          version record listing the files in that version

A version is committed by renaming its record into place. A job that fails before then leaves only orphan files that
readers ignore, so it is safe to rerun. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from evenkeel.operators.layout import FilePlan, Layout, apply_layout, key_bounds
from evenkeel.plans.sizes import Size, measure_size
from evenkeel.plans.tuning import Settings, read_with
from evenkeel.sources.storage import Storage, join_path, unique_name
from evenkeel.tables.file_sets import FileSet
from evenkeel.tables.sizing import plan_files
from evenkeel.tables.versions import Change, BatchId, Folder, Version

log = logging.getLogger(__name__)

# SQL expression that derives a file's ``FileSet`` identifier from ``_path``.
FILE_ID = "substring_index(_path, '/', -2)"

# Files are read by explicit path unless they exceed both this count and this fraction of their folder, in which case
# listing the folder is cheaper.
_FEW_FILES = 32
_SMALL_FILE_RATIO = 0.1

_EMPTY_VERSION = Version(-1, StructType(), Layout(), Change("NONE"))

_HISTORY_SCHEMA = """
    number int, published_at timestamp, total_rows bigint,
    change struct<operation: string, batch_no: int, source_rows: bigint, updated_rows: bigint, inserted_rows: bigint,
                  files_replaced: bigint, files_written: bigint, rows_written: bigint, bytes_written: bigint>
"""


class UnknownVersionError(LookupError):
    """Raised when the table or the requested version does not exist."""


class VersionConflictError(RuntimeError):
    """Raised when a version already exists, because the table was already created or another writer committed first."""


class Table:
    """Reads and writes the table at ``path``. Methods take a version number or ``Version``, by default the latest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._storage = Storage(spark, self.path)

    def exists(self) -> bool:
        return self._storage.exists(_version_record_path(0))

    def version(self, version: Version | int | None = None) -> Version:
        """Return a version's metadata. Raises ``UnknownVersionError`` if the version does not exist."""
        if isinstance(version, Version):
            return version
        number = (
            max(0, self._storage.count_files("versions", "*.json") - 1)
            if version is None
            else version
        )
        if not self._storage.exists(_version_record_path(number)):
            raise UnknownVersionError(f"{self.path} has no version {number}")
        return Version.from_json(self._storage.read_text(_version_record_path(number)))

    def read(
        self,
        version: Version | int | None = None,
        files: FileSet | None = None,
        scan_settings: Settings | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, optionally restricted to ``files``. Later writes do not affect the result.

        ``scan_settings`` control input partitioning for this scan only.
        """
        version = self.version(version)
        paths, options = self._locate(
            version, version.files if files is None else files
        )
        return read_with(
            self.spark,
            scan_settings,
            lambda reader: reader.schema(version.schema).parquet(*paths, **options),
        )

    def read_written(self, version: Version | int | None = None) -> DataFrame:
        """Read the rows written by a version's operation. For an append or insert-only merge, only the new rows."""
        version = self.version(version)
        return self.read(
            version,
            version.folders[-1].files if version.change.rows_written else FileSet(),
        )

    def scan(
        self, version: Version | int | None = None, files: FileSet | None = None
    ) -> DataFrame:
        """Like ``read``, but add the ``_path`` column that ``FILE_ID`` uses to identify each row's source file."""
        return self.read(version, files).selectExpr("*", "_metadata.file_path AS _path")

    def files(
        self, version: Version | int | None = None, key: str | None = None
    ) -> DataFrame:
        """Return ``file``, ``row_count``, ``file_bytes`` and the layout columns' bounds for each non-empty file.

        Uses stored statistics where possible. Scans the data if there is no layout or ``key`` is not a layout column.
        """
        version = self.version(version)
        if not version.layout.columns or key not in (None, *version.layout.columns):
            return _compute_file_stats(self.scan(version), [key] if key else [])
        stats_paths = (
            join_path(self.path, "bounds", folder.name) for folder in version.folders
        )
        stats_df = self.spark.read.schema(_bounds_schema(version)).parquet(*stats_paths)
        all_files_active = version.file_count == sum(
            folder.written for folder in version.folders
        )
        return stats_df if all_files_active else version.files.keep(stats_df)

    def file_sizes(self, version: Version | int | None = None) -> DataFrame:
        """Return ``file`` and ``file_bytes`` for each file from a file listing, without opening any of them."""
        version = self.version(version)
        paths, options = self._locate(version, version.files)
        listing_df = (
            self.spark.read.format("binaryFile")
            .load(paths, **options)
            .withColumnRenamed("path", "_path")
        )
        sizes_df = listing_df.selectExpr(f"{FILE_ID} AS file", "length AS file_bytes")
        return sizes_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def history(self) -> DataFrame:
        """Return one row per version with its timestamp, operation, and row and file metrics."""
        if not self.exists():
            raise UnknownVersionError(f"{self.path} holds no table")
        versions_df = self.spark.read.schema(_HISTORY_SCHEMA).json(
            join_path(self.path, "versions")
        )
        return versions_df.selectExpr(
            "number AS version", "published_at", "change.*", "total_rows"
        )

    def declare(self, schema: StructType, layout: Layout | None = None) -> Version:
        """Create the table with an empty version 0 if it does not exist, and return the latest version."""
        if self.exists():
            return self.version()
        return self.publish(
            Version(0, schema.toNullable(), layout or Layout(), Change("CREATE"))
        )

    def create(self, df: DataFrame, layout: Layout | None = None) -> Version:
        """Write ``df`` as version 0. Raises ``VersionConflictError`` if the table already exists."""
        if self.exists():
            raise VersionConflictError(f"{self.path} already holds a table")
        return self.overwrite(df, layout)

    def overwrite(
        self, df: DataFrame, layout: Layout | None = None, size: Size | None = None
    ) -> Version:
        """Replace the table's contents with ``df``, which may read from this table because old files are retained.

        Applying a layout requires the ``size`` of ``df``, which is measured if not provided.
        """
        base = self.version() if self.exists() else _EMPTY_VERSION
        base = replace(
            base,
            schema=df.schema.toNullable(),
            layout=layout or base.layout,
            total_rows=0,
        )
        written = self.write_arranged(
            df, base.emptied(), size and plan_files(df, base.emptied(), size)
        )
        change = Change("WRITE", source_rows=written.rows, inserted_rows=written.rows)
        return self.publish(base.successor(change, written, base.files))

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> Version:
        """Append ``df`` to the table. This is a no-op if ``batch_id`` has already been applied."""
        base = self.version()
        if base.has_applied(batch_id):
            return base
        written = self.write_arranged(conform_to_schema(df, base.schema), base)
        change = Change("APPEND", source_rows=written.rows, inserted_rows=written.rows)
        return self.publish(base.successor(change, written, delivery=batch_id))

    def set_target_file_size(self, target_file_size: int) -> Version:
        """Set the target file size for future writes without rewriting existing data."""
        base = self.version()
        updated_base = replace(
            base, layout=replace(base.layout, target_file_size=target_file_size)
        )
        return self.publish(updated_base.successor(Change("SET PROPERTIES")))

    def restore(self, version: int) -> Version:
        """Republish an earlier version without copying data. Batches that are rolled back can be applied again."""
        return self.publish(
            replace(
                self.version(version),
                number=self.version().number + 1,
                change=Change("RESTORE"),
            )
        )

    def copy_to(self, path: str, version: int | None = None) -> Table:
        """Deep copy a version into a new table that shares no files with this one."""
        source = self.version(version)
        target = Table(self.spark, path)
        target.create(self.read(source), source.layout)
        return target

    def write_arranged(
        self, df: DataFrame, base: Version, plan: FilePlan | None = None
    ) -> Folder:
        """Apply the layout of ``base`` and ``write`` the result. Without a layout, ``df`` is written as is."""
        if not base.layout.columns:
            return self.write(df, base)
        plan = plan or plan_files(df, base, measure_size(df))
        return self.write(apply_layout(df, base.layout, plan), base, plan.row_limit)

    def write(self, df: DataFrame, base: Version, row_limit: int = 0) -> Folder:
        """Write ``df`` to a new folder, which is invisible to readers until a version referencing it is published."""
        name = unique_name()
        metrics = Observation()
        options = {"maxRecordsPerFile": row_limit} if row_limit else {}
        writer = df.observe(metrics, F.expr("count(*) AS rows")).write.options(
            **options
        )
        writer.parquet(join_path(self.path, "data", name))
        files = FileSet.named(
            join_path(name, part)
            for part in self._storage.part_names(join_path("data", name))
        )
        folder = Folder(
            name,
            files,
            len(files),
            metrics.get["rows"],
            self._storage.total_bytes(join_path("data", name)),
        )
        if folder.rows and base.layout.columns:
            written_df = self.scan(replace(base, folders=(folder,)))
            _compute_file_stats(written_df, base.layout.columns).write.parquet(
                join_path(self.path, "bounds", name)
            )
        return folder

    def publish(self, version: Version) -> Version:
        """Atomically commit a version, making it visible to readers."""
        published = replace(version, published_at=datetime.now(UTC).isoformat())
        try:
            self._storage.create_text(
                _version_record_path(version.number), published.to_json()
            )
        except FileExistsError as exc:
            raise VersionConflictError(
                f"{self.path} already has a version {version.number}"
            ) from exc
        log.info(
            "%s version %d: %s, %d rows",
            self.path,
            version.number,
            version.change.operation,
            version.total_rows,
        )
        return published

    def _locate(
        self, version: Version, files: FileSet
    ) -> tuple[list[str], dict[str, str]]:
        """Return the paths and reader options that select exactly these files."""
        names, use_glob = [], False
        for folder in version.folders:
            selected = folder.files & files
            if len(selected) < folder.written and len(selected) <= max(
                _FEW_FILES, _SMALL_FILE_RATIO * folder.written
            ):
                names += selected
            else:
                names.append(folder.name)
                use_glob |= len(selected) < folder.written
        return [join_path(self.path, "data", name) for name in names], (
            {"pathGlobFilter": files.glob()} if use_glob else {}
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``df`` by name and cast them to the schema's types."""
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"the rows lack the columns {', '.join(missing)}")
    return df.to(schema)


def _compute_file_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg_exprs = [
        F.expr(expr)
        for expr in (
            "count(*) AS row_count",
            "max(_bytes) AS file_bytes",
            *key_bounds(columns),
        )
    ]
    # Spark hashes a long string twice as fast inside a struct.
    with_metadata_df = df.selectExpr(
        "*", "struct(_path) AS _file", "_metadata.file_size AS _bytes"
    )
    stats_df = with_metadata_df.groupBy("_file").agg(*agg_exprs)
    return stats_df.select("*", "_file._path").selectExpr(
        f"{FILE_ID} AS file", "* EXCEPT (_file, _path)"
    )


def _bounds_schema(version: Version) -> StructType:
    schema = (
        StructType()
        .add("file", StringType())
        .add("row_count", LongType())
        .add("file_bytes", LongType())
    )
    for column in version.layout.columns:
        data_type = version.schema[column].dataType
        schema.add(f"min_{column}", data_type).add(f"max_{column}", data_type).add(
            f"null_{column}", LongType()
        )
    return schema


def _version_record_path(number: int) -> str:
    return f"versions/{number:010d}.json"
