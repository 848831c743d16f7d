"""A database of managed Parquet tables, with operations to read and write them.

Every write is one Spark job with its own commit. Concurrent writes to a table are not supported.
"""

import json
import logging
import math
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from spinmart import filesystem, scratch
from spinmart.errors import UnmanagedTableError, UntrackedTableError
from spinmart.frames import is_broadcastable
from spinmart.functions.text import sql_literal
from spinmart.functions.timestamps import to_timestamp_ntz_literal
from spinmart.operators.codes import NO_CODES, TextCodes
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.ranking import top_per_group
from spinmart.schemas import Columns, to_ddl
from spinmart.warehouse import folders
from spinmart.warehouse.folders import REPLACEMENT_SUFFIX
from spinmart.warehouse.table import LOAD_ID, PERIOD, Table, period

_log = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.spinmart.buckets"
DEFAULT_BUCKETS = 8
COMPACTED_FILE_BYTES = 256 << 20
# A file of that size can hold far more rows than one task can sort without spilling.
SORTED_ROWS_PER_TASK = 2_000_000

_ID_FLOOR = "identity_floor"
_LAST_LOAD = "identity_last_load"
_MERGED_LOADS = "compacted"
_UNNAMED_LOAD = "unnamed-"
_TASK_IN_FILE_NAME = re.compile(r"/part-[^/_]*(_\d+)?[^/]*\Z")
_TEMPORARY_PREFIX = f"spinmart_{uuid.uuid4().hex}_"


class Warehouse:
    """A database in the Spark session's catalog.

    Args:
        spark: The Spark session.
        database: The database name. The database is created if it does not exist.
        location: The root folder, used only when creating the database. Defaults to a folder under
            Spark's warehouse directory. Tables left there by earlier processes are re-registered.
        buckets: The bucket count for new bucketed tables, fixed at table creation. Defaults to
            the ``spark.spinmart.buckets`` setting, or 8.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        buckets: int | None = None,
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a plain database name")
        if location and filesystem.escape_glob(location) != location:
            raise ValueError(
                f"the catalog would read the folder {location!r} as a pattern"
            )
        self.spark = spark
        self.database = database
        self.buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        if not spark.catalog.databaseExists(database):
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
            self._open(
                filesystem.resolve_path(
                    spark, warehouse_dir, location or f"{database.lower()}.db"
                )
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database in scratch space that lasts until the application exits."""
        return next(cls.temporary_openings(spark))

    @classmethod
    def temporary_openings(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield warehouses that reopen one temporary folder, each under a new database name."""
        folder = scratch.create_folder(spark, "warehouse")
        while True:
            yield cls(spark, _TEMPORARY_PREFIX + uuid.uuid4().hex, folder)

    @staticmethod
    def drop_temporary(spark: SparkSession) -> None:
        """Drop this process's temporary databases so that they do not persist in a metastore."""
        for (database,) in spark.sql(
            f"SHOW DATABASES LIKE '{_TEMPORARY_PREFIX}*'"
        ).collect():
            spark.sql(f"DROP DATABASE `{database}` CASCADE")

    def name_of(self, table: Table) -> str:
        """Return the qualified table name for use in SQL."""
        return self._qualified(table.name)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._has(table.name)

    def create(self, table: Table) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        if self.exists(table):
            return False
        self._create_as(
            table.name, replace(table, buckets=table.buckets or self.buckets)
        )
        return True

    def drop(self, table: Table) -> None:
        """Drop the table and its data, if it exists.

        An external table's files are retired, not deleted; see :meth:`retired_folders`.
        """
        self.require_own(table)
        for name in (table.name + REPLACEMENT_SUFFIX, table.name):
            self._drop(name)

    def require_own(self, table: Table) -> None:
        """Raise ``UnmanagedTableError`` if the table's folder was not created by a warehouse."""
        if self.exists(table) and (folder := self._attached_folder(table.name)):
            if folders.read_definition(self.spark, folder) is None:
                raise UnmanagedTableError(
                    f"{folder} is not the warehouse's, so it stays as it is"
                )

    def retired_folders(self) -> list[str]:
        """List the folders of earlier processes' tables that have since been dropped or rewritten.

        Their data, including deleted rows, stays on disk until they are removed manually.
        """
        return sorted(
            folders.retired_folders(
                self.spark, folders.get_warehouse_root(self._folder())
            )
        )

    def as_stored(self, table: Table) -> Table:
        """Return the table definition with the layout and any extra columns from the catalog."""
        catalog_table = Table.from_catalog(self._describe(table.name))
        extra_columns = {
            name: dtype
            for name, dtype in catalog_table.columns.items()
            if name not in table.columns
        }
        return replace(
            table.extended(**extra_columns),
            bucket_by=catalog_table.bucket_by,
            buckets=catalog_table.buckets,
            period_of=catalog_table.period_of,
            track_loads=catalog_table.track_loads,
        )

    def add_columns(self, table: Table, columns: Columns) -> Table:
        """Append columns to the schema without rewriting data, and return the updated table.

        New columns are null in existing rows. A column that already exists must have the same type.
        """
        self.create(table)
        self.require_own(table)
        table = self.as_stored(table)
        new_columns = {
            name: dtype
            for name, dtype in columns.items()
            if table.columns.get(name) != dtype
        }
        if conflicts := new_columns.keys() & table.stored_columns.keys():
            raise ValueError(
                f"{table.name} has {', '.join(sorted(conflicts))} with another type"
            )
        if new_columns:
            table = table.extended(**new_columns)
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD COLUMNS ({to_ddl(new_columns)})"
            )
            folder = self._describe(table.name)["location"]
            folders.write_definition(self.spark, folder, table.definition())
        return table

    def tables(self) -> list[Table]:
        """List the tables in the database that were created through this class."""
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        names = {
            row.tableName.removesuffix(REPLACEMENT_SUFFIX)
            for row in table_rows
            if not row.isTemporary
        }
        catalog_entries = map(self._describe, filter(self._has, sorted(names)))
        return [
            Table.from_catalog(entry)
            for entry in catalog_entries
            if Table.is_defined_in(entry)
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns in schema order."""
        return self._current(table).select(*table.columns)

    def read_between(
        self, table: Table, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read the rows in ``[start, end)``, pruning monthly partitions outside that range.

        The table must have a ``period_of``. Naive datetimes are UTC; None means unbounded.
        """
        df = self._current(table)
        timestamp = col(table.period_of)
        period_col = col(PERIOD) if PERIOD in df.columns else period(timestamp)
        if start is not None:
            df = df.filter(
                (timestamp >= to_timestamp_ntz_literal(start))
                & (period_col >= period(to_timestamp_ntz_literal(start)))
            )
        if end is not None:
            inclusive_end = to_timestamp_ntz_literal(end) - expr(
                "INTERVAL 1 MICROSECOND"
            )
            df = df.filter(
                (timestamp <= inclusive_end) & (period_col <= period(inclusive_end))
            )
        return df.select(*table.columns)

    def load_ids(self, table: Table) -> set[str]:
        """Return the distinct load IDs in the table, or an empty set if it does not track loads."""
        df = self._scan(table)
        load_id_rows = (
            df.select(LOAD_ID).distinct().collect() if LOAD_ID in df.columns else ()
        )
        return {load_id for (load_id,) in load_id_rows}

    def read_loads(self, table: Table) -> DataFrame:
        """Read a table that tracks loads, including its ``load_id`` column."""
        return self._scan(table).select(*table.columns, LOAD_ID)

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows written by the given load."""
        return self.read_loads(table).filter(col(LOAD_ID) == load_id).drop(LOAD_ID)

    def read_other_loads(self, table: Table, load_id: str) -> DataFrame:
        """Read the table, excluding rows written by any earlier attempt of the given load."""
        return self.read_loads(table).filter(col(LOAD_ID) != load_id).drop(LOAD_ID)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str | None = None,
        tasks: int | None = None,
        codes: TextCodes = NO_CODES,
    ) -> None:
        """Append rows by column name, creating the table if needed and generating identity values.

        With a ``load_id`` the call is safe to retry: it overwrites the rows previously written
        under that ID. This requires a table that tracks loads. ``tasks`` sets the number of write
        tasks. Rows that are dictionary-encoded with ``codes`` are decoded before being written.
        """
        if table.identity in rows.columns:
            raise ValueError(
                f"{table.name}.{table.identity} is filled by the warehouse"
            )
        is_new = self.create(table.tracked() if load_id else table)
        table = self.as_stored(table)
        if table.track_loads:
            load_id = load_id or _UNNAMED_LOAD + uuid.uuid4().hex
            rows = rows.withColumn(LOAD_ID, lit(load_id))
        elif load_id:
            raise UntrackedTableError(
                f"table {table.name} was created without load tracking"
            )
        rows = table.arrange(table.conform(rows), tasks, codes)
        if table.identity:
            max_id = 0 if is_new else self._greatest_id(table)
            self._note_ids(table.name, max_id, load_id)
            # Generate IDs in the write task, since only one attempt of it is ever committed.
            rows = rows.withColumn(
                table.identity, monotonically_increasing_id() + (max_id + 1)
            )
        self._insert(table.name, rows, overwrite_partitions=table.track_loads)

    def append_by_position(
        self, table: Table, rows: DataFrame, load_id: str | None = None
    ) -> None:
        """Like :meth:`append`, but match columns by position instead of by name."""
        names = [name for name in table.columns if name != table.identity]
        self.append(table, rows.toDF(*names), load_id)

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not table.partition_by:
            raise ValueError(f"table {table.name} is not partitioned")
        self.create(table)
        table = self.as_stored(table)
        self._insert(
            table.name, table.arrange(table.conform(rows)), overwrite_partitions=True
        )

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        shuffle: bool = True,
        tasks: int | None = None,
    ) -> None:
        """Overwrite the table, keeping its layout. ``rows`` may be derived from the table itself.

        Writes a replacement table and swaps it in by renaming, so the old data is kept until the
        write completes. Rows read directly from the table's own files need no ``shuffle``.
        ``tasks`` sets the number of write tasks.
        """
        self.create(table)
        self.require_own(table)
        table = self.as_stored(table)
        replacement = table.name + REPLACEMENT_SUFFIX
        self._drop(replacement)
        self._create_as(replacement, table)
        if table.identity:
            self._note_ids(replacement, self._greatest_id(table))
        rows = table.conform(rows)
        rows = table.arrange(rows, tasks) if shuffle else table.in_file_order(rows)
        self._insert(replacement, rows)
        self._drop(table.name)
        self._rename(replacement, table.name)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or replace rows by primary key. ``rows`` must have one row per key."""
        self.create(table)
        row_struct = struct(*table.columns)
        target_df = self.read(table).select(*table.key, row_struct.alias("stored"))
        source_df = table.conform(rows).select(*table.key, row_struct.alias("offered"))
        merged_df = target_df.join(source_df, list(table.key), "full")
        self.rewrite(
            table,
            merged_df.selectExpr("coalesce(offered, stored) AS row").select("row.*"),
        )

    def delete_matching(
        self, table: Table, keys_df: DataFrame, on: Sequence[str]
    ) -> None:
        """Rewrite the table without the rows that match ``keys_df`` on the given join keys."""
        remaining_df = skew_aware_join(self._scan(table), keys_df, on, "left_anti")
        self.rewrite(table, remaining_df, shuffle=not is_broadcastable(keys_df))

    def remove_load(self, table: Table, load_id: str) -> None:
        """Delete the rows written by the given load. Their identity values are not reused."""
        df = self._scan(table)
        if LOAD_ID not in df.columns or df.filter(col(LOAD_ID) == load_id).isEmpty():
            return
        if self._attached_folder(table.name):
            self.rewrite(table, df.filter(col(LOAD_ID) != load_id), shuffle=False)
            return
        if table.identity:
            self._note_ids(table.name, self._greatest_id(table))
        name = self.name_of(table)
        partition_clause = f"PARTITION ({LOAD_ID} = {sql_literal(load_id)})"
        for (path,) in self.spark.sql(
            f"SHOW PARTITIONS {name} {partition_clause}"
        ).collect():
            pairs = (segment.split("=") for segment in path.split("/"))
            partition_spec = ", ".join(
                f"{column} = {sql_literal(unquote(value))}" for column, value in pairs
            )
            self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({partition_spec})")

    def compact(self, table: Table, finished_loads: Collection[str] = ()) -> None:
        """Compact the small files left by appends, keeping the table's layout.

        Preserves rows and IDs, and does nothing if the file count would not drop. Unnamed loads and
        ``finished_loads`` are merged into one; other loads stay separate so they can be retried.
        """
        files = self._scan(table).inputFiles()
        size_bytes = filesystem.get_directory_size(
            self.spark, self._describe(table.name)["location"]
        )
        tasks = math.ceil(size_bytes / COMPACTED_FILE_BYTES)
        if table.bucket_by or table.sort_by or table.cluster_by:
            sort_tasks = math.ceil(self._scan(table).count() / SORTED_ROWS_PER_TASK)
            tasks = max(tasks, min(sort_tasks, len(files)))
        unnamed_loads = (
            load_id
            for load_id in self.load_ids(table)
            if load_id.startswith(_UNNAMED_LOAD)
        )
        loads_to_merge = [*unnamed_loads, *finished_loads]
        partition_buckets = {_TASK_IN_FILE_NAME.sub(r"\1", path) for path in files}
        if not loads_to_merge and len(files) < len(partition_buckets) + tasks:
            return
        df = self._current(table)
        if loads_to_merge:
            load_id = when(col(LOAD_ID).isin(loads_to_merge), _MERGED_LOADS).otherwise(
                col(LOAD_ID)
            )
            df = df.withColumn(LOAD_ID, load_id)
        self.rewrite(table, df, tasks=tasks)

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _folder(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)

    def _has(self, name: str) -> bool:
        """Return whether a table exists, completing the swap of an interrupted rewrite."""
        if self.spark.catalog.tableExists(self._qualified(name)):
            return True
        # The original is dropped only after its replacement is fully written, so this is safe.
        if self.spark.catalog.tableExists(self._qualified(name + REPLACEMENT_SUFFIX)):
            self._rename(name + REPLACEMENT_SUFFIX, name)
            return True
        return False

    def _scan(self, table: Table) -> DataFrame:
        if not self.exists(table):
            raise LookupError(f"database {self.database} has no table {table.name}")
        # Streaming queries write through their own session, so the cached file listing may be stale.
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def _current(self, table: Table) -> DataFrame:
        df = self._scan(table)
        if table.versioned:
            df = top_per_group(df, table.key, [desc(table.identity)], 1).drop("place")
        return df

    def _attached_folder(self, name: str) -> str | None:
        """Return the location of an external table, or None for a managed table."""
        metadata = self._describe(name)
        return None if metadata["type"] == "MANAGED" else metadata["location"]

    def _describe(self, name: str) -> dict:
        statement = f"DESCRIBE EXTENDED {self._qualified(name)} AS JSON"
        return json.loads(self.spark.sql(statement).collect()[0][0])

    def _create_as(self, name: str, table: Table) -> None:
        definition = table.definition()
        self.spark.sql(f"CREATE TABLE {self._qualified(name)} {definition}")
        folders.write_definition(self.spark, f"{self._folder()}/{name}", definition)

    def _drop(self, name: str) -> None:
        if not self.spark.catalog.tableExists(self._qualified(name)):
            return
        if folder := self._attached_folder(name):
            folders.retire(self.spark, folder)
            _log.warning("%s is retired; its files stay until you remove them", folder)
        self.spark.sql(f"DROP TABLE {self._qualified(name)}")

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} RENAME TO {self._qualified(new_name)}"
        )

    def _insert(
        self, name: str, rows: DataFrame, overwrite_partitions: bool = False
    ) -> None:
        target = self._qualified(name)
        aligned_df = rows.select(*self.spark.table(target).columns)
        aligned_df.write.insertInto(target, overwrite=overwrite_partitions)

    def _greatest_id(self, table: Table) -> int:
        """Return the highest identity value ever assigned, or 0.

        Every write first records this high-water mark and its own load ID in the table properties.
        As a result, only that load has to be scanned, and the IDs of deleted rows are never reused.
        """
        properties = self._describe(table.name).get("table_properties", {})
        recorded_max_id = int(properties.get(_ID_FLOOR, 0))
        newer_df = self._scan(table).filter(col(table.identity) > recorded_max_id)
        if properties.get(_LAST_LOAD):
            newer_df = newer_df.filter(col(LOAD_ID) == properties[_LAST_LOAD])
        return newer_df.agg(F.max(table.identity)).collect()[0][0] or recorded_max_id

    def _note_ids(self, name: str, max_id: int, load_id: str | None = None) -> None:
        properties = (
            f"'{_ID_FLOOR}' = '{max_id}', '{_LAST_LOAD}' = {sql_literal(load_id or '')}"
        )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} SET TBLPROPERTIES ({properties})"
        )

    def _open(self, root: str) -> None:
        """Create the database and register earlier processes' tables as external tables."""
        db_location = sql_literal(folders.get_next_generation_folder(self.spark, root))
        self.spark.sql(f"CREATE DATABASE `{self.database}` LOCATION {db_location}")
        for table_name, folder in folders.list_active_tables(self.spark, root).items():
            name = self._qualified(table_name)
            definition = folders.read_definition(self.spark, folder)
            self.spark.sql(
                f"CREATE TABLE {name} {definition} LOCATION {sql_literal(folder)}"
            )
            if "PARTITIONED BY" in definition:
                self.spark.catalog.recoverPartitions(name)
