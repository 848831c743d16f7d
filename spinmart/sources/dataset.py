"""Access to a dataset: a directory of Parquet tables containing the app's source data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinmart import filesystem, scratch
from spinmart.parallel import repartition_scan
from spinmart.schemas import EVENT_COLUMNS, SONG_COLUMNS, Columns, to_ddl
from spinmart.sources import mapping
from spinmart.sources.archive import LandingZone
from spinmart.sources.records import parse_events, parse_songs
from spinmart.warehouse import folders

DATASET_TABLES: dict[str, Columns] = {
    "event_stg": EVENT_COLUMNS,
    "event_delta": EVENT_COLUMNS,
    "song_stg": SONG_COLUMNS,
    "song_delta": SONG_COLUMNS,
    "log_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
    "song_files": {"file_path": "string", "body": "string"},
    "log_paths": {"ordinal": "bigint", "json_path": "string"},
}


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet``, falling back to the warehouse table in that directory.

    Only the tables that a job reads need to exist.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of :data:`DATASET_TABLES` with its declared schema."""
        columns = DATASET_TABLES[name]
        path = f"{self.folder}/{name}.parquet"
        if not filesystem.glob_exists(self.spark, filesystem.escape_glob(path)):
            path = folders.list_active_tables(self.spark, self.folder).get(
                name, f"{self.folder}/{name}"
            )
        return self._read(path, columns)

    def stored(self, name: str, columns: Columns) -> DataFrame | None:
        """Read a warehouse table in this directory, or return None if it does not exist."""
        path = folders.list_active_tables(self.spark, self.folder).get(name)
        return self._read(path, columns) if path else None

    def _read(self, path: str, columns: Columns) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(columns))
        return reader.parquet(filesystem.escape_glob(path)).selectExpr(*columns)

    def events(self) -> DataFrame:
        """Read the staged app events."""
        return self.table("event_stg")

    def songs(self) -> DataFrame:
        """Read the staged catalog records."""
        return self.table("song_stg")

    def new_events(self) -> DataFrame:
        """Read the next incremental event batch, which may include late and redelivered events."""
        return self.table("event_delta")

    def new_songs(self) -> DataFrame:
        """Read the next incremental catalog batch, which may include corrections."""
        return self.table("song_delta")

    def log_archive(self) -> DataFrame:
        """Read the archived raw event log lines with their file arrival times."""
        return self.table("log_lines")

    def song_archive(self) -> DataFrame:
        """Read the archived raw catalog files, each as a single record with ``line_no`` 1."""
        return self.table("song_files").withColumn("line_no", lit(1).cast("bigint"))

    def log_mapping(self) -> mapping.KeyMapping:
        """Load the mapping from event columns to JSON paths."""
        return mapping.from_table(self.table("log_paths"))

    def parsed_logs(self) -> DataFrame:
        """Parse the log archive into valid and invalid records with their source locations."""
        return parse_events(repartition_scan(self.log_archive()), self.log_mapping())

    def parsed_song_files(self) -> DataFrame:
        """Parse the catalog archive into valid and invalid records with their source locations."""
        return parse_songs(repartition_scan(self.song_archive()))

    def restore_logs(self, prefixes: Sequence[str] = ("",)) -> LandingZone:
        """Restore the archived event logs matching any of ``prefixes`` to a scratch directory."""
        matches_prefix = reduce(or_, map(col("file_path").startswith, prefixes))
        landing_zone = LandingZone(scratch.create_folder(self.spark, "logs"))
        landing_zone.restore_lines(self.log_archive().filter(matches_prefix))
        return landing_zone

    def restore_song_files(self) -> LandingZone:
        """Restore the archived catalog files to a scratch directory."""
        landing_zone = LandingZone(scratch.create_folder(self.spark, "songs"))
        landing_zone.restore_documents(self.song_archive())
        return landing_zone
