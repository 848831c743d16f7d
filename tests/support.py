"""Helpers for building small test DataFrames and comparing results."""

import math
import uuid
from contextlib import contextmanager
from itertools import zip_longest
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq

from spinmart.crosscheck import load_sql
from spinmart.frames import create_small_df
from spinmart.schemas import EVENT_COLUMNS, SONG_COLUMNS
from spinmart.sources.dataset import DATASET_TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def make_frame(spark, columns, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_small_df(
        spark, ([row.get(name) for name in columns] for row in rows), **columns
    )


def events_frame(spark, rows):
    return make_frame(spark, EVENT_COLUMNS, rows)


def songs_frame(spark, rows):
    return make_frame(spark, SONG_COLUMNS, rows)


def play(ts, userid=1, song="Alpha", artist="Ann", **overrides):
    event = {
        "page": "NextSong",
        "ts": ts,
        "userid": userid,
        "song": song,
        "artist": artist,
    }
    return {"sessionid": 1, "level": "free", **event, **overrides}


def make_song(
    song_id="S1", title="Alpha", artist_name="Ann", artist_id="A1", **overrides
):
    fields = {"song_id": song_id, "title": title, "artist_name": artist_name}
    return {**fields, "artist_id": artist_id, **overrides}


def write_files(directory, contents_by_name):
    for name, text in contents_by_name.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")


def list_table_files(warehouse, table):
    return sorted(
        Path(unquote(urlparse(uri).path)) for uri in warehouse.read(table).inputFiles()
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_non_null_plays(data_dir, *columns, table="event_stg"):
    """Read the given columns of play events, dropping rows where any of them is null."""
    events = pq.read_table(f"{data_dir}/{table}.parquet", columns=["page", *columns])
    rows = zip(*events.to_pydict().values())
    return [row[1:] for row in rows if row[0] == "NextSong" and None not in row]


@contextmanager
def settings(spark, overrides):
    """Override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def without_broadcasts(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark):
    """Sum input records and peak execution memory over the stages run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.memory = sum(stage.peakExecutionMemory() for stage in stages)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of tuples are equal as multisets, with float tolerance."""
    sides = [
        side.collect() if hasattr(side, "collect") else side
        for side in (actual, expected)
    ]
    got, wanted = (sorted(map(tuple, side), key=_sort_key) for side in sides)
    for left, right in zip_longest(got, wanted, fillvalue=()):
        matches = len(left) == len(right) and all(map(_values_match, left, right))
        assert (
            matches
        ), f"got {left}, expected {right} ({len(got)} rows, expected {len(wanted)})"


def run_sql(query_name, data_dir):
    """Run a bundled DuckDB query and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in DATASET_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(load_sql(query_name))
        types = [SPARK_TYPES[str(data_type)] for data_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df, query_name, data_dir):
    """Assert that `df` matches a DuckDB query. Surrogate keys need only be unique and positive."""
    if "songplayid" in df.columns:
        ids = [row.songplayid for row in df.select("songplayid").collect()]
        assert len(set(ids)) == len(ids) and min(ids, default=1) >= 1
        df = df.drop("songplayid")
    expected_dtypes, expected_rows = run_sql(query_name, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)
