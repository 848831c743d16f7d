"""Definitions of the seven warehouse tables and the internal audit and load state tables."""

from spinmart.schemas import EVENT_COLUMNS, SONG_COLUMNS
from spinmart.warehouse.days import date_partitioned_table
from spinmart.warehouse.table import Table

EVENT_STG = Table("event_stg", EVENT_COLUMNS)
SONG_STG = Table("song_stg", SONG_COLUMNS)

FACT_COLUMNS = {
    "starttime": "timestamp_ntz",
    "userid": "bigint",
    "level": "string",
    "songid": "string",
    "artistid": "string",
    "sessionid": "bigint",
    "location": "string",
    "useragent": "string",
}

SONGPLAYS = Table(
    "songplays",
    {"songplayid": "bigint", **FACT_COLUMNS},
    key=("songplayid",),
    identity="songplayid",
    required=("starttime", "userid"),
    bucket_by="userid",
    period_of="starttime",
    sort_by=("starttime",),
    repetitive=("location", "useragent"),
)

USERS = Table(
    "users",
    {
        "userid": "bigint",
        "firstname": "string",
        "lastname": "string",
        "gender": "string",
        "level": "string",
    },
    key=("userid",),
    required=("userid",),
    sort_by=("userid",),
)

SONGS = Table(
    "songs",
    {
        "songid": "string",
        "title": "string",
        "artistid": "string",
        "year": "int",
        "duration": "double",
    },
    key=("songid",),
    required=("songid",),
    bucket_by="artistid",
    sort_by=("songid",),
)

ARTISTS = Table(
    "artists",
    {
        "artistid": "string",
        "name": "string",
        "location": "string",
        "latitude": "float",
        "longitude": "float",
    },
    key=("artistid",),
    required=("artistid",),
    sort_by=("artistid",),
)

# Partitioned rather than bucketed by year, whose cardinality is too low to fill buckets evenly.
TIME = Table(
    "time",
    {
        "starttime": "timestamp_ntz",
        "hour": "smallint",
        "day": "smallint",
        "week": "smallint",
        "month": "smallint",
        "year": "smallint",
        "weekday": "smallint",
    },
    key=("starttime",),
    required=("starttime",),
    partition_by="year",
    sort_by=("starttime",),
)

STAGING_TABLES = (EVENT_STG, SONG_STG)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)

# Raw records that could not be staged. line_no is known only for archived records.
LOAD_ERRORS = Table(
    "load_errors",
    {
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "body": "string",
    },
    partition_by="source",
    track_loads=True,
)

# Source directories rejected entirely by a strict load, each with one file containing a bad record.
FAILED_LOADS = Table(
    "failed_loads",
    {
        "source": "string",
        "folder": "string",
        "records": "bigint",
        "bad_records": "bigint",
        "bad_file": "string",
    },
    partition_by="source",
    track_loads=True,
)

# Quarantine tables for NOT NULL violations, keyed by target table name. Events without a valid
# timestamp are stored in full, since their time dimension rows would be entirely null.
QUARANTINES = {
    SONGPLAYS.name: Table("songplays_quarantine", FACT_COLUMNS, track_loads=True),
    SONGS.name: Table("songs_quarantine", SONGS.columns, track_loads=True),
    ARTISTS.name: Table("artists_quarantine", ARTISTS.columns, track_loads=True),
    TIME.name: Table("time_quarantine", EVENT_COLUMNS, track_loads=True),
}

# Completed steps of restartable runs.
JOURNAL = Table(
    "load_journal", {"run_id": "string", "step": "string", "finished": "timestamp_ltz"}
)

# All distinct plays and catalog entries ingested by merge loads, whether matched or not.
KNOWN_PLAYS = date_partitioned_table("known_plays", EVENT_COLUMNS)
KNOWN_ENTRIES = Table(
    "known_entries",
    {"song": "string", "artist": "string", "songid": "string", "artistid": "string"},
    track_loads=True,
)

BOOKKEEPING_TABLES = (
    JOURNAL,
    LOAD_ERRORS,
    FAILED_LOADS,
    *QUARANTINES.values(),
    KNOWN_PLAYS,
    KNOWN_ENTRIES,
)
