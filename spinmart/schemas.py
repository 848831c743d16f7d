"""Explicit schemas for the event and song inputs. Schemas are never inferred from data."""

from collections.abc import Mapping

Columns = Mapping[str, str]

EVENT_COLUMNS: Columns = {
    "artist": "string",
    "auth": "string",
    "firstname": "string",
    "gender": "string",
    "iteminsession": "int",
    "lastname": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "bigint",
    "sessionid": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "useragent": "string",
    "userid": "bigint",
}

SONG_COLUMNS: Columns = {
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
    "artist_id": "string",
    "artist_name": "string",
    "artist_latitude": "float",
    "artist_longitude": "float",
    "artist_location": "string",
    "num_songs": "int",
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
