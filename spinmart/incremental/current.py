"""Current-state tables with exactly one row per user, song or artist, to avoid join fan-out."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from spinmart.functions.events import all_not_null
from spinmart.functions.songs import artist_coordinates
from spinmart.operators.ranking import weighted_mode
from spinmart.parallel import run_concurrently
from spinmart.warehouse.inserts import Staged, quarantine
from spinmart.warehouse.model import ARTISTS, SONGS, USERS
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

# outcome records the latest upsert's effect on a row: inserted, changed or kept.
CURRENT_USERS = replace(USERS, name="users_current").extended(
    last_ts="bigint", outcome="string"
)
CURRENT_SONGS = replace(SONGS, name="songs_current").extended(outcome="string")
CANONICAL_ARTISTS = replace(ARTISTS, name="artists_settled").extended(records="bigint")

# Deduplication keeps the row that sorts highest by these columns for each key.
_USER_STRING_COLUMNS = ("level", "lastname", "firstname", "gender")
_USER_PRECEDENCE = ("last_ts", *_USER_STRING_COLUMNS)
_SONG_PRECEDENCE = ("year", "duration", "title", "artistid")


def upsert_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert each user from their latest event. Late-arriving events never overwrite newer data."""
    user_versions = (
        events.filter(all_not_null("userid", "ts"))
        .groupBy("userid", *_USER_STRING_COLUMNS)
        .agg(F.max("ts").alias("last_ts"))
    )
    merge_expr = greatest("stored", "offered")
    _upsert(
        warehouse,
        CURRENT_USERS,
        user_versions,
        _USER_PRECEDENCE,
        merge_expr,
        watched=_USER_STRING_COLUMNS,
    )


def upsert_songs(
    warehouse: Warehouse, songs: DataFrame, load_id: str | None = None
) -> None:
    """Upsert songs from a catalog batch, replacing existing rows in full."""
    updates = songs.withColumnsRenamed({"song_id": "songid", "artist_id": "artistid"})
    updates = updates.filter(all_not_null("songid"))
    merge_expr = coalesce("offered", "stored")
    writes = [
        lambda: _upsert(
            warehouse, CURRENT_SONGS, updates, _SONG_PRECEDENCE, merge_expr
        ),
        lambda: quarantine(warehouse, SONGS, Staged(songs=songs), load_id),
    ]
    run_concurrently(warehouse.spark, writes)


def build_canonical_artists(songs: DataFrame) -> DataFrame:
    """Return one row per artist ID with its most frequent name, location and coordinates.

    Each distinct catalog record counts as one vote. Nulls, empty strings and invalid coordinates
    are ignored, and ties resolve to the smallest value.
    """
    null_string = lit(None).cast("string")
    null_coords = when(lit(False), artist_coordinates())

    def build_vote(
        records: int, name=null_string, location=null_string, coords=null_coords
    ) -> Column:
        fields = {
            "records": lit(records),
            "name": name,
            "location": location,
            "home": coords,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    votes = array(
        build_vote(records=1, name=nullif("artist_name", lit(""))),
        build_vote(records=0, location=nullif("artist_location", lit(""))),
        build_vote(records=0, coords=artist_coordinates()),
    )
    attributes = ("name", "location", "home")
    return (
        songs.filter(all_not_null("artist_id"))
        .distinct()
        .select(col("artist_id").alias("artistid"), inline(votes))
        .groupBy("artistid", *attributes)
        .agg(count("*").alias("votes"), F.sum("records").alias("records"))
        .groupBy("artistid")
        .agg(
            *(
                weighted_mode(col(name), col("votes")).alias(name)
                for name in attributes
            ),
            F.sum("records").alias("records"),
        )
        .select(
            "artistid", "name", "location", "home.latitude", "home.longitude", "records"
        )
    )


def overwrite_canonical_artists(warehouse: Warehouse, songs: DataFrame) -> None:
    """Overwrite the table with :func:`build_canonical_artists` applied to the full catalog."""
    warehouse.rewrite(CANONICAL_ARTISTS, build_canonical_artists(songs))


def _upsert(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    precedence: Sequence[str],
    merge_expr: Column,
    watched: Sequence[str] | None = None,
) -> None:
    """Upsert the row that sorts highest by ``precedence`` for each key into ``table``.

    ``merge_expr`` chooses between the ``stored`` and ``offered`` structs. A row is marked as
    changed if any ``watched`` column (all by default) differs after the merge.
    """
    warehouse.create(table)
    values = struct(*precedence)
    existing = warehouse.read(table).select(*table.key, values.alias("stored"))
    incoming = updates.groupBy(*table.key).agg(F.max(values).alias("offered"))

    def select_watched(struct_name: str) -> Column:
        return struct(*(f"{struct_name}.{name}" for name in watched or precedence))

    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(select_watched("winner") == select_watched("stored"), "kept")
        .otherwise("changed")
    )
    merged = existing.join(incoming, list(table.key), "full").withColumn(
        "winner", merge_expr
    )
    warehouse.rewrite(
        table, merged.select(*table.key, "winner.*", outcome.alias("outcome"))
    )
