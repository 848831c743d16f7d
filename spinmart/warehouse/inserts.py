"""Load the star tables from staged data in lenient or strict mode.

A lenient insert quarantines rows that violate NOT NULL constraints and writes the rest. A strict
insert writes nothing if any row violates them.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from spinmart import scratch
from spinmart.errors import NotNullViolation
from spinmart.frames import is_broadcastable
from spinmart.operators.codes import NO_CODES, TextCodes
from spinmart.parallel import run_concurrently
from spinmart.warehouse import star
from spinmart.warehouse.model import (
    ARTISTS,
    EVENT_STG,
    FACT_COLUMNS,
    QUARANTINES,
    SONG_STG,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

_ADMITTED = "admitted"


@dataclass(frozen=True)
class Staged:
    """Typed events and song catalog records. Either may be omitted if a job does not read it."""

    events: DataFrame | None = None
    songs: DataFrame | None = None

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Staged":
        """Read both of the warehouse's staging tables."""
        return cls(warehouse.read(EVENT_STG), warehouse.read(SONG_STG))


@dataclass(frozen=True)
class _InsertSpec:
    """Defines how to build a star table's valid rows and the rows that violate its constraints."""

    admitted: Callable[[Staged], DataFrame]
    violating: Callable[[Staged], DataFrame] | None = None
    quarantined: Callable[[Staged], DataFrame] | None = None
    by_position: bool = False


def _filter_invalid_time_events(staged: Staged) -> DataFrame:
    return staged.events.filter(~star.has_valid_time())


_INSERT_SPECS = {
    SONGPLAYS.name: _InsertSpec(
        admitted=lambda staged: star.build_songplays(staged.events, staged.songs),
        violating=lambda staged: star.build_songplay_rows(
            staged.events.filter(~star.is_loadable()), staged.songs
        ),
    ),
    USERS.name: _InsertSpec(
        admitted=lambda staged: star.build_users(staged.events), by_position=True
    ),
    SONGS.name: _InsertSpec(
        admitted=lambda staged: star.build_songs(staged.songs),
        violating=lambda staged: star.build_song_rows(staged.songs).filter(
            ~SONGS.is_complete()
        ),
        by_position=True,
    ),
    ARTISTS.name: _InsertSpec(
        admitted=lambda staged: star.build_artists(staged.songs),
        violating=lambda staged: star.build_artist_rows(staged.songs).filter(
            ~ARTISTS.is_complete()
        ),
    ),
    TIME.name: _InsertSpec(
        admitted=lambda staged: star.build_time(staged.events),
        violating=lambda staged: star.build_time_rows(
            _filter_invalid_time_events(staged)
        ),
        quarantined=_filter_invalid_time_events,
        by_position=True,
    ),
}


def build_valid_rows(table: Table, staged: Staged) -> DataFrame:
    """Build the valid rows for a star table from ``staged``."""
    return _INSERT_SPECS[table.name].admitted(staged)


def quarantine(
    warehouse: Warehouse, table: Table, staged: Staged, load_id: str | None = None
) -> None:
    """Quarantine the rows from ``staged`` that violate a star table's constraints."""
    spec = _INSERT_SPECS[table.name]
    build_invalid_rows = spec.quarantined or spec.violating
    if build_invalid_rows:
        set_aside(warehouse, table, build_invalid_rows(staged), load_id)


def set_aside(
    warehouse: Warehouse, table: Table, rows: DataFrame, load_id: str | None
) -> None:
    """Append rows to a star table's quarantine, rebalancing them to avoid many small files."""
    warehouse.append(QUARANTINES[table.name], rows.hint("rebalance"), load_id)


def insert(
    warehouse: Warehouse, table: Table, staged: Staged, load_id: str | None = None
) -> None:
    """Append valid rows from ``staged`` to a star table and quarantine NOT NULL violations."""
    if table.name == SONGPLAYS.name:
        catalog_entries = star.select_catalog_entries(staged.songs)
        codes = star.build_play_codes(staged.events, catalog_entries)
        with matched_once(staged.events, catalog_entries, codes) as matched_plays:
            insert_facts(warehouse, table, matched_plays, load_id, codes)
        return
    writes = (
        partial(write, warehouse, table, staged, load_id)
        for write in (_insert_table, quarantine)
    )
    run_concurrently(warehouse.spark, writes)


@contextmanager
def matched_once(
    events: DataFrame, catalog_entries: DataFrame, codes: TextCodes | None = None
) -> Iterator[DataFrame]:
    """Yield all matched plays as a DataFrame that is cheap to reuse within the context.

    A shuffle join is materialized once. A broadcast join is not, as it costs no more than a scan.
    Loads large enough to have ``codes`` are materialized ready for :func:`insert_facts`: still
    dictionary-encoded, with the rows to quarantine in a separate partition.
    """
    matched_plays = star.match_plays(events, catalog_entries, codes)
    partition_col = None
    if is_broadcastable(catalog_entries):
        yield matched_plays
        return
    if codes not in (None, NO_CODES):
        matched_plays = matched_plays.withColumn(_ADMITTED, SONGPLAYS.is_complete())
        partition_col = _ADMITTED
    with scratch.materialized(matched_plays, "facts", partition_col) as materialized_df:
        yield materialized_df


def insert_facts(
    warehouse: Warehouse,
    table: Table,
    matched_plays: DataFrame,
    load_id: str | None,
    codes: TextCodes = NO_CODES,
) -> None:
    """Append valid plays, encoded with ``codes``, to the fact table and quarantine the rest."""
    is_valid = (
        col(_ADMITTED) if _ADMITTED in matched_plays.columns else table.is_complete()
    )
    valid_df = matched_plays.filter(is_valid).drop(_ADMITTED)
    invalid_df = codes.restore(matched_plays.filter(~is_valid)).select(*FACT_COLUMNS)
    writes = [
        partial(warehouse.append, table, valid_df, load_id, codes=codes),
        partial(set_aside, warehouse, table, invalid_df, load_id),
    ]
    run_concurrently(warehouse.spark, writes)


def insert_or_fail(
    warehouse: Warehouse, table: Table, staged: Staged, load_id: str | None = None
) -> None:
    """Append to one star table, or raise :class:`NotNullViolation` and leave it unchanged."""
    build_invalid_rows = _INSERT_SPECS[table.name].violating
    if build_invalid_rows:
        null_count_exprs = (count_if(col(name).isNull()) for name in table.required)
        invalid_count, *null_counts = (
            build_invalid_rows(staged).agg(F.count("*"), *null_count_exprs).collect()[0]
        )
        if invalid_count:
            nulls_by_column = {
                name: count for name, count in zip(table.required, null_counts) if count
            }
            raise NotNullViolation(table.name, invalid_count, nulls_by_column)
    _insert_table(warehouse, table, staged, load_id)


def populate_star_tables(
    warehouse: Warehouse, staged: Staged, load_id: str | None = None
) -> None:
    """Load all five star tables concurrently, since each depends only on ``staged``."""
    inserts = (
        partial(insert, warehouse, table, staged, load_id) for table in STAR_TABLES
    )
    run_concurrently(warehouse.spark, inserts)


def _insert_table(
    warehouse: Warehouse, table: Table, staged: Staged, load_id: str | None
) -> None:
    spec = _INSERT_SPECS[table.name]
    append = warehouse.append_by_position if spec.by_position else warehouse.append
    append(table, spec.admitted(staged), load_id)
