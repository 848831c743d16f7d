"""Merge a batch into the fact table without creating duplicates.

Two ledger tables record every distinct play and catalog entry, matched or not. A load inserts only
the matches where the play or the entry is new, so plays of late-arriving songs still become facts
and existing facts are never modified. A failed load must be retried before the next one starts.
"""

from functools import partial

from pyspark.sql.functions import lit

from spinmart import scratch
from spinmart.frames import is_broadcastable
from spinmart.functions.events import TRACK_KEY, is_play, all_not_null
from spinmart.incremental.ledger import insert_unseen, merge_events
from spinmart.operators.sieves import likely_partners
from spinmart.parallel import run_concurrently
from spinmart.warehouse import journal, star
from spinmart.warehouse.inserts import Staged, insert_facts, matched_once
from spinmart.warehouse.model import KNOWN_ENTRIES, KNOWN_PLAYS, SONGPLAYS
from spinmart.warehouse.store import Warehouse

MERGED_SONGPLAYS = SONGPLAYS.extended(origin="string").tracked()


def merge_songplays(
    warehouse: Warehouse, delivery: Staged, load_id: str, initial: bool = False
) -> None:
    """Insert the new facts resulting from a batch, skipping the load if it already completed.

    A fact's ``origin`` is ``late_song`` if its play came from an earlier load. Otherwise it is
    ``new_play``, or ``initial`` for the initial load. The value is not stored if the fact table was
    created without that column.
    """
    merge = partial(
        _merge_batch, warehouse, delivery, load_id, "initial" if initial else "new_play"
    )
    journal.run_steps(warehouse, load_id, {"merge_songplays": merge})


def record_in_ledgers(warehouse: Warehouse, delivery: Staged, load_id: str) -> None:
    """Record a batch's plays and catalog entries in the ledger tables without inserting facts."""
    plays = delivery.events.filter(is_play() & all_not_null(*TRACK_KEY))
    entries = star.select_catalog_entries(delivery.songs)
    writes = [
        partial(merge_events, warehouse, plays, load_id, KNOWN_PLAYS),
        partial(insert_unseen, warehouse, KNOWN_ENTRIES, entries, load_id),
    ]
    run_concurrently(warehouse.spark, writes)


def _merge_batch(
    warehouse: Warehouse, delivery: Staged, load_id: str, origin: str
) -> None:
    record_in_ledgers(warehouse, delivery, load_id)
    new_plays = warehouse.read_load(KNOWN_PLAYS, load_id)
    entries = warehouse.read(KNOWN_ENTRIES)
    existing_plays = warehouse.read_other_loads(KNOWN_PLAYS, load_id)
    new_entries = warehouse.read_load(KNOWN_ENTRIES, load_id)
    if not is_broadcastable(new_entries):
        existing_plays = likely_partners(existing_plays, new_entries, TRACK_KEY)
    # Materialize the late matches: the result is small but requires scanning all existing plays.
    late_matches = star.match_plays(existing_plays, new_entries)
    late_matches = scratch.materialize(late_matches, "late-songs").withColumn(
        "origin", lit("late_song")
    )
    with matched_once(new_plays, entries) as new_matches:
        matches = new_matches.withColumn("origin", lit(origin)).unionByName(
            late_matches
        )
        insert_facts(warehouse, MERGED_SONGPLAYS, matches, load_id)
