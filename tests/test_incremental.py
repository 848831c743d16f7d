"""Test that incremental loads are idempotent and do not rewrite unaffected files."""

from datetime import date

from spinmart.incremental import (
    current,
    daily,
    dimensions,
    erasure,
    facts,
    ledger,
    levels,
)
from spinmart.quality.keys import check_referential_integrity
from spinmart.sources.dataset import Dataset
from spinmart.warehouse import inventory
from spinmart.warehouse.inserts import (
    Staged,
    build_valid_rows,
    populate_star_tables,
    insert,
)
from spinmart.warehouse.model import (
    DIMENSIONS,
    EVENT_STG,
    QUARANTINES,
    SONGPLAYS,
    SONGS,
    USERS,
)
from tests.datasets import DAY, NEW_YEAR_MS
from tests.support import (
    assert_same_rows,
    events_frame,
    play,
    make_song,
    songs_frame,
    list_table_files,
)


def test_event_merge_is_idempotent(spark, warehouse):
    first = [play(1), play(1), play(None), play(DAY, None)]
    second = [play(None), play(2)]
    for load_id, events in (
        ("1", first),
        ("2", second),
        ("1", first),
        ("3", first + second),
    ):
        ledger.merge_events(warehouse, events_frame(spark, events), load_id)
    assert_same_rows(
        warehouse.read_loads(ledger.EVENTS).select("ts", "load_id"),
        [(1, "1"), (None, "1"), (DAY, "1"), (2, "2")],
    )


def test_fact_merge_preserves_ids_and_backfills_plays_of_late_arriving_songs(
    spark, warehouse
):
    old_plays = [play(1000), play(2000, song="Beta"), play(3000, None, "Beta")]
    first = Staged(events_frame(spark, old_plays), songs_frame(spark, [make_song()]))
    second = Staged(
        events_frame(spark, [play(1000), play(4000)]),
        songs_frame(spark, [make_song(), make_song("S2", "Beta")]),
    )

    def read_songplays():
        return set(warehouse.read(facts.MERGED_SONGPLAYS).collect())

    facts.merge_songplays(warehouse, first, "1", initial=True)
    initial = read_songplays()
    facts.merge_songplays(warehouse, second, "2")
    merged = read_songplays()
    for batch, load_id in ((second, "2"), (first, "1"), (second, "3")):
        facts.merge_songplays(warehouse, batch, load_id)

    assert initial < merged == read_songplays()
    origins = {row.starttime.second: row.origin for row in merged}
    assert origins == {1: "initial", 2: "late_song", 4: "new_play"}
    assert warehouse.read(QUARANTINES[SONGPLAYS.name]).count() == 1


def test_dimensions_support_incremental_inserts_after_full_load(
    spark, warehouse, awkward_dir
):
    data = Dataset(spark, awkward_dir)
    populate_star_tables(warehouse, Staged(data.events(), data.songs()))
    for _ in range(2):
        dimensions.insert_new_dimension_rows(
            warehouse, Staged(data.new_events(), data.new_songs())
        )
    combined = Staged(
        data.events().union(data.new_events()), data.songs().union(data.new_songs())
    )
    for table in DIMENSIONS:
        assert_same_rows(warehouse.read(table), build_valid_rows(table, combined))


def test_facts_are_orphaned_until_their_dimension_is_extended(spark, warehouse):
    songs = songs_frame(spark, [make_song()])
    first = Staged(events_frame(spark, [play(1000), play(1000, 3, page="Home")]), songs)
    second = Staged(
        events_frame(spark, [play(2000, level="paid"), play(2000, 2)]), songs
    )

    def get_integrity_counts():
        (row,) = check_referential_integrity(
            warehouse.read(SONGPLAYS), USERS, warehouse.read(USERS)
        ).collect()
        return row.facts, row.orphaned, row.multiplied, row.joined_rows, row.unused_keys

    populate_star_tables(warehouse, first)
    insert(warehouse, SONGPLAYS, second)
    assert get_integrity_counts() == (3, 1, 0, 2, 1)
    dimensions.extend_dimension(warehouse, USERS, second)
    assert get_integrity_counts() == (3, 0, 2, 5, 1)


def test_late_event_does_not_overwrite_newer_user_row(spark, warehouse):
    for events in ([play(20, level="paid")], [play(10)], [play(10)]):
        current.upsert_users(warehouse, events_frame(spark, events))
    (user,) = warehouse.read(current.CURRENT_USERS).collect()
    assert (user.level, user.last_ts, user.outcome) == ("paid", 20, "kept")


def test_song_upsert_replaces_entire_row(spark, warehouse):
    current.upsert_songs(
        warehouse, songs_frame(spark, [make_song(year=2001, duration=1.0)]), "1"
    )
    for _ in range(2):
        current.upsert_songs(
            warehouse, songs_frame(spark, [make_song(year=1999), make_song(None)]), "2"
        )
    stored = warehouse.read(current.CURRENT_SONGS)
    assert_same_rows(stored, [("S1", "Alpha", "A1", 1999, None, "kept")])
    assert warehouse.read(QUARANTINES[SONGS.name]).count() == 1


def test_late_events_split_shift_and_merge_level_periods(spark, warehouse):
    def merge_and_read_periods(load_id, **times_by_level):
        events = [
            play(ts, level=level)
            for level, times in times_by_level.items()
            for ts in times
        ]
        levels.merge_level_history(warehouse, events_frame(spark, events), load_id)
        return [
            row[2:5] for row in sorted(warehouse.read(levels.LEVEL_HISTORY).collect())
        ]

    assert merge_and_read_periods("1", free=[10, 30, 50]) == [("free", 10, None)]
    split_periods = [("free", 10, 20), ("paid", 20, 30), ("free", 30, None)]
    assert merge_and_read_periods("2", paid=[20]) == split_periods
    assert merge_and_read_periods("2", paid=[20]) == split_periods
    assert merge_and_read_periods("3", free=[5], paid=[30, 50]) == [
        ("free", 5, 20),
        ("paid", 20, None),
    ]


def test_restatement_does_not_rewrite_unaffected_partitions(spark, warehouse):
    daily.restate_daily_plays(
        warehouse,
        events_frame(spark, [play(NEW_YEAR_MS), play(NEW_YEAR_MS + DAY)]),
        "1",
    )
    old_files = set(list_table_files(warehouse, daily.DAILY_PLAYS))
    daily.restate_daily_plays(
        warehouse, events_frame(spark, [play(NEW_YEAR_MS), play(NEW_YEAR_MS + 1)]), "2"
    )
    (unchanged_file,) = old_files & set(list_table_files(warehouse, daily.DAILY_PLAYS))
    assert unchanged_file.parent.name == "play_day=2021-01-02"
    assert_same_rows(
        daily.build_restatement_report(warehouse, "2"),
        [(date(2021, 1, 1), 2, 0, 1, 1, True), (date(2021, 1, 2), 1, 0, 1, 1, False)],
    )


def test_erasure_covers_quarantine_tables_preserves_ids_and_is_idempotent(
    spark, warehouse
):
    plays = [play(ts, userid) for userid in (1, 2, None) for ts in (1000, None)]
    events = events_frame(spark, [*plays, play(500, 1, page="CloseAccount")])
    warehouse.append(EVENT_STG, events)
    populate_star_tables(warehouse, Staged(events, songs_frame(spark, [make_song()])))
    retained_rows = warehouse.read(SONGPLAYS).filter("userid = 2").collect()
    old_files = list_table_files(warehouse, EVENT_STG)

    erasure.erase_closed_accounts(warehouse, events)
    assert warehouse.read(SONGPLAYS).collect() == retained_rows
    assert warehouse.as_stored(SONGPLAYS).bucket_by == "userid"
    assert not any(path.exists() for path in old_files)
    for table in (
        EVENT_STG,
        SONGPLAYS,
        USERS,
        QUARANTINES["songplays"],
        QUARANTINES["time"],
    ):
        assert warehouse.read(table).filter("userid = 1").isEmpty()
    assert inventory.count_table_rows(warehouse, [EVENT_STG]) == {"event_stg": 4}

    new_files = list_table_files(warehouse, EVENT_STG)
    rerun_reports = erasure.erase_closed_accounts(warehouse, events)
    assert {report.rows_deleted for report in rerun_reports} == {0}
    assert list_table_files(warehouse, EVENT_STG) == new_files

    warehouse.append(EVENT_STG, events_frame(spark, [play(900, 1)]))
    erasure.erase_closed_accounts(warehouse, warehouse.read(EVENT_STG))
    assert warehouse.read(EVENT_STG).filter("userid = 1").isEmpty()
