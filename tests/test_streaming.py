"""Tests for streaming fault tolerance and late event handling."""

import pytest

from spinmart.frames import is_broadcastable
from spinmart.plans import upkeep
from spinmart.streaming import feedback, loads, spells
from spinmart.streaming.runner import StreamTarget, read_event_stream
from spinmart.warehouse.model import SONGPLAYS
from spinmart.warehouse.store import Warehouse
from tests.datasets import DAY, MINUTE, NEW_YEAR_MS
from tests.support import (
    assert_same_rows,
    events_frame,
    play,
    make_song,
    songs_frame,
    list_table_files,
)


def test_streams_do_not_overwrite_each_others_batches(spark, warehouse, tmp_path):
    songs_df = songs_frame(spark, [make_song()])
    for userid in (1, 2):
        input_dir = str(tmp_path / f"inbox-{userid}")
        for ts in (1000, 2000):
            events_frame(spark, [play(ts, userid)]).write.mode("append").parquet(
                input_dir
            )
        target = StreamTarget(
            warehouse, str(tmp_path / f"progress-{userid}"), interval="1 second"
        )
        query = loads.append_songplays(
            read_event_stream(spark, input_dir, files_per_batch=1), songs_df, target
        )
        query.processAllAvailable()
        query.stop()
    rows = warehouse.read(SONGPLAYS).collect()
    assert sorted(row.userid for row in rows) == [1, 1, 2, 2]
    assert len({row.songplayid for row in rows}) == 4


def test_late_play_merges_spells_spanning_multiple_days(spark, warehouse):
    def load_and_get_play_counts(load_id, offsets):
        plays = [(1, NEW_YEAR_MS + offset * spells.MAX_GAP_MS) for offset in offsets]
        spells.add_plays(
            warehouse, spark.createDataFrame(plays, ["userid", "ts"]), load_id
        )
        current_spells_df = spells.get_current_spells(warehouse.read(spells.SPELLS))
        return sorted(row.plays for row in current_spells_df.collect())

    assert load_and_get_play_counts("1", [*range(300), *range(301, 310), 900]) == [
        1,
        9,
        300,
    ]
    assert load_and_get_play_counts("2", [300]) == [1, 310]
    assert load_and_get_play_counts("3", [200, 898]) == [1, 1, 311]


def test_reactions_join_late_arriving_play_from_previous_day(
    spark, warehouse, tmp_path
):
    start = NEW_YEAR_MS - MINUTE
    input_dir = str(tmp_path / "inbox")
    reactions = [play(start + delay, page="Like") for delay in (-1, 0, DAY - 1, DAY)]
    for events in (reactions, [play(start, length=86_399.5)]):
        events_frame(spark, events).write.mode("append").parquet(input_dir)
        target = StreamTarget(warehouse, str(tmp_path / "progress"))
        feedback.pair_feedback(
            read_event_stream(spark, input_dir), target
        ).awaitTermination()
    pairs_df = warehouse.read(feedback.PLAY_FEEDBACK).select("play_ts", "reaction_ts")
    assert_same_rows(pairs_df, [(start, start), (start, start + DAY - 1)])


def test_exploded_plays_are_not_broadcastable(spark):
    plays_df = events_frame(spark, [play(1)]).selectExpr("*", f"{DAY}L AS running_ms")
    assert is_broadcastable(plays_df) and not is_broadcastable(
        feedback._bucket_plays(plays_df)
    )


def test_batch_writes_only_changed_users_after_restart(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    warehouse_instances = Warehouse.temporary_openings(spark)

    def ingest_events(events):
        events_frame(spark, events).write.mode("append").parquet(input_dir)
        target = StreamTarget(next(warehouse_instances), str(tmp_path / "progress"))
        loads.track_users(
            read_event_stream(spark, input_dir), target
        ).awaitTermination()
        return target.warehouse

    files_before = list_table_files(
        ingest_events([play(1, userid) for userid in range(20)]), loads.USER_STATUS
    )
    warehouse = ingest_events([play(2, 7, level="paid")])
    files_after = list_table_files(warehouse, loads.USER_STATUS)
    assert (
        set(files_before) < set(files_after)
        and len(files_after) == len(files_before) + 1
    )

    upkeep.compact(warehouse)
    expected = [
        (userid, *(("paid", 2) if userid == 7 else ("free", 1))) for userid in range(20)
    ]
    for df in (
        warehouse.read(loads.USER_STATUS),
        warehouse.read_loads(loads.USER_STATUS),
    ):
        assert_same_rows(df.select("userid", "level", "plays"), expected)
