"""Test that large loads limit shuffle and memory use without changing results. All data is synthetic."""

import pyarrow.parquet as pq
import pytest

from spinmart import frames
from spinmart.incremental import ledger
from spinmart.incremental.jobs import staging_dedup_merge
from spinmart.operators.codes import TextCodes
from spinmart.operators.joins import find_new_rows
from spinmart.quality.jobs import star_rebuild_diff
from spinmart.streaming import trending
from spinmart.warehouse import star, store
from spinmart.warehouse.model import EVENT_STG, SONGPLAYS, USERS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    events_frame,
    physical_plan,
    play,
    make_song,
    songs_frame,
    list_table_files,
    without_broadcasts,
)


@pytest.fixture
def bulky(monkeypatch):
    monkeypatch.setattr(frames, "BULKY_BYTES", 0)


def test_staging_is_compacted_without_a_shuffle(spark):
    compacted_df = EVENT_STG.arrange(events_frame(spark, map(play, range(8))), tasks=2)
    assert (
        "Exchange" not in physical_plan(compacted_df)
        and compacted_df.rdd.getNumPartitions() == 2
    )


def test_compaction_sort_parallelism_scales_with_row_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "SORTED_ROWS_PER_TASK", 200)
    for start in range(0, 400, 100):
        warehouse.append(USERS, spark.range(start, start + 100).toDF("userid"))
    warehouse.compact(USERS)
    assert (len(warehouse.read(USERS).inputFiles()), warehouse.read(USERS).count()) == (
        2,
        400,
    )


def test_dictionary_encoding_round_trips_strings_that_resemble_codes(spark):
    locations = ["Harbor Town", "0", "1", "=", "=0", "", None, "Zürich"]
    events_df = events_frame(
        spark, [play(1, location=location) for location in locations]
    )
    encoder = TextCodes(["location"], ["Harbor Town", "0"])
    encoded_df = encoder.shorten(events_df)
    assert len({row.location for row in encoded_df.collect()} - {"Harbor Town"}) == len(
        locations
    )
    assert_same_rows(encoder.restore(encoded_df), events_df)


def test_facts_are_dictionary_encoded_before_range_partitioning(
    spark, bulky, warehouse
):
    warehouse.create(SONGPLAYS)
    table = warehouse.as_stored(SONGPLAYS)
    columns = [
        "id AS userid",
        "TIMESTAMP_NTZ '2021-01-01' AS starttime",
        "hex(id % 3) AS location",
    ]
    facts_df = table.conform(spark.range(2000).selectExpr(*columns))
    partitioned_df = table.arrange(facts_df)
    assert (
        "_code"
        in physical_plan(partitioned_df).partition("Exchange rangepartitioning")[2]
    )
    assert_same_rows(partitioned_df, facts_df)


def test_large_star_rebuild_diff_matches_sql(spark, bulky, awkward_dir):
    assert_matches_sql(
        star_rebuild_diff(spark, awkward_dir), "rebuild_differences", awkward_dir
    )


def test_append_uses_zstd_compression(spark, warehouse):
    warehouse.append(EVENT_STG, events_frame(spark, [play(1)]))
    (path,) = list_table_files(warehouse, EVENT_STG)
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"


def test_new_rows_without_duplicates_bypass_aggregation(spark, bulky):
    incoming_df = events_frame(spark, map(play, [1, 2, 2, 3, 3, 4, None]))
    new_df = find_new_rows(incoming_df, events_frame(spark, map(play, [3, 4, 5])))
    assert physical_plan(new_df).splitlines()[1].endswith("Union")
    assert_same_rows(new_df, events_frame(spark, map(play, [1, 2, None])))


def test_window_totals_shuffle_once_and_scale_tasks_with_pane_count(spark, monkeypatch):
    monkeypatch.setattr(trending, "PANES_PER_TASK", 10)
    columns = ["TIMESTAMP_NTZ '2021-01-01' AS pane", "hex(id) AS artist", "1L AS plays"]
    totals_df = trending.compute_window_totals(spark.range(200).selectExpr(*columns))
    assert physical_plan(totals_df).count("Exchange") == 1
    assert (totals_df.rdd.getNumPartitions(), totals_df.count()) == (20, 800)


def test_only_top_n_candidate_artists_are_ranked(spark):
    counts = [(1, "a", 9), (1, "b", 5), (1, "c", 5), (1, "d", 4), (2, "d", 1)]
    counts_df = frames.create_small_df(
        spark, counts, window_start="int", artist="string", plays="bigint"
    )
    assert_same_rows(
        trending.filter_top_candidates(counts_df, 2), [*counts[:3], counts[4]]
    )
    assert_same_rows(
        trending.rank_top_artists(counts_df, 2),
        [(1, 1, "a", 9), (1, 2, "b", 5), (2, 1, "d", 1)],
    )


def test_plays_are_dictionary_encoded_before_shuffle_join_with_catalog(spark, bulky):
    plays = [
        play(ts, location=f"Town {ts}", useragent="Player/1.0") for ts in range(1000)
    ]
    events_df = events_frame(spark, plays)
    songs_df = songs_frame(spark, [make_song()])
    expected = star.build_songplays(events_df, songs_df).collect()
    with without_broadcasts(spark):
        facts_df = star.build_songplays(events_df, songs_df)
        assert (
            "_code" in physical_plan(facts_df).partition("Exchange hashpartitioning")[2]
        )
        assert_same_rows(facts_df, expected)


def test_large_dedup_merge_matches_sql(spark, bulky, awkward_dir):
    assert_matches_sql(
        staging_dedup_merge(spark, awkward_dir), "merged_events", awkward_dir
    )


def test_merge_compares_hashes_before_aggregating_full_rows(spark, bulky):
    events_df = events_frame(spark, map(play, range(4)))
    plan = physical_plan(find_new_rows(events_df, events_df.filter("ts < 2")))
    assert (
        "HashAggregate(keys=[_groupingexpression"
        in plan.partition("partial_max(_stored")[2]
    )


@pytest.mark.parametrize("ts", [1, None])
def test_skewed_day_from_one_input_split_is_written_by_multiple_tasks(
    spark, bulky, warehouse, monkeypatch, ts
):
    monkeypatch.setattr(ledger, "ROWS_PER_TASK", 100)
    events_df = events_frame(
        spark, [play(ts, userid=userid) for userid in range(1200)]
    ).coalesce(1)
    ledger.merge_events(warehouse, events_df, "1")
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_table_files(warehouse, ledger.EVENTS)
    ]
    assert (len(row_counts), sum(row_counts)) == (12, 1200) and max(row_counts) < 200


def test_candidate_duplicates_are_repartitioned_before_aggregation(spark, bulky):
    lengths = [0.0, -0.0, None, float("nan"), 1.5]
    incoming_df = events_frame(
        spark, [play(1, length=length) for length in lengths] * 10
    )
    new_df = find_new_rows(
        incoming_df, events_frame(spark, [play(1, length=1.5), play(2)]), tasks=11
    )
    plan = physical_plan(new_df).partition("BroadcastExchange")[0]
    assert plan.count("Exchange") == plan.count(", 11), REPARTITION_BY_NUM") == 2
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert_same_rows(new_df.select("length"), [(0.0,), (None,), (float("nan"),)])


def test_replayed_large_batch_adds_no_rows(spark, bulky, warehouse, monkeypatch):
    monkeypatch.setattr(ledger, "ROWS_PER_TASK", 10)
    first_batch = [*range(30), 7, None, None]
    second_batch = [*range(20, 50), 40, None]
    for load_id, timestamps in (
        ("1", first_batch),
        ("2", second_batch),
        ("3", first_batch),
    ):
        ledger.merge_events(
            warehouse, events_frame(spark, map(play, timestamps)), load_id
        )
    expected = [(None, "1"), *((ts, "1" if ts < 30 else "2") for ts in range(50))]
    assert_same_rows(
        warehouse.read_loads(ledger.EVENTS).select("ts", "load_id"), expected
    )
