"""Test that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from spinmart.analytics import jobs, sketches
from tests.datasets import DAY, FIRST_MS, LAST_MS, NEW_YEAR_MS
from tests.support import (
    assert_same_rows,
    read_non_null_plays,
    events_frame,
    play,
    read_rows,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def period_keys(ts):
    return (datetime(1970, 1, 1) + timedelta(milliseconds=ts)).isoformat()[:7], "all"


def test_listener_estimates_are_within_error_bounds(spark, data_dir):
    play_counts = Counter()
    listeners = defaultdict(set)
    for artist, userid, ts in read_non_null_plays(data_dir, "artist", "userid", "ts"):
        for period in period_keys(ts) if FIRST_MS <= ts <= LAST_MS else ():
            play_counts[artist, period] += 1
            listeners[artist, period].add(userid)
    rows = jobs.approx_artist_listeners(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, count) for key, count in play_counts.items()]
    )
    for row in rows:
        exact_count = len(listeners[row.artist, row.period])
        assert abs(row.listeners - exact_count) <= max(0.05 * exact_count, 1)


def test_sketches_merge_across_loads_without_double_counting_listeners(
    spark, warehouse
):
    first_batch = [play(NEW_YEAR_MS - DAY, userid) for userid in range(20)]
    second_batch = [
        play(ts, userid)
        for userid in range(10, 30)
        for ts in (NEW_YEAR_MS - DAY, NEW_YEAR_MS)
    ]
    for load_id, events in (
        ("a", first_batch),
        ("b", second_batch),
        ("b", second_batch),
    ):
        sketches.store_audience_sketches(
            warehouse, events_frame(spark, events), load_id
        )
    assert_same_rows(
        sketches.estimate_artist_audience(warehouse.read(sketches.AUDIENCE_SKETCHES)),
        [
            ("Ann", "2020-12", 40, 30),
            ("Ann", "2021-01", 20, 20),
            ("Ann", "all", 60, 30),
        ],
    )


def test_session_percentiles_are_within_rank_error_bounds(spark, data_dir):
    timestamps_by_session = defaultdict(list)
    durations = defaultdict(list)
    for row in read_rows(data_dir, "event_stg"):
        *session_key, ts = row["userid"], row["sessionid"], row["ts"]
        if None not in (*session_key, ts) and FIRST_MS <= ts <= LAST_MS:
            timestamps_by_session[tuple(session_key)].append(ts)
    for timestamps in timestamps_by_session.values():
        for period in period_keys(min(timestamps)):
            durations[period].append(max(timestamps) - min(timestamps))
    rows = jobs.approx_session_quantiles(spark, data_dir).collect()
    expected = [
        (period, pct, len(durations[period]))
        for period in durations
        for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for period, pct, count, duration in rows:
        sorted_durations = sorted(durations[period])
        ranks = range(
            bisect_left(sorted_durations, duration) + 1,
            bisect_right(sorted_durations, duration) + 1,
        )
        assert any(abs(rank - count * pct / 100) <= 0.005 * count + 1 for rank in ranks)


def test_heavy_hitter_songs_are_within_error_bounds(spark, data_dir):
    play_counts = Counter(read_non_null_plays(data_dir, "song", "artist"))
    total = play_counts.total()
    rows = jobs.approx_heavy_songs(spark, data_dir).collect()
    assert {track for track, n in play_counts.items() if n > total / 500} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_plays == total
        assert play_counts[row[:2]] >= total / 1000
        assert abs(row.plays - play_counts[row[:2]]) <= total / 1000
