"""Test reports against hand-computed results on synthetic rows with ties, nulls and boundaries."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from spinmart.analytics import jobs as analytics
from spinmart.quality import jobs as quality
from tests import datasets
from tests.datasets import DAY, HOUR, LOG_KEYS, NEW_YEAR_MS
from tests.support import assert_same_rows, play, make_song

# New Year's Day of 2021 is a Friday.
MONDAY = NEW_YEAR_MS + 3 * DAY
JANUARY = date(2021, 1, 1)
WEEK_53 = date(2020, 12, 28)
WEEK_1 = date(2021, 1, 4)
CATALOG = [make_song(f"S{n}", f"T{n}", f"N{n}", f"A{n}") for n in range(11)]


def make_play_event(song_index, ts=NEW_YEAR_MS, userid=1, **overrides):
    return play(ts, userid, f"T{song_index}", f"N{song_index}", **overrides)


def make_page_event(page, ts, userid=1, **overrides):
    return play(ts, userid, None, None, page=page, **overrides)


def make_case(events, expected, songs=CATALOG, **tables):
    return {"event_stg": events, "song_stg": songs, **tables}, expected


CASES = {
    # S10 sorts before S2, so S9 ranks eleventh in the first week.
    analytics.weekly_song_chart: make_case(
        [
            *(make_play_event(n, MONDAY - 1) for n in range(11)),
            make_play_event(9, MONDAY),
            make_play_event(9, MONDAY + 14 * DAY),
        ],
        [
            (WEEK_53, rank, f"S{n}", 1, 1, None)
            for rank, n in enumerate([0, 1, 10, *range(2, 9)], 1)
        ]
        + [(WEEK_1, 1, "S9", 1, 1, 11), (date(2021, 1, 18), 1, "S9", 1, 1, None)],
    ),
    analytics.top_artists_by_location: make_case(
        [
            make_play_event(2, location="X"),
            make_play_event(1, location="X"),
            *[make_play_event(1, location="x")] * 2,
            make_play_event(2),
        ],
        [
            ("X", 1, "A1", 1, 0.5, 2 / 3),
            ("X", 2, "A2", 1, 0.5, 2.0),
            ("x", 1, "A1", 2, 1.0, 4 / 3),
        ],
    ),
    analytics.plays_calendar_cube: make_case(
        [make_play_event(1, MONDAY - 1, level=None)] * 2,
        [
            (n, None if n & 4 else 0, None if n & 2 else 23, None, 2, 1)
            for n in range(8)
        ],
    ),
    analytics.artist_monthly_share: make_case(
        [
            *[make_play_event(1)] * 3,
            make_play_event(2),
            make_play_event(2, userid=2),
            make_play_event(2, userid=None),
        ],
        [(JANUARY, "A1", 3, 1, 0.6, 0.375), (JANUARY, "A2", 2, 2, 0.4, 0.625)],
    ),
    analytics.platform_share_monthly: make_case(
        [
            make_play_event(1, useragent=user_agent)
            for user_agent in ("a ( TV ; b) (c)", "(TV)", "(open", "( )", None)
        ],
        [(JANUARY, "TV", 2, 1, 0.4), (JANUARY, "unknown", 3, 1, 0.6)],
    ),
    analytics.catalog_use_by_decade: make_case(
        [play(1)],
        [(2000, 2, 1, 2, 0.5), (-1, 1, 0, 0, 0.0)],
        [
            make_song(year=1999),
            make_song(year=2000),
            make_song("S2", "B", year=2009),
            make_song("S3", "C", year=0),
        ],
    ),
    analytics.artist_map_grid: make_case(
        [play(1)],
        [(-5, 180, 1, 2, 1)],
        [
            make_song(artist_latitude=-0.1, artist_longitude=180.0),
            make_song(artist_latitude=-90.5, artist_longitude=0.0),
            make_song("S2", "B", artist_id="A2", artist_latitude=1.0),
        ],
    ),
    analytics.star_audience_report: make_case(
        [
            play(0, gender="F"),
            play(0),
            play(0, 2, gender="F"),
            make_page_event("Home", 0, 2, gender="M"),
        ],
        [(1970, 1, "F", "free", 1990, 4, 1, 1), (1970, 1, None, "free", 1990, 2, 1, 1)],
        [make_song(year=1999), make_song(year=0, artist_id=None)],
        event_delta=[play(0, 3)],
    ),
    analytics.active_users_rolling: make_case(
        [
            make_page_event("A", NEW_YEAR_MS + day * DAY, userid)
            for day, userid in enumerate([1, *[None] * 5, 2, 2])
        ],
        [
            (JANUARY, 1, 1, 1, 1),
            (date(2021, 1, 7), 1, 2, 2, 1),
            (date(2021, 1, 8), 1, 1, 2, 0),
        ],
    ),
    analytics.user_listening_profile: make_case(
        [
            play(NEW_YEAR_MS - 1, artist="b", length=1.5),
            play(NEW_YEAR_MS, artist="B", length=math.inf),
            *[play(NEW_YEAR_MS + 2 * DAY, artist=None, length=-4.0)] * 2,
        ],
        [(1, 4, 1.5, 2, "B", 3, 2)],
    ),
    analytics.cohort_retention: make_case(
        [
            make_page_event("Home", MONDAY, 1, registration=MONDAY - 1),
            make_page_event("Home", MONDAY, 1, registration=MONDAY),
            make_page_event("Home", NEW_YEAR_MS - 9 * DAY, 2, registration=NEW_YEAR_MS),
            make_page_event("Home", MONDAY, 3),
        ],
        [(WEEK_53, 1, 2, 1, 0.5)],
    ),
    analytics.upgrade_funnel: make_case(
        [
            play(NEW_YEAR_MS),
            make_page_event("Plans", NEW_YEAR_MS + 1),
            make_page_event("UpgradeDone", NEW_YEAR_MS + 2 * HOUR),
        ]
        + [
            play(NEW_YEAR_MS + 2 * HOUR, level="paid"),
            play(NEW_YEAR_MS, 2),
            make_page_event("Plans", NEW_YEAR_MS, 2),
        ],
        [(WEEK_53, 2, 1, 1, 0, 2.0)],
    ),
    analytics.session_summary: make_case(
        [
            make_page_event(None, 5),
            play(5),
            play(5),
            make_page_event("A", 9, iteminsession=2),
            make_page_event("Z", 9),
        ]
        + [play(7, 2)],
        [
            (1, 1, 5, 9, 5, 2, 1, None, "A"),
            (2, 1, 7, 7, 1, 1, 1, "NextSong", "NextSong"),
        ],
    ),
    analytics.song_skip_rates: make_case(
        [
            make_play_event(1, 0),
            make_play_event(1, 0),
            make_play_event(1, 29_999),
            make_play_event(2, 59_999),
            make_play_event(2, 60_000, userid=2),
        ],
        [("T1", "N1", 2, 2, 1, 0.5), ("T2", "N2", 2, 0, 0, None)],
    ),
    analytics.page_transitions: make_case(
        [
            make_page_event("A", 0),
            make_page_event("A", 0),
            make_page_event("A", 1),
            make_page_event("B", 5),
            make_page_event("A", 5),
        ],
        [("A", "A", 2, 2 / 3, 2.5), ("A", "B", 1, 1 / 3, 0.0)],
    ),
    analytics.peak_concurrent_plays: make_case(
        [
            play(NEW_YEAR_MS - 1000, length=1.2),
            *[play(NEW_YEAR_MS + 999, None, length=9.0)] * 2,
        ]
        + [
            play(NEW_YEAR_MS + 1000, length=1.0),
            play(NEW_YEAR_MS + 1000, length=86_400.5),
        ],
        [
            (date(2020, 12, 31), 1, 1, NEW_YEAR_MS - 1000),
            (JANUARY, 2, 2, NEW_YEAR_MS + 999),
        ],
    ),
    analytics.error_rate_hourly: make_case(
        [
            make_page_event("A", NEW_YEAR_MS, status=status)
            for status in (399, 200, 400, None)
        ]
        + [
            make_page_event("A", NEW_YEAR_MS + hours * HOUR, status=500)
            for hours in (24, 49)
            for _ in range(5)
        ],
        [
            (datetime(2021, 1, 1), 3, 1, 1 / 3, None, False),
            (datetime(2021, 1, 2), 5, 5, 1.0, 1 / 3, False),
            (datetime(2021, 1, 3, 1), 5, 5, 1.0, None, False),
        ],
    ),
    quality.primary_key_report: make_case(
        [play(1), play(2, level="paid", gender="F"), play(1, 2), play(2, 2)],
        [("users", "1", 2, "gender,level"), ("songs", "S1", 2, "year")],
        [make_song(), make_song(), make_song(year=0)],
    ),
    quality.star_key_integrity: make_case(
        [play(0), play(0, level="paid"), make_page_event("Home", 1000, 2)],
        [
            ("users", 4, 0, 0, 4, 8, 1),
            ("songs", 4, 2, 0, 0, 2, 0),
            ("artists", 4, 0, 0, 0, 4, 0),
            ("time", 4, 0, 0, 0, 4, 1),
        ],
        [make_song(), make_song(None)],
    ),
    quality.distribution_key_skew: make_case(
        [play(0, 9), play(0, 10)],
        [
            ("songplays", 1, "10", 1, 0.5, 1.0),
            ("songplays", 2, "9", 1, 0.5, 1.0),
            ("songs", 1, None, 1, 0.5, 1.0),
            ("songs", 2, "A1", 1, 0.5, 1.0),
            ("time", 1, "1970", 1, 1.0, 1.0),
        ],
        [make_song(), make_song("S2", "B", artist_id=None)],
    ),
    quality.star_rebuild_diff: make_case(
        [play(0), play(0), play(0, 2)],
        [("songplays", "1", 2, 2, 1, 1), ("time", "1970-01-01", 1, 2, 1, 0)],
        [make_song()],
        event_delta=[play(1000), play(0, 2)],
    ),
    quality.fact_reconciliation_daily: make_case(
        [
            play(NEW_YEAR_MS),
            play(NEW_YEAR_MS, None),
            make_play_event(1),
            make_page_event("Home", NEW_YEAR_MS),
            play(None),
        ],
        [(JANUARY, 4, 3, 1, 1, 1, 1, 2), (None, 1, 1, 0, 1, 0, 0, 0)],
        [make_song(), make_song()],
    ),
    quality.catalog_match_report: make_case(
        [
            play(1),
            play(1, None),
            play(1, song="B"),
            play(1, song="C"),
            play(1, artist="ann"),
        ],
        [
            ("Alpha", "Ann", 2, 1, 2, 1, "repeated"),
            ("B", "Ann", 1, 1, 2, 2, "ambiguous"),
            ("C", "Ann", 1, 1, 0, 0, "unknown_title"),
            ("Alpha", "ann", 1, 1, 0, 0, "unknown_artist"),
        ],
        [make_song(), make_song(None), make_song("S2", "B"), make_song("S3", "B")],
    ),
    quality.songplays_best_match: make_case(
        [play(1, length=5.0), play(2, song=" ALPHA ", length=5.0), play(3, song=None)],
        [
            (1, 1, 1, "Alpha", "Ann", "S1", "exact"),
            (2, 1, 1, " ALPHA ", "Ann", "S2", "folded"),
            (3, 1, 1, None, "Ann", None, "none"),
        ],
        [
            make_song(),
            make_song("S3", "alpha", duration=4.0),
            make_song("S2", "alpha", duration=6.0),
        ],
    ),
    quality.unmatched_title_suggestions: make_case(
        [play(1, song="Alpho"), play(1, song="Alp🎵🎵"), play(1, song="Al"), play(1)],
        [("Alpho", "Ann", 1, "Alpha", 1), ("Alp🎵🎵", "Ann", 1, "Alpha", 2)],
        [make_song(), make_song("S2", "Alphe"), make_song("S3", "Alpho", "Bob")],
    ),
    quality.overlong_text_report: make_case(
        [*[play(1, song="x" * 254 + "🎵")] * 2, play(1, song="é" * 128)],
        [("event_stg", "song", "x" * 254 + "🎵", 258, 255, 2, "x" * 254)],
    ),
    quality.log_arrival_lag: make_case(
        [],
        [(JANUARY, -3, 2, 1, 1), (date(2021, 1, 5), 1, 1, 1, 1)],
        log_paths=[
            {"ordinal": n, "json_path": f"$.{key}"} for n, key in enumerate(LOG_KEYS, 1)
        ],
        log_lines=[
            {
                "file_path": f"day {day}",
                "line_no": line_no,
                "arrived_at": datetime(2021, 1, day),
                "body": f'{{"ts": {MONDAY}, "ignored": {line_no}}}',
            }
            for line_no, day in enumerate([1, 1, 5], 1)
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_job(job, case_dir):
        return job(spark, datasets.write(case_dir, **CASES[job][0])).collect()

    selected_tests = [
        item for item in request.session.items if item.function is test_report
    ]
    case_dirs = {
        test.callspec.params["job"]: tmp_path_factory.mktemp("case")
        for test in selected_tests
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(run_job, job, case_dir)
            for job, case_dir in case_dirs.items()
        }


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report(results, job):
    assert_same_rows(results[job].result(), CASES[job][1])
