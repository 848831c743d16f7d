"""Test the ML jobs' deterministic output columns and their accuracy on held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spinmart.functions.timestamps import epoch_ms
from spinmart.models import (
    churn,
    jobs,
    recommendations,
    release_years,
    segments,
    unusual_accounts,
)
from spinmart.sources.dataset import Dataset
from tests.datasets import DAY, HOUR, MINUTE, NEW_YEAR_MS
from tests.support import (
    assert_same_rows,
    read_non_null_plays,
    events_frame,
    play,
    read_rows,
)

CUTOFF_MS = epoch_ms(jobs.CHURN_CUTOFF)
START_MS = epoch_ms(jobs.FORECAST_START)


def tracks_by_user(data_dir, table="event_stg"):
    history = defaultdict(set)
    for userid, *track in read_non_null_plays(
        data_dir, "userid", "song", "artist", table=table
    ):
        history[userid].add(tuple(track))
    return history


def validate_recommendations(rows, history):
    """Assert that recommendations are complete, unplayed and ranked; return the tracks by user."""
    recs_by_user = defaultdict(list)
    all_tracks = set().union(*history.values())
    for row in sorted(rows):
        recs_by_user[row.userid].append(row)
    assert recs_by_user.keys() <= history.keys()
    for userid, played in history.items():
        recs, num_unplayed = recs_by_user[userid], len(all_tracks) - len(played)
        assert [row.place for row in recs] == list(range(1, min(10, num_unplayed) + 1))
        assert len({row[2:4] for row in recs} - played) == len(recs)
        scores = [row.score for row in recs]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return {userid: {row[2:4] for row in recs} for userid, recs in recs_by_user.items()}


def test_every_listener_gets_a_full_list_of_unplayed_songs(spark, data_dir):
    validate_recommendations(
        jobs.song_recommendations(spark, data_dir).collect(), tracks_by_user(data_dir)
    )


def test_recommendations_are_complete_when_unplayed_songs_rank_low(spark):
    history = {1: range(60), 2: range(57), 3: range(45), 4: range(1)}
    events = [
        play(None, userid, f"Song {n}")
        for userid, songs in history.items()
        for n in songs
    ]
    rows = recommendations.recommend(events_frame(spark, events)).collect()
    validate_recommendations(
        rows, {u: {(f"Song {n}", "Ann") for n in songs} for u, songs in history.items()}
    )


def test_personalized_recommendations_rank_above_popularity_fallback(spark):
    events = [
        play(None, userid, f"Hit {n}", "Star")
        for userid in range(10)
        for n in range(20)
    ]
    events += [play(None, 20, f"Rare {n}", "Niche") for n in range(5)]
    events += [play(None, 21, f"Rare {n}", "Niche") for n in range(2)]
    rows = (
        recommendations.recommend(events_frame(spark, events))
        .filter("userid = 21")
        .collect()
    )
    assert [row.artist for row in sorted(rows)] == ["Niche"] * 3 + ["Star"] * 7


def test_recommendations_beat_popularity_baseline_on_next_batch(spark, sample_dir):
    history = tracks_by_user(sample_dir)
    holdout = tracks_by_user(sample_dir, "event_delta")
    recs_by_user = validate_recommendations(
        jobs.song_recommendations(spark, sample_dir).collect(), history
    )
    listener_counts = Counter(track for tracks in history.values() for track in tracks)
    ranked_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    hits = baseline_hits = 0
    for userid, played in history.items():
        baseline_recs = [track for track in ranked_tracks if track not in played][:10]
        hits += bool(holdout[userid] & recs_by_user[userid])
        baseline_hits += bool(holdout[userid] & set(baseline_recs))
    assert hits >= 1.4 * baseline_hits


def test_churn_labels_match_reference(spark, data_dir):
    known_users = {
        row["userid"]
        for row in read_rows(data_dir, "event_stg")
        if None not in (row["userid"], row["ts"]) and row["ts"] < CUTOFF_MS
    }
    plays = read_non_null_plays(data_dir, "userid", "ts")
    prior_plays = Counter(userid for userid, ts in plays if ts < CUTOFF_MS)
    retained = {userid for userid, ts in plays if 0 <= ts - CUTOFF_MS < 28 * DAY}
    rows = jobs.churn_scores(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(u, prior_plays[u], u not in retained) for u in known_users],
    )
    assert all(0 <= row.risk <= 1 for row in rows)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_churn_risk_meets_minimum_auc(spark, request, folder):
    rows = jobs.churn_scores(spark, request.getfixturevalue(folder)).collect()
    churned, retained = (
        np.array([r.risk for r in rows if r.churned == label])
        for label in (True, False)
    )
    area_under_curve = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert area_under_curve >= 0.72


def test_churn_risk_has_no_leakage_from_post_cutoff_events(spark, sample_dir):
    events = Dataset(spark, sample_dir).events()
    full_scores, pre_cutoff_scores = (
        churn.predict_churn_risk(df, jobs.CHURN_CUTOFF).select("userid", "risk")
        for df in (events, events.filter(col("ts") < CUTOFF_MS).repartition(5))
    )
    assert_same_rows(pre_cutoff_scores, full_scores)


def test_churn_risk_grows_with_inactivity_but_not_with_invalid_timestamps(spark):
    last_seen = {userid: CUTOFF_MS - (userid + 30) * DAY for userid in range(300)}
    events = [play(ts, userid) for userid, ts in last_seen.items()]
    events += [play(CUTOFF_MS - DAY, userid) for userid in range(150)]
    events += [play(0, 1000), play(-(10**12), 1001)]
    predictions = churn.predict_churn_risk(
        events_frame(spark, events), jobs.CHURN_CUTOFF
    )
    risk = dict(predictions.select("userid", "risk").collect())
    assert risk[160] < risk[200] < risk[290] and risk[1000] == risk[1001]


def test_listener_features_match_reference(spark, data_dir):
    plays_by_user = defaultdict(list)
    for row in read_rows(data_dir, "event_stg"):
        if row["page"] == "NextSong" and row["userid"] is not None:
            plays_by_user[row["userid"]].append(row)
    expected = [
        (
            userid,
            math.log(len(plays)),
            len({row["artist"] for row in plays} - {None}) / len(plays),
            sum(row["level"] == "paid" for row in plays) / len(plays),
        )
        for userid, plays in plays_by_user.items()
    ]
    rows = jobs.listener_segments(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.segment for row in rows} <= set(range(5))


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, sample_dir):
    table = np.array(jobs.listener_segments(spark, sample_dir).collect())
    points = (table[:, 1:4] - table[:, 1:4].mean(axis=0)) / table[:, 1:4].std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    assert compute_inertia(table[:, 4]) <= 1.15 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(100)
    )


@pytest.mark.parametrize(
    "plays_by_user", [[1], [3, 3, 3], [1, 2]], ids=["one", "alike", "two"]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, plays_by_user):
    events = [
        play(n, userid)
        for userid, count in enumerate(plays_by_user)
        for n in range(count)
    ]
    rows = segments.segment_listeners(events_frame(spark, events)).collect()
    assert len(rows) == len(plays_by_user)
    assert len({row.segment for row in rows}) == len(set(plays_by_user))


def hourly_play_counts(data_dir, table, first_hour):
    plays = read_non_null_plays(data_dir, "ts", table=table)
    counts = Counter((ts - START_MS) // HOUR for (ts,) in plays)
    return np.array([counts[first_hour + hour] for hour in range(168)])


def test_forecast_covers_the_week(spark, data_dir):
    rows = sorted(jobs.hourly_plays_forecast(spark, data_dir).collect())
    hours = [jobs.FORECAST_START + timedelta(hours=hour) for hour in range(168)]
    assert [row[:2] for row in rows] == list(
        zip(hours, hourly_play_counts(data_dir, "event_stg", -168))
    )
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, large_dir):
    rows = sorted(jobs.hourly_plays_forecast(spark, large_dir).collect())
    last_week, forecast = np.array([row[1:] for row in rows]).T
    actual = hourly_play_counts(large_dir, "event_delta", 0)
    predictions = (forecast, last_week, last_week.mean())
    rmses = [np.sqrt(((prediction - actual) ** 2).mean()) for prediction in predictions]
    assert rmses[0] <= 0.9 * min(rmses[1:])


def known_years(data_dir):
    return [
        row["year"] for row in read_rows(data_dir, "song_stg") if (row["year"] or 0) > 0
    ]


def test_every_new_song_gets_a_year_within_the_known_range(spark, data_dir):
    excluded_ids = {row["song_id"] for row in read_rows(data_dir, "song_stg")} | {None}
    stated_years = Counter()
    for row in read_rows(data_dir, "song_delta"):
        if row["song_id"] not in excluded_ids:
            stated_years[row["song_id"]] = max(
                stated_years[row["song_id"]], row["year"] or 0
            )
    rows = jobs.song_year_estimates(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(s, year or None) for s, year in stated_years.items()],
    )
    years = known_years(data_dir)
    assert all(min(years) <= row.estimated_year <= max(years) for row in rows)


def test_year_estimates_beat_median_baseline(spark, sample_dir):
    labeled = (
        jobs.song_year_estimates(spark, sample_dir)
        .filter("stated_year IS NOT NULL")
        .collect()
    )
    median = statistics.median(known_years(sample_dir))
    error = sum(abs(row.estimated_year - row.stated_year) for row in labeled)
    assert error <= 0.4 * sum(abs(median - row.stated_year) for row in labeled)


def test_year_estimates_ignore_incoming_years_and_require_training_labels(
    spark, awkward_dir
):
    data = Dataset(spark, awkward_dir)

    def collect_estimates(catalog, new_songs):
        return (
            release_years.estimate_years(catalog, new_songs)
            .drop("stated_year")
            .collect()
        )

    relabeled = data.new_songs().withColumn("year", lit(1234))
    assert_same_rows(
        collect_estimates(data.songs(), relabeled),
        collect_estimates(data.songs(), data.new_songs()),
    )
    unlabeled = data.songs().withColumn("year", lit(0))
    assert {row.estimated_year for row in collect_estimates(unlabeled, relabeled)} == {
        None
    }


def test_every_listener_gets_a_finite_anomaly_score(spark, data_dir):
    rows = jobs.unusual_account_scores(spark, data_dir).collect()
    play_counts = Counter(
        userid for userid, _ in read_non_null_plays(data_dir, "userid", "ts")
    )
    assert_same_rows([(row.userid, row.plays) for row in rows], play_counts.items())
    assert all(0 <= row.score < math.inf for row in rows)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_sample_shared_account_is_flagged_with_few_false_positives(
    spark, request, folder
):
    rows = jobs.unusual_account_scores(spark, request.getfixturevalue(folder)).collect()
    assert max(rows, key=lambda row: row.plays).is_unusual
    assert sum(row.is_unusual for row in rows) <= 0.01 * len(rows)


def test_injected_shared_and_bot_accounts_are_flagged(spark, sample_dir):
    rng = random.Random(5)
    bot_userid = -1
    shared_userid = -2
    injected = [play(NEW_YEAR_MS + 3 * MINUTE * n, bot_userid) for n in range(400)]
    for person in range(6):
        device = {
            "sessionid": person,
            "location": f"Town {person}",
            "useragent": f"App {person}",
        }
        for n in range(30):
            title = f"Song {rng.random()}"
            injected.append(
                play(NEW_YEAR_MS + 4 * MINUTE * n, shared_userid, title, **device)
            )
    events = (
        Dataset(spark, sample_dir).events().unionByName(events_frame(spark, injected))
    )
    rows = unusual_accounts.score_accounts(events).collect()
    flagged = {row.userid: row.main_signal for row in rows if row.is_unusual}
    assert bot_userid in flagged and flagged[shared_userid] == "parallel_share"
    assert len(flagged) <= 2 + 0.02 * len(rows)
