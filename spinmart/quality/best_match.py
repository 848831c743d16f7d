"""A lenient alternative to the fact join that matches each play to at most one song."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    struct,
    transform,
    when,
)

from spinmart import scratch
from spinmart.functions.events import TRACK_KEY, is_play, all_not_null
from spinmart.functions.numbers import is_finite
from spinmart.functions.text import fold
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.sequences import with_nearest_markers

_PLAY_COLUMNS = ("ts", "userid", "sessionid", *TRACK_KEY)
_NORMALIZED_TRACK_KEYS = ("folded_song", "folded_artist")
# A play's match depends on its track, whether it has a finite length, and that length (else 0).
_LOOKUP_KEYS = (*TRACK_KEY, "timed", "seconds")


def best_matches(
    events: DataFrame, songs: DataFrame, hot_key_threshold: int = 64
) -> DataFrame:
    """Return each play that has a timestamp and a user with its best ``songid`` and ``match_kind``.

    Candidates match the play on title and artist, ignoring case and whitespace differences. Exact
    matches rank first; ties are broken by closest duration, then by smallest id.

    Tracks with at least ``hot_key_threshold`` candidates are matched by sorting instead of brute
    force. This affects only performance.
    """
    normalized_cols = {
        name: fold(col(raw_name))
        for name, raw_name in zip(_NORMALIZED_TRACK_KEYS, TRACK_KEY)
    }
    plays = events.filter(is_play() & all_not_null("ts", "userid")).select(
        *_PLAY_COLUMNS, "length"
    )
    plays = plays.withColumns(normalized_cols)
    candidates = scratch.materialize(
        songs.selectExpr(
            "title AS song", "artist_name AS artist", "song_id AS songid", "duration"
        )
        .filter(all_not_null(*TRACK_KEY, "songid"))
        .withColumns(normalized_cols),
        "candidates",
    )
    hot_keys = (
        candidates.groupBy(*_NORMALIZED_TRACK_KEYS)
        .count()
        .filter(col("count") >= hot_key_threshold)
    )
    if hot_keys.isEmpty():
        matched = _match_by_brute_force(plays, candidates)
    else:
        hot_keys = scratch.materialize(hot_keys, "crowded-tracks")
        regular_inputs, hot_inputs = (
            [
                skew_aware_join(df, hot_keys, _NORMALIZED_TRACK_KEYS, how)
                for df in (plays, candidates)
            ]
            for how in ("left_anti", "left_semi")
        )
        matched = _match_by_brute_force(*regular_inputs).unionByName(
            _match_by_sorting(*hot_inputs)
        )
    return matched.selectExpr(
        *_PLAY_COLUMNS, "best.songid", "nvl(best.match_kind, 'none') AS match_kind"
    )


def _match_sort_key(match_kind: Column, distance: Column, songid: Column) -> Column:
    """Build a candidate's sort key. "exact" sorts before "folded", so the smallest key is best."""
    return struct(
        match_kind.alias("match_kind"), distance.alias("off"), songid.alias("songid")
    )


def _match_by_brute_force(plays: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each play's ``best`` match by scoring every candidate, for tracks with few candidates."""

    def score_candidate(candidate: Column) -> Column:
        is_exact = (candidate["song"] == col("song")) & (
            candidate["artist"] == col("artist")
        )
        # `least` skips nulls and treats NaN as greater than infinity.
        distance = least(
            F.abs(candidate["duration"] - col("length")), lit(float("inf"))
        )
        return _match_sort_key(
            when(is_exact, "exact").otherwise("folded"), distance, candidate["songid"]
        )

    candidate_list = collect_list(struct(*TRACK_KEY, "songid", "duration")).alias(
        "listed"
    )
    candidates_by_track = candidates.groupBy(*_NORMALIZED_TRACK_KEYS).agg(
        candidate_list
    )
    joined = skew_aware_join(
        plays,
        candidates_by_track,
        _NORMALIZED_TRACK_KEYS,
        "left",
        spread_by=["userid", "ts"],
    )
    return joined.select(
        *_PLAY_COLUMNS, array_min(transform("listed", score_candidate)).alias("best")
    )


def _match_by_sorting(plays: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add each play's ``best`` match by sorting, for tracks with any number of candidates."""
    has_length = is_finite(col("length"))
    seconds = when(has_length, col("length")).otherwise(0.0)
    plays = plays.withColumns({"timed": has_length, "seconds": seconds})
    lookups = plays.select(*_LOOKUP_KEYS, *_NORMALIZED_TRACK_KEYS).distinct()
    best_matches = scratch.materialize(
        _select_nearest_candidates(lookups, _expand_candidates(candidates)),
        "best-matches",
    )
    return skew_aware_join(plays, best_matches, _LOOKUP_KEYS).select(
        *_PLAY_COLUMNS, "best"
    )


def _expand_candidates(candidates: DataFrame) -> DataFrame:
    """Emit each candidate twice: for lookups with a length and for lookups without one.

    Without a length, all candidates tie on distance. With one, a song that has no finite duration
    is at infinite distance.
    """
    seconds = (
        when(~col("timed"), 0.0)
        .when(is_finite(col("duration")), col("duration"))
        .otherwise(float("inf"))
    )
    exploded = candidates.withColumn("timed", explode(lit([True, False])))
    return exploded.withColumn("seconds", seconds)


def _with_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row over two blocking keys (``pool``): its exact and its normalized track."""

    def build_blocking_key(kind: str, song: str, artist: str) -> Column:
        return expr(
            f"struct('{kind}' AS match_kind, {song} AS song, {artist} AS artist, timed)"
        )

    blocking_keys = array(
        build_blocking_key("exact", *TRACK_KEY),
        build_blocking_key("folded", *_NORMALIZED_TRACK_KEYS),
    )
    return df.withColumn("pool", explode(blocking_keys))


def _select_nearest_candidates(lookups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each lookup by sorting it among its block's candidates, avoiding an all-pairs join."""
    deduped_candidates = (
        _with_blocking_keys(candidates)
        .select("pool", "seconds", struct("seconds", "songid").alias("offer"))
        .groupBy("pool", "seconds")
        .agg(F.min("offer").alias("offer"))
    )
    combined = _with_blocking_keys(lookups).unionByName(
        deduped_candidates, allowMissingColumns=True
    )
    combined = scratch.materialize(combined, "pools")
    with_neighbors = with_nearest_markers(
        combined, ["pool"], "seconds", floor("seconds"), "offer"
    )

    def score_neighbor(side: str) -> Column:
        distance = F.abs(col(f"{side}.seconds") - col("seconds"))
        sort_key = _match_sort_key(
            col("pool.match_kind"), distance, col(f"{side}.songid")
        )
        return when(all_not_null(side), sort_key)

    return (
        with_neighbors.filter(col("offer").isNull())
        .groupBy(*_LOOKUP_KEYS)
        .agg(
            F.min(least(score_neighbor("below"), score_neighbor("above"))).alias("best")
        )
    )
