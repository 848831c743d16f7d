"""Edit-distance join that avoids comparing all pairs of strings.

Split a string into k + 1 segments. Since k edits affect at most k of them, any string within k
edits contains one segment unchanged, near its original position. An equi-join on segments therefore
finds every match, and the distance is computed only for those candidates. See Li et al.,
"Pass-Join", 2011.

Many strings may share a segment, as numbered titles do. Removing the shared segment from two
matching strings preserves their distance, so hot buckets are split recursively on the remainders.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, xxhash64

from spinmart import scratch
from spinmart.frames import union_all
from spinmart.operators.joins import skew_aware_join


def fuzzy_join(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    query_col: str,
    target_col: str,
    max_edits: int,
    split_threshold: int = 200,
) -> DataFrame:
    """Join on ``keys`` where ``query_col`` and ``target_col`` are within ``max_edits`` edits.

    The result has the columns of both sides and ``distance``, counted in code points. A pair
    appears once per matching segment, so callers must aggregate or deduplicate. A bucket is split
    if it has at least ``split_threshold`` rows on both sides, which affects only performance.
    """
    initial_bucket = {"_bucket": xxhash64(*keys)}
    pairs = _generate_candidates(
        queries.withColumns({**initial_bucket, "_rest": col(query_col)}),
        targets.withColumns({**initial_bucket, "_rest": col(target_col)}),
        keys,
        max_edits,
        split_threshold,
    )
    with_distance = pairs.withColumn(
        "distance", levenshtein(query_col, target_col, max_edits)
    )
    return with_distance.filter(col("distance") >= 0)


def _generate_candidates(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    split_threshold: int,
) -> DataFrame:
    """Pair rows in the same ``_bucket`` whose ``_rest`` strings share a segment."""
    num_segments = max_edits + 1
    queries = _bucket_by_segment(queries, num_segments, _get_probe_positions(max_edits))
    targets = _bucket_by_segment(
        targets, num_segments, [(segment, 0, 0) for segment in range(num_segments)]
    )

    def join_on_bucket(query_df: DataFrame, target_df: DataFrame) -> DataFrame:
        sides = (side.drop("_rest") for side in (query_df, target_df))
        return skew_aware_join(*sides, [*keys, "_bucket"]).drop("_bucket")

    def find_hot_buckets(side: DataFrame) -> DataFrame:
        return (
            side.groupBy("_bucket")
            .count()
            .filter(col("count") >= split_threshold)
            .drop("count")
        )

    # Remainders of at most k code points all match each other, so splitting them prunes nothing.
    hot_buckets = find_hot_buckets(targets.filter(F.length("_rest") > max_edits))
    hot_buckets = scratch.materialize(hot_buckets, "crowded-pieces")
    if not hot_buckets.isEmpty():
        hot_queries = skew_aware_join(queries, hot_buckets, ["_bucket"], "left_semi")
        hot_buckets = scratch.materialize(
            find_hot_buckets(hot_queries), "crowded-pieces"
        )
    if hot_buckets.isEmpty():
        return join_on_bucket(queries, targets)

    regular_sides, hot_sides = (
        [
            skew_aware_join(side, hot_buckets, ["_bucket"], how)
            for side in (queries, targets)
        ]
        for how in ("left_anti", "left_semi")
    )
    hot_sides = [scratch.materialize(side.distinct(), "rests") for side in hot_sides]
    return union_all(
        [
            join_on_bucket(*regular_sides),
            _generate_candidates(*hot_sides, keys, max_edits, split_threshold),
        ]
    )


def _get_probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """Return each (segment, length_delta, shift) at which a query may contain a target's segment.

    For any match, some segment n has at most n edits before it and at most k - n after it. This
    bounds its shift relative to both the start and the end of the string.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (segment, length_delta, shift)
        for segment in range(max_edits + 1)
        for length_delta in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(shift + length_delta) <= max_edits - segment
    ]


def _bucket_by_segment(
    df: DataFrame, num_segments: int, positions: Iterable[tuple[int, int, int]]
) -> DataFrame:
    """Emit one row per position, removing a segment from ``_rest`` and hashing it into ``_bucket``.

    A position is (segment, length_delta, shift). Segment boundaries are computed for a string that
    is ``length_delta`` longer, then offset by ``shift``.
    """
    structs_sql = ", ".join(
        f"struct({segment}, {length_delta}, {shift})"
        for segment, length_delta, shift in positions
    )
    length = "(length(_rest) + _growth)"
    start, end = (
        f"int({length} * (_piece + {n}L) div {num_segments} + _shift)" for n in (0, 1)
    )
    updates = {
        "_bucket": f"xxhash64(_bucket, {length}, _piece, substr(left(_rest, {end}), {start} + 1))",
        "_rest": f"left(_rest, {start}) || substr(_rest, {end} + 1)",
    }
    return (
        df.selectExpr("*", f"inline(array({structs_sql})) AS (_piece, _growth, _shift)")
        .filter(f"{length} >= 0 AND {start} >= 0 AND {end} <= length(_rest)")
        .withColumns({name: expr(sql) for name, sql in updates.items()})
        .select(*df.columns)
    )
