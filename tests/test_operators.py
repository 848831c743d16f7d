"""Test that skew-aware operators match their plain equivalents and distribute hot keys."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lead,
    levenshtein,
    lit,
    median,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from spinmart.operators.buckets import pair_within_buckets
from spinmart.operators.edit_distance import fuzzy_join
from spinmart.operators.joins import skew_aware_join, find_new_rows
from spinmart.operators.medians import exact_median
from spinmart.operators.ranking import top_per_group, with_global_position
from spinmart.operators.sequences import (
    find_runs,
    with_next_row,
    with_running_total,
    with_nearest_markers,
)
from tests.support import assert_same_rows, physical_plan, settings, without_broadcasts


@pytest.fixture(autouse=True)
def large_input_plans(spark):
    with without_broadcasts(spark):
        yield


@pytest.fixture
def series(spark):
    """Return distinct (key, at, tag) rows, about half with key 0. Sort keys have ties and nulls."""
    rng = random.Random(7)
    rows = {
        (
            rng.choice([0, rng.randrange(30)]),
            rng.randrange(-200, 200),
            rng.choice([None, "a", "b"]),
        )
        for _ in range(600)
    }
    return spark.createDataFrame(list(rows), "key int, at bigint, tag string")


def time_bucket():
    return floor(col("at") / 10)


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(spark, series, how):
    lookup = spark.createDataFrame(
        [(0, "a", 1), (0, "a", 2), (0, None, 3), (4, "b", 4), (99, "a", 5)],
        ["key", "tag", "value"],
    )
    keys = ["key", "tag"]
    joined = skew_aware_join(series, lookup, keys, how)
    expected = series.join(lookup, keys, how)
    assert joined.columns == expected.columns
    assert_same_rows(joined, expected)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_aware_join_distributes_duplicate_rows_across_partitions(spark, hot_key):
    ids = spark.range(0, 64_000, numPartitions=64)
    df = ids.selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS id")
    lookup = spark.range(64_000).withColumn("value", lit(1))
    assert max_partition_fraction(df.join(lookup, "id", "left")) > 0.5
    assert max_partition_fraction(skew_aware_join(df, lookup, ["id"], "left")) < 0.3


def test_aqe_splits_hot_key_on_lookup_side(spark):
    ids = spark.range(0, 64_000, numPartitions=64)
    df = ids.selectExpr("if(id % 2 = 0, 9, id) AS id")
    lookup = ids.selectExpr("md5(string(id)) AS value", "if(id % 2 = 0, 7, id) AS id")
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_skew_thresholds):
        joined = skew_aware_join(df, lookup, ["id"])
        assert len(joined.collect()) == 96_000 and "skew=true" in physical_plan(joined)


def test_split_lookup_salts_hot_keys_on_either_side(spark):
    df = spark.range(0, 40, numPartitions=8).selectExpr(
        "if(id < 8, 7, id) AS id", "1 AS _salt"
    )
    lookup = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 7, id) AS id"
    )
    joined = skew_aware_join(df, lookup, ["id"], split_lookup=True)
    assert_same_rows(joined, df.join(lookup, "id"))
    lookup_skew_only = skew_aware_join(
        spark.range(40), lookup, ["id"], split_lookup=True
    )
    assert max_partition_fraction(lookup_skew_only) < 0.4


def test_find_new_rows_uses_null_safe_equality(series):
    existing = series.filter("at < 0")
    assert_same_rows(
        find_new_rows(series.union(series), existing), series.filter("at >= 0")
    )


def test_with_next_row_matches_lead(series):
    window = Window.partitionBy("key").orderBy("at", "tag")
    expected = series.select("*", lead(struct("at", "tag")).over(window))
    assert_same_rows(
        with_next_row(series, ["key"], ["at", "tag"], time_bucket()), expected
    )


def test_runs_match_brute_force(series):
    tagged = series.groupBy("key", "at").agg(F.max("tag").alias("tag")).dropna()
    expected = []
    for key, rows in itertools.groupby(sorted(tagged.collect()), lambda row: row.key):
        starts = [next(run) for _, run in itertools.groupby(rows, lambda row: row.tag)]
        for run_number, (start, next_start) in enumerate(
            itertools.pairwise([*starts, None]), 1
        ):
            expected.append(
                (key, start.tag, start.at, run_number, next_start and next_start.at)
            )
    assert_same_rows(find_runs(tagged, ["key"], "at", time_bucket(), "tag"), expected)


def test_running_totals_match_plain_window(series):
    key_window = Window.partitionBy("key")
    totals = (
        F.sum("at").over(window)
        for window in (key_window.orderBy("at", "tag"), key_window)
    )
    actual = with_running_total(
        series, ["key"], ["at", "tag"], time_bucket(), col("at")
    )
    assert_same_rows(actual, series.select("*", *totals))


def test_nearest_markers_match_plain_window(series):
    marked = series.withColumn(
        "marker", when(expr("tag = 'a' AND at % 3 = 0"), struct("at"))
    )
    key_window = Window.partitionBy("key")
    expected = marked.select(
        "*",
        F.max("marker").over(key_window.orderBy("at")),
        F.min("marker").over(key_window.orderBy(desc("at"))),
    )
    assert_same_rows(
        with_nearest_markers(marked, ["key"], "at", time_bucket(), "marker"), expected
    )


def test_exact_median_matches_builtin_median(series):
    expected = series.groupBy("key").agg(count("at"), median("at"))
    assert_same_rows(exact_median(series, ["key"], "at", slice_width=7), expected)


def test_top_per_group_applies_partial_limit_before_shuffle(series):
    plan = physical_plan(top_per_group(series, ["key"], ["at"], 3))
    assert plan.index("Exchange") < plan.index("3, Partial")


def test_global_position_matches_row_number(series):
    order = [desc("at"), "key", "tag"]
    expected = series.select("*", row_number().over(Window.orderBy(*order)))
    assert_same_rows(with_global_position(series, order), expected)


def test_skewed_bucket_pairs_are_tiled_across_partitions(spark):
    df = spark.range(130).selectExpr("if(id < 120, -1, id div 2) AS bucket", "id")
    pairs = pair_within_buckets(df, ["bucket"], "id", tile=10)
    small_bucket_pairs = [(n // 2, n, n + 1) for n in range(120, 130, 2)]
    skewed_bucket_pairs = [
        (-1, *pair) for pair in itertools.combinations(range(120), 2)
    ]
    assert_same_rows(pairs, skewed_bucket_pairs + small_bucket_pairs)
    assert max_partition_fraction(pairs) < 0.3


@pytest.mark.parametrize(
    "max_edits, crowded_from", [(1, 200), (2, 200), (3, 200), (1, 3), (2, 3)]
)
def test_fuzzy_join_matches_brute_force(spark, max_edits, crowded_from):
    rng = random.Random(8)
    words = {
        "".join(rng.choices("ab\U0001f3b5", k=rng.randrange(11))) for _ in range(400)
    }
    queries = spark.createDataFrame(
        [(1, word) for word in words], "key int, query string"
    )
    targets = queries.toDF("key", "target")
    pairs = queries.join(targets, "key").withColumn(
        "distance", levenshtein("query", "target")
    )
    actual = fuzzy_join(
        queries, targets, ["key"], "query", "target", max_edits, crowded_from
    )
    assert_same_rows(actual.distinct(), pairs.filter(col("distance") <= max_edits))


def test_fuzzy_join_prunes_candidates_with_common_prefix(spark, monkeypatch):
    title_expr = "'Opus ' || left(md5(string(id)), 10)"
    titles = spark.range(2000).selectExpr("1 AS key", f"{title_expr} AS query")
    # Stub the edit distance to 0 so that every candidate pair is returned.
    monkeypatch.setattr(F, "levenshtein", lambda *_: lit(0))
    candidates = fuzzy_join(
        titles, titles.toDF("key", "target"), ["key"], "query", "target", 2
    )
    assert 2000 <= candidates.count() < 20 * 2000
