"""Tests for Lempel-Ziv phrase fingerprints."""

import pytest
from pyspark.sql.functions import col, lit

from spinmart.frames import create_small_df
from spinmart.llm.phrases import (
    dictionary_phrases,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_prose,
    make_texts_df,
)


def compute_similarities(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_small_df(spark, rows, doc_id="int", one="string", other="string")
    fingerprints_df = with_fingerprints(pairs_df, {"one": "a", "other": "b"})
    return collect_in_id_order(
        fingerprints_df, fingerprint_similarity(col("a"), col("b"))
    )


def test_parses_shortest_unseen_phrases():
    assert dictionary_phrases("aaabbabaab") == {"a", "aa", "b", "ba", "baa"}
    assert dictionary_phrases("🎵🎵🎵") == {"🎵", "🎵🎵"}


def test_similarity_approximates_jaccard_index_of_phrase_sets(spark):
    text = generate_prose(1, 3000)
    variants = [
        text[:offset] + generate_prose(2, 3000, "bb")[offset:]
        for offset in range(0, 20_000, 2500)
    ]
    pairs = [
        (text, variant) for variant in (*variants, generate_prose(3, 3000), text[:300])
    ]
    for pair, estimate in zip(pairs, compute_similarities(spark, pairs)):
        left, right = map(dictionary_phrases, pair)
        assert estimate == pytest.approx(len(left & right) / len(left | right), abs=0.1)


def test_identical_texts_score_one_and_null_equals_empty(spark):
    pairs = [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, ""), ("", "x"), ("x", "y")]
    assert compute_similarities(spark, pairs) == [1.0] * (len(EDGE_CASE_TEXTS) + 1) + [
        0.0,
        0.0,
    ]


def test_long_text_is_not_truncated(spark):
    long_text = generate_prose(4, 400_000)
    assert (
        0.5
        < compute_similarities(
            spark, [(long_text, long_text + generate_prose(5, 100_000, "cc"))]
        )[0]
        < 0.95
    )


def test_fingerprints_overwrite_colliding_columns_and_have_fixed_size(spark):
    texts_df = make_texts_df(spark, EDGE_CASE_TEXTS * 2).withColumn("print", lit(1))
    fingerprints = collect_in_id_order(
        with_fingerprints(texts_df, {"text": "print"}, bins=64), "print"
    )
    assert {len(fp) for fp in fingerprints} == {128} and fingerprints == fingerprints[
        : len(EDGE_CASE_TEXTS)
    ] * 2
    assert with_fingerprints(texts_df.limit(0), {"text": "print"}).collect() == []
