"""Tests for SimHash fingerprinting and clustering against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from spinmart.frames import create_small_df
from spinmart.llm import jobs, simhash
from spinmart.llm.covering import (
    GOLAY_23,
    HAMMING_31,
    HAMMING_63,
    AnchorFinder,
    select_cheapest_code,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    min_reachable_ids,
    generate_prose,
    make_texts_df,
)
from tests.support import assert_same_rows, read_rows, without_broadcasts


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(ids, fingerprints, distance=2):
    fingerprints = np.array(fingerprints, np.uint64)
    return min_reachable_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    )


def expected_groups(ids, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    return list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            brute_force_groups(ids, fingerprints),
        )
    )


@pytest.mark.parametrize("code", [GOLAY_23, HAMMING_31, HAMMING_63])
def test_covering_codes_are_perfect(code):
    words = np.random.default_rng(9).integers(-(2**63), 2**63, 3000)
    anchors_per_word = AnchorFinder(code, 0)(pa.array(words))
    assert code.ball_size(0) == 2**code.check_bits
    assert {len(anchors) for anchors in anchors_per_word} == {1}
    assert not code.syndromes(anchors_per_word.flatten().to_numpy()).any()


def test_fingerprint_maps_to_all_anchors_within_radius_plus_distance():
    all_words = np.arange(1 << 23)
    anchors = all_words[GOLAY_23.syndromes(all_words) == 0]
    fingerprints = np.random.default_rng(10).integers(-(2**63), 2**63, 50)
    for word, actual in zip(
        GOLAY_23.fold(fingerprints), AnchorFinder(GOLAY_23, 2)(pa.array(fingerprints))
    ):
        assert (
            sorted(actual.as_py())
            == anchors[np.bitwise_count(anchors ^ word) <= 5].tolist()
        )


def test_larger_corpora_use_codes_with_more_anchors():
    codes = [select_cheapest_code(size, 2) for size in (10**5, 10**9, 10**12)]
    assert codes == [GOLAY_23, HAMMING_31, HAMMING_63]


@pytest.mark.parametrize(
    "code, distance", [(GOLAY_23, 2), (GOLAY_23, 3), (HAMMING_31, 2)]
)
def test_chained_and_dense_clusters_match_brute_force(spark, code, distance):
    rng, fingerprints = random.Random(distance), []
    for _ in range(12):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(9) for _ in range(100)] + [
        fingerprints[40]
    ] * 200
    ids = rng.sample(range(-500, 500), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, zip(ids, signed), doc_id="bigint", fingerprint="bigint"
    )
    with without_broadcasts(spark):
        result_df = simhash.cluster_fingerprints(
            fingerprints_df, distance, code, strip_size=30
        )
        assert_same_rows(
            result_df,
            list(zip(ids, signed, brute_force_groups(ids, fingerprints, distance))),
        )


def test_edge_case_and_long_texts_match_reference(spark):
    long_text = generate_prose(1, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a b c d",
        long_text,
        f"{long_text} more",
    ]
    result_df = simhash.find_near_duplicates(
        make_texts_df(spark, texts).withColumn("fingerprint", lit(1))
    )
    assert_same_rows(result_df, expected_groups(range(len(texts)), texts))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(2, 5000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, "x"),
        (8, None),
        (7, ""),
    ]
    documents_df = create_small_df(spark, rows, doc_id="bigint", text="string")
    documents_df = documents_df.withColumns(
        {"component_id": lit("c"), "_place": lit("p")}
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_in_id_order(deduplicated_df, "doc_id", "component_id", "_place") == [
        (3, "c", "p"),
        (7, "c", "p"),
    ]
    assert simhash.drop_near_duplicates(documents_df.limit(0)).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *((row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents"))
    )
    assert_same_rows(
        jobs.group_near_copies(spark, sample_dir), expected_groups(ids, texts)
    )
