"""Tests for the toxicity classifier. The insulting sentences are synthetic test data."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spinmart.frames import create_small_df
from spinmart.llm import jobs, toxicity
from spinmart.llm.sentences import split_sentences
from spinmart.llm.string_kernel import (
    DECAY,
    DEGREE,
    MAX_SKIPPED,
    LandmarkIndex,
    fit_svm,
)
from spinmart.llm.toxicity_model import Scorer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_in_id_order,
    generate_prose,
    make_texts_df,
)
from tests.support import read_rows

INSULTS = ["blockhead", "dimwit", "buffoon"]


def encode_words(words):
    return pa.array([word.encode("utf-32-le") for word in words], pa.large_binary())


def reference_kernel(left, right):
    def subsequences(word):
        padded, weights = f"|{word}|", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if c - a - 2 <= MAX_SKIPPED:
                weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a - 2)
        return weights

    def dot(word_a, word_b):
        return sum(
            weight * subsequences(word_b)[key]
            for key, weight in subsequences(word_a).items()
        )

    return (dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))) ** DEGREE


def fit(spark, examples):
    rows = [(n, *example) for n, example in enumerate(examples)]
    labelled_df = create_small_df(
        spark, rows, doc_id="bigint", text="string", toxic="int"
    )
    return toxicity.fit(labelled_df, labelled_df)


@pytest.fixture(scope="module")
def model(spark):
    clean = [(generate_prose(n, 9), 0) for n in range(600)]
    toxic = [
        (f"{generate_prose(-n, 4)} {INSULTS[n % 3]} {generate_prose(n / 7, 4)}", 1)
        for n in range(1000, 1150)
    ]
    return fit(
        spark, [*clean, *toxic, *toxic[:5], (None, 1), ("", 0), ("dimwit", None)]
    )


def test_kernel_matches_reference():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcé音", k=rng.randint(1, 9))) for _ in range(25)]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:8]] for word in words
    ]
    index = LandmarkIndex(encode_words(words[:8]))
    assert index.kernel(encode_words(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    features = index.kernel(index.words) @ index.whitening()
    assert features @ features.T == pytest.approx(np.array(expected[:8]), abs=1e-3)


def test_svm_finds_maximum_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    weights, bias = fit_svm(points, np.array([-1.0, -1.0, 1.0, 1.0]), cost=1e4)
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_splits_texts_into_sentences_of_normalized_words():
    result = split_sentences(
        pa.array(["A d.i1m-Wit! So b a d\na b", None, "?", "x" * 40])
    )
    words = [word.decode("utf-32-le") for word in result.words.to_pylist()]
    sentences = [
        words[start:end] for start, end in zip(result.starts, result.starts[1:])
    ]
    assert sentences == [
        ["a", "dimwit"],
        ["so", "bad"],
        ["a", "b"],
        ["x" * 32, "x" * 8],
    ]
    assert result.texts.tolist() == [0, 0, 0, 3]


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "DIMWIT",
        "d i m w i t",
        "b.u.f.f.o.o.n",
        "bl0ock-head",
        "blockqhead",
        "bufffoon",
    ]
    texts = [
        f"{generate_prose(n, 5)} {insult} kalo" for n, insult in enumerate(obfuscated)
    ]
    scored_df = toxicity.score(
        make_texts_df(spark, [*texts, generate_prose("new", 12), "wit in head"]), model
    )
    assert collect_in_id_order(scored_df, "predicted") == [1] * len(texts) + [0, 0]


@pytest.mark.parametrize("slots", [1, 7, 1 << 16])
def test_word_cache_does_not_change_scores(model, slots):
    scorer = Scorer(model, slots)
    mixed_texts = [
        f"{generate_prose(n, 30)} {INSULTS[n % 3]} witdim {'é' * n}" for n in range(70)
    ]
    for batch in (mixed_texts[:40], EDGE_CASE_TEXTS, [None], mixed_texts, mixed_texts):
        texts = pa.array(batch, pa.string())
        assert scorer(texts).tolist() == model.score(texts, model.word_margins).tolist()


def test_long_text_is_not_truncated(spark, model):
    long_text = generate_prose("long", 400_000)
    texts_df = make_texts_df(
        spark, [long_text, long_text + ". Dimwit. Buffoon. Blockhead." * 5]
    )
    assert collect_in_id_order(toxicity.score(texts_df, model), "predicted") == [0, 1]


def test_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    texts_df = make_texts_df(spark, [*EDGE_CASE_TEXTS, "dimwit", "dimwit"]).withColumn(
        "score", lit("old")
    )
    scores = collect_in_id_order(toxicity.score(texts_df, model), "score")
    assert scores[:4] == [0.0] * 4 and 0.7 <= scores[-1] == scores[-2] <= 1
    non_toxic_rows = collect_in_id_order(
        toxicity.drop_toxic(texts_df, model), "text", "score"
    )
    assert non_toxic_rows == [(text, "old") for text in EDGE_CASE_TEXTS]
    assert toxicity.score(texts_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "examples", [[], [("kalo mi", 0)], [("kalo mi", 0), ("123", 1)]]
)
def test_flags_nothing_without_training_examples_of_both_classes(spark, examples):
    scored_df = toxicity.score(
        make_texts_df(spark, ["dimwit", None]), fit(spark, examples)
    )
    assert collect_in_id_order(scored_df, "predicted") == [0, 0]


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    predictions = jobs.score_toxicity(spark, large_dir).collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
