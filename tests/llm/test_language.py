"""Tests for language identification by cross-parsing."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spinmart.frames import create_small_df
from spinmart.llm import jobs, language
from spinmart.llm.sampling import sample_per_label
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_in_id_order,
    generate_prose,
    make_texts_df,
)
from tests.support import read_rows, without_broadcasts


def examples_frame(spark, examples):
    return create_small_df(spark, examples, text="string", lang="string")


@pytest.fixture(scope="module")
def model(spark):
    example_counts = {"aa": 300, "bb": 30, "cc": 3}
    examples = [
        (generate_prose(n, 80, lang), lang)
        for lang, count in example_counts.items()
        for n in range(count)
    ]
    return language.fit(
        examples_frame(spark, [*examples, (None, "dd"), ("12", "ee"), ("x", None)])
    )


def reference_phrase_count(text, sample):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@pytest.mark.parametrize("sample_size", [0, 1, 7, 400])
def test_automaton_finds_longest_matches(sample_size):
    rng = random.Random(sample_size)
    sample = bytes(rng.choices(b"abc", k=sample_size))
    texts = [bytes(rng.choices(b"aaabbbcd", k=60)) for _ in range(50)]
    byte_matrix = np.array([list(text + bytes(5)) for text in texts], np.uint8).T
    counts = language.CrossParser(sample).count_phrases(byte_matrix)
    assert counts.tolist() == [reference_phrase_count(text, sample) for text in texts]


def test_detects_languages_despite_class_imbalance(spark, model):
    cases = [
        (generate_prose(f"new {n}", 12, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    result_df = language.detect_language(
        make_texts_df(spark, [text for text, _ in cases]), model
    )
    assert list(model.samples) == list(SYLLABLES)
    assert collect_in_id_order(result_df, "lang_pred") == [lang for _, lang in cases]


def test_long_text_is_not_truncated(spark, model):
    text = generate_prose(1, 100_000, "bb") + generate_prose(2, 400_000, "cc")
    assert (
        language.detect_language(make_texts_df(spark, [text]), model).first().lang_pred
        == "cc"
    )


def test_handles_edge_cases_duplicates_and_column_collisions(spark, model):
    texts_df = make_texts_df(spark, EDGE_CASE_TEXTS * 2).withColumn("score", lit("old"))
    predictions = collect_in_id_order(
        language.detect_language(texts_df, model), "lang_pred", "score"
    )
    assert predictions == predictions[: len(EDGE_CASE_TEXTS)] * 2
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    assert language.detect_language(texts_df.limit(0), model).collect() == []


def test_filter_keeps_only_known_languages(spark, model):
    valid_texts = [
        generate_prose(7, 30),
        generate_prose(8, 30, "bb") + generate_prose(8, 30, "cc"),
    ]
    texts_df = make_texts_df(
        spark, [*valid_texts, None, "12 34", "音楽 " * 200]
    ).withColumn("score", lit(-1))
    result_df = language.filter_by_language_score(texts_df, model)
    assert collect_in_id_order(result_df, "text", "score") == [
        (text, -1) for text in valid_texts
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = language.fit(
        examples_frame(spark, [("same text", "zz"), ("same text", "yy")])
    )
    assert language.detect_language(make_texts_df(spark, ["same"]), tied_model).first()[
        2:
    ] == ("yy", 0.5)


def test_empty_model_predicts_undetermined(spark):
    empty_model = language.fit(examples_frame(spark, []))
    assert language.detect_language(
        make_texts_df(spark, ["text"]), empty_model
    ).first()[2:] == ("und", 0)


def test_samples_are_bounded_and_deduplicated(spark):
    rows = [("hot", "copy")] * 500
    rows += [(label, f"{n:010}") for label in ("hot", "b") for n in range(99)]
    texts_df = create_small_df(spark, rows, label="string", text="string")
    sampled_rows = sample_per_label(texts_df, max_texts=20, max_chars=155).collect()
    assert 30 <= len(sampled_rows) == len(set(sampled_rows)) <= 31
    with without_broadcasts(spark):
        assert set(sample_per_label(texts_df.repartition(3), 20, 155).collect()) == set(
            sampled_rows
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = jobs.identify_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
