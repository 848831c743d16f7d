"""Tests for URL rules, word segmentation and naive Bayes scoring. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from spinmart.frames import create_small_df
from spinmart.llm import jobs, urls
from spinmart.llm.segmentation import segment_words, segment
from tests.llm.support import run_sql_on_pages
from tests.support import assert_same_rows, without_broadcasts

BENIGN_WORDS = "garden news city library daily science river school".split()
SPAM_WORDS = "lucky bonus spin cash mega win".split()


def lexicon_frame(spark, words=(*BENIGN_WORDS, *SPAM_WORDS, "roads")):
    return create_small_df(
        spark, [(word, 50) for word in words], word="string", count="bigint"
    )


def rules_frame(spark, rules=jobs.URL_RULES):
    return create_small_df(spark, rules, verdict="string", host="string", path="string")


def urls_frame(spark, page_urls):
    return create_small_df(spark, enumerate(page_urls), page_id="bigint", url="string")


def all_segmentations(name):
    if not name:
        yield []
    for end in range(1, len(name) + 1):
        yield from ([name[:end], *rest] for rest in all_segmentations(name[end:]))


def test_viterbi_finds_most_likely_segmentation():
    rng = random.Random(3)
    word_probs = {
        "".join(rng.choices("abc", k=rng.randint(1, 3))): rng.random() / 9
        for _ in range(9)
    }

    def compute_likelihood(words):
        return math.prod(
            max(word_probs.get(w, 0), 1e-3 * 0.1 ** (len(w) - 1)) for w in words
        )

    for _ in range(150):
        name = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        words = segment_words(name, word_probs, 1e-3)
        assert "".join(words) == name
        assert math.isclose(
            compute_likelihood(words),
            max(map(compute_likelihood, all_segmentations(name))),
        )


def test_segments_names_using_lexicon(spark):
    expected = {
        "dailygardennews": ["daily", "garden", "news"],
        "megacasinoqqzx": ["mega", "casino", "qqzx"],
        "roads": ["roads"],
        "q" * 300 + "city": ["q" * 300, "city"],
    }
    names_df = create_small_df(
        spark, [[name] for name in (*expected, "roads", "", None)], name="string"
    )
    assert (
        dict(segment(names_df, lexicon_frame(spark), ["casino", "ads"]).collect())
        == expected
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "ws://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "ftp://net/fr/a": ("net", "/fr/a", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://example.com?u=http://b.net/es/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.org/" + "ab" * 5000: ("a.org", "/" + "ab" * 5000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_df = urls_frame(spark, [*cases, *cases])
    colliding_df = urls_df.withColumns(
        {"host": lit(1), "place": lit(2), "_place": lit(3)}
    )
    with without_broadcasts(spark):
        classified = urls.classify_urls(
            colliding_df, rules_frame(spark), lexicon_frame(spark)
        )
        classified = classified.orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in classified] == [
        *cases.values()
    ] * 2
    assert {(row.place, row["_place"]) for row in classified} == {(2, 3)}


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [("allow", "a.org", "/"), ("block", "org", "/ab"), (None, "org", "/abc")]
    parsed_urls_df = create_small_df(
        spark, [(1, "a.org", "/abc")], place="int", host="string", path="string"
    )
    assert_same_rows(
        urls.match_rules(parsed_urls_df, rules_frame(spark, rules)),
        [(1, "org/ab", "block")],
    )


def test_unseen_host_scores_match_naive_bayes(spark):
    rng = random.Random(4)
    labels = {
        tuple(rng.sample(words, 3)): words is SPAM_WORDS
        for words in [BENIGN_WORDS, BENIGN_WORDS, SPAM_WORDS] * 30
    }
    url_by_words = {words: f"http://{''.join(words)}" for words in labels}
    training = list(labels)[:50]
    held_out = list(labels)[50:]
    labelled_rows = [(url_by_words[words], labels[words]) for words in training]
    examples_df = create_small_df(spark, labelled_rows, url="string", blocked="boolean")
    urls_df = urls_frame(spark, map(url_by_words.get, held_out))
    classified_df = urls.classify_urls(
        urls_df, rules_frame(spark, []), lexicon_frame(spark), examples_df
    )

    def joint_score(words, blocked):
        class_examples = [example for example in training if labels[example] == blocked]
        counts = Counter(word for example in class_examples for word in example)
        smoothed_total = counts.total() + 0.1 * len({*BENIGN_WORDS, *SPAM_WORDS})
        return (len(class_examples) + 1) * math.prod(
            (counts[word] + 0.1) / smoothed_total for word in words
        )

    for words, row in zip(
        held_out, classified_df.orderBy("page_id").collect(), strict=True
    ):
        assert row.verdict == ("block" if labels[words] else "allow")
        assert row.block_score == pytest.approx(
            1 / (1 + joint_score(words, False) / joint_score(words, True))
        )


def test_empty_input_returns_no_rows(spark):
    classified_df = urls.classify_urls(
        urls_frame(spark, []), rules_frame(spark), lexicon_frame(spark, [])
    )
    assert classified_df.collect() == []


def test_sample_pages_match_sql_and_hosts_with_blocked_words_score_high(
    spark, sample_dir
):
    classified_rows = jobs.judge_page_urls(spark, sample_dir).collect()
    assert_same_rows(
        [row[:4] for row in classified_rows], run_sql_on_pages("ruled_urls", sample_dir)
    )
    has_blocked_word = [
        any(word in row.host for word in urls.BLOCKED_WORDS) for row in classified_rows
    ]
    assert (
        any(has_blocked_word)
        and [row.block_score > 0.5 for row in classified_rows] == has_blocked_word
    )
