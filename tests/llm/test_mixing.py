"""Tests for weighted mixing of corpus sources."""

import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from spinmart.llm import jobs, mixing
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, collect_in_id_order
from tests.support import physical_plan, read_rows, without_broadcasts

WEIGHTS = mixing.cycled_weights((1, 2, 3))


def expected_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((1, 2, 3))))
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {
        "B": 900,
        "a": 3,
        "b": 60,
        "é": 0,
        "\uffff": 170,
        "🎵": 700,
        "": 45,
        None: 400,
    }
    rows = [
        (n, "w " * size, None, source) for n, (source, size) in enumerate(sizes.items())
    ]
    with without_broadcasts(spark):
        plan_rows = mixing.plan_mix(make_documents_df(spark, rows), WEIGHTS).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        expected_source_targets(sizes)
    )
    assert [row.copies for row in plan_rows if row.source in ("a", "b")] == [3, 3]


def test_skewed_mix_approximates_targets_and_is_deterministic(spark):
    rng = random.Random(5)
    rows = [
        (n, "w " * rng.randint(1, 20), None, rng.choice("aaaabbcd"))
        for n in range(20_000)
    ]
    documents_df = make_documents_df(spark, rows)
    mixed_df = mixing.mix_corpus(documents_df, WEIGHTS)
    input_sizes, output_sizes = Counter(), Counter()
    for counter, records in ((input_sizes, rows), (output_sizes, mixed_df.collect())):
        for row in records:
            counter[row[3]] += len(row[1].split())
    assert output_sizes == pytest.approx(expected_source_targets(input_sizes), rel=0.05)
    with without_broadcasts(spark):
        rerun_df = mixing.mix_corpus(documents_df.repartition(5), WEIGHTS)
        assert sorted(rerun_df.collect()) == sorted(mixed_df.collect())


def test_size_counts_words_split_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 1_000_000]
    documents_df = make_documents_df(
        spark, [(n, text, None, "s") for n, text in enumerate(texts)]
    )
    plan_rows = collect_in_id_order(
        mixing.plan_mix(documents_df, WEIGHTS), "size", "copies"
    )
    assert plan_rows == [(len((text or "").encode().split()), 1) for text in texts]


def test_named_weights_preserve_nulls_duplicates_and_colliding_columns(spark):
    rows = [(1, "x", None, None), (1, "x", None, None), (None, "y y", None, None)]
    colliding_columns = {
        name: lit(name) for name in ("size", "copies", "copy", "row", "_key", "_salt")
    }
    documents_df = make_documents_df(
        spark, [*rows, (2, "z z z z", "aa", "other")]
    ).withColumns(colliding_columns)
    mixed_df = mixing.mix_corpus(documents_df, mixing.named_weights({None: 1}))
    assert mixed_df.columns == documents_df.columns
    assert Counter(mixed_df.collect()) == Counter(
        documents_df.where("source IS NULL").collect() * 2
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, " ", None, "b")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert mixing.mix_corpus(make_documents_df(spark, rows), WEIGHTS).collect() == []


def test_mixes_sample_data_without_python_udfs(spark, sample_dir):
    result_df = jobs.mix_sources(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", physical_plan(result_df))
    documents = {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}
    sizes = Counter()
    for document in documents.values():
        sizes[document["source"]] += len(document["text"].encode().split())
    targets = expected_source_targets(sizes)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        source = documents[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row.size
        assert abs(row.copies - row.target / row.source_size) < 1
