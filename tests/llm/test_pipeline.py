"""Tests for the corpus pipeline on synthetic data with known duplicate and toxic documents."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spinmart.frames import create_small_df
from spinmart.llm.corpus import read_table
from tests.llm.support import DOCUMENT_COLUMNS, make_documents_df, generate_prose

CLEAN_DOCS = {n: generate_prose(n, 150, ("aa", "bb")[n % 2]) for n in range(120)} | {
    120: generate_prose(120, 200_000)
}
TOXIC_DOCS = {
    n: f"{generate_prose(n, 60)} dimwit {generate_prose(n / 3, 60)} buffoon {generate_prose(n / 7, 9)}"
    for n in range(200, 260, 2)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0],
    302: CLEAN_DOCS[2].upper(),
    304: CLEAN_DOCS[120] + " kalo",
}
INVALID_DOCS = {400: None, 402: "", 404: "12 34 !"}


def write_corpus(spark, output_dir, texts):
    sources = (None, "a", "b", "b")
    rows = [(n, text, ("aa", "bb")[n % 2], sources[n % 4]) for n, text in texts.items()]
    documents_df = make_documents_df(spark, rows + rows[:1])
    documents_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = create_small_df(
        spark, [(n, int(n in TOXIC_DOCS)) for n in texts], doc_id="long", toxic="int"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | INVALID_DOCS
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_outputs_expected_documents(spark, corpus):
    colliding_columns = {
        name: lit(name) for name in ("score", "fingerprint", "size", "copy", "_salt")
    }
    documents_df, ids_by_stage = (
        read_table(spark, corpus, "documents").withColumns(colliding_columns),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, corpus).write.parquet(f"{corpus}/{name}.parquet")
        documents_df = read_table(spark, corpus, name)
        assert documents_df.columns == [*DOCUMENT_COLUMNS, *colliding_columns]
        ids_by_stage[name] = sorted(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )
    assert ids_by_stage["language"] == [0, *CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS]
    assert ids_by_stage["toxicity"] == [0, *CLEAN_DOCS, *DUPLICATE_DOCS]
    assert ids_by_stage["near_copies"] == [*CLEAN_DOCS]
    assert len(ids_by_stage["mixing"]) > len(set(ids_by_stage["mixing"])) and set(
        ids_by_stage["mixing"]
    ) < set(CLEAN_DOCS)

    encoded_rows = corpus_pipeline.run_pipeline(spark, corpus).drop("ids").collect()
    assert sorted(row.doc_id for row in encoded_rows) == ids_by_stage["mixing"]
    assert all(row.round_trip and row.n_tokens for row in encoded_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, {})).collect()
        == []
    )
