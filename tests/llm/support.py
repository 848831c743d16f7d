"""Small synthetic corpora and helpers for testing the training-data operators."""

import random

import duckdb
import numpy as np

from spinmart.crosscheck import load_sql
from spinmart.frames import create_small_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "x",
    "1234 !?",
    "  two  spaces   and a trail ",
    "line\nbreaks\r\nand\ttabs\x0b\x0c\x00",
    "Ärger İstanbul straße e\u0301 non\u00a0breaking",
    "音楽 🎵 موسيقى \ufeff \U000e0041",
    "<s> </s> <unk> <0x41>",
    "a" * 5000,
]

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "sch ung ber ein tz pf ach ür".split(),
    "cc": "eau oi que lle ç an eux é".split(),
}


def generate_prose(seed, num_words, lang="aa"):
    """Generate sentences of synthetic words built from the language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_texts_df(spark, texts):
    return create_small_df(spark, enumerate(texts), doc_id="bigint", text="string")


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text, lang, source) rows, adding ``n_chars``."""
    rows_with_length = ((*row, None if row[1] is None else len(row[1])) for row in rows)
    return create_small_df(spark, rows_with_length, **DOCUMENT_COLUMNS)


def collect_in_id_order(df, *columns):
    """Collect in ``doc_id`` order, returning scalars for one column or tuples for several."""
    rows = df.orderBy("doc_id").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def run_sql_on_pages(name, data_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        return connection.sql(load_sql(name)).fetchall()


def min_reachable_ids(ids, adjacency):
    """Return the smallest ID reachable from each node, given an adjacency matrix."""
    labels = np.array(ids)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()
