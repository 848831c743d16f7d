"""Toxicity classification using an SVM with a subsequence string kernel and Nyström landmarks.

The SVM is trained on labeled sentences and detects insults obfuscated with gaps or inserted
characters. It is fitted to a bounded sample in a single task. The model, a few hundred words and
their weights, is then broadcast, so texts are scored without a shuffle.
"""

import pickle
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spinmart.llm.sampling import sample_per_label
from spinmart.llm.tasks import make_arrow_udf, map_rows
from spinmart.llm.toxicity_model import Scorer, ToxicityModel, fit_sample

THRESHOLD = 0.7


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 2000,
    max_chars: int = 5_000_000,
    num_landmarks: int = 256,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train on (doc_id, text) sentences or documents and their (doc_id, toxic) labels of 1 or 0.

    At most ``max_texts`` texts and ``max_chars`` total characters are sampled per label. Rows with
    nulls are ignored, and duplicates count once. Unless both classes contain words, the model falls
    back to the class prior for every text that has words.
    """
    boolean_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("label")
    )
    sample = sample_per_label(
        documents.select("doc_id", "text"), max_texts, max_chars, boolean_labels
    )
    fit_rows = partial(_fit_rows, num_landmarks, cost)
    model_rows = map_rows(
        sample.repartition(1), fit_rows, "model binary"
    ).collect() or fit_rows([])
    return pickle.loads(model_rows[0][0])


def score(
    rows: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text and uses every sentence, without truncation. Null texts and
    texts without letters score 0. All rows and other columns are preserved.
    """
    probability = _predict_probability(rows, model, text_col)
    predicted = (probability >= threshold).cast("int")
    return rows.withColumns({"score": probability, "predicted": predicted})


def drop_toxic(
    rows: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``threshold``, unchanged."""
    return rows.filter(_predict_probability(rows, model, text_col) < threshold)


def _predict_probability(
    rows: DataFrame, model: ToxicityModel, text_col: str
) -> Column:
    # Workers keep broadcast values between tasks, so the scorer's word cache is reused.
    scorer = rows.sparkSession.sparkContext.broadcast(Scorer(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.value(texts))

    return make_arrow_udf(rows.sparkSession, score_batch, "double")(rows[text_col])


def _fit_rows(
    num_landmarks: int, cost: float, rows: Iterable[dict]
) -> list[tuple[bytes]]:
    sorted_rows = sorted((row["text"], row["label"]) for row in rows)
    texts = pa.array([text for text, _ in sorted_rows], pa.string())
    is_toxic = np.array([label for _, label in sorted_rows], bool)
    return [(pickle.dumps(fit_sample(texts, is_toxic, num_landmarks, cost)),)]
