"""Bounded, deterministic sampling of labelled text for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, xxhash64

from spinmart import scratch
from spinmart.operators.joins import skew_aware_join


def sample_per_label(
    texts_df: DataFrame,
    max_texts: int,
    max_chars: int,
    labels_df: DataFrame | None = None,
) -> DataFrame:
    """Sample distinct (label, text) rows, up to ``max_texts`` and ``max_chars`` per label.

    ``label`` comes from ``labels_df`` (joined on ``doc_id``) if given, otherwise from ``texts_df``.
    Texts are selected in hash order, so duplicates count once and the result is independent of ids
    and row order. Null and empty texts are excluded. Only hashes are shuffled until the sample has
    been selected.
    """
    hashed_df = texts_df.withColumns(
        {"draw": xxhash64("text"), "chars": length("text")}
    )
    labelled_df = (
        hashed_df
        if labels_df is None
        else hashed_df.drop("text").join(labels_df, "doc_id")
    )
    valid_df = labelled_df.filter(
        col("label").isNotNull() & col("chars").between(1, max_chars)
    )
    candidates_df = scratch.materialize(
        valid_df.select("label", "draw", "chars").distinct(), "draws"
    )
    counts_df = scratch.materialize(candidates_df.groupBy("label").count(), "labels")
    # Hashes are uniform, so prefilter by expected rank to avoid sending a whole label to one task.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    pruned_df = skew_aware_join(candidates_df, counts_df, ["label"]).filter(
        expected_rank < 2 * max_texts + 50
    )
    window = Window.partitionBy("label").orderBy("draw")
    within_limits = (count("*").over(window) <= max_texts) & (
        F.sum("chars").over(window) <= max_chars
    )
    selected_df = pruned_df.withColumn("fits", within_limits).filter("fits")
    selected_df = scratch.materialize(selected_df.select("label", "draw"), "sample")
    sampled_df = skew_aware_join(
        hashed_df.select("draw", "text"), selected_df, ["draw"], spread_by=["draw"]
    )
    return sampled_df.select("label", "text").distinct()
