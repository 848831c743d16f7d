"""Resampling of sources to target weights, using only built-in Spark functions.

Word counts are summed per source to derive each source's sampling rate. Every document is then
emitted ``floor(rate)`` times, plus once more with probability ``rate % 1``. Sources stay in
DataFrames throughout, so their number is unbounded. With few sources, no text is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spinmart import scratch
from spinmart.llm.lookups import join_lookup
from spinmart.operators.ranking import with_global_position

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds ``weight`` to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight = when(lit(False), default)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), value)
    return lambda sources_df: sources_df.withColumn("weight", weight.otherwise(default))


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_global_position(sources_df, [asc_nulls_last("source")])
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn("weight", lit(list(weights))[weight_index])

    return assign_weights


def plan_mix(
    docs_df: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, text, source) row to include in the mix.

    ``budget`` times the total word count is allocated to the sources by weight. Each source is
    capped at ``max_repeats`` times its own word count. The excess is redistributed to the other
    sources, or dropped if all are capped.

    Adds or replaces ``size``, ``copies`` and the per-source ``source_size`` and ``target``. A null
    text has size 0, null is treated as a regular source, and a source without words gets no copies.
    The extra copy is sampled from ``seed`` and ``doc_id`` only, so reruns and duplicate rows agree.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "budget must not be negative, and max_repeats must be positive"
        )
    sized_df = docs_df.withColumn("size", word_count(col("text")))
    sources_df = sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = weighting(scratch.materialize(sources_df, "sources"))
    targets_df = scratch.materialize(
        _compute_source_targets(weighted_df, budget, max_repeats), "targets"
    )
    plan_df = join_lookup(sized_df, targets_df, key=struct("source"))

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    return plan_df.withColumn(
        "copies", floor(rate) + (uniform_draw < rate % 1).cast("int")
    )


def explode_copies(plan_df: DataFrame, keep_untaken: bool = False) -> DataFrame:
    """Emit each row ``copies`` times, numbered from 1 in ``copy``.

    With ``keep_untaken``, a row with zero copies is emitted once, with a null ``copy``.
    """
    copy_numbers = when(col("copies") > 0, sequence(lit(1), col("copies")))
    explode = explode_outer if keep_untaken else F.explode
    return plan_df.withColumn("copy", explode(copy_numbers))


def mix_corpus(docs_df: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Resample the corpus according to :func:`plan_mix`, returning exactly the input columns."""
    packed_df = docs_df.select("doc_id", "text", "source", struct("*").alias("row"))
    return explode_copies(plan_mix(packed_df, weighting, **options)).select("row.*")


def _compute_source_targets(
    sources_df: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute word targets by water-filling, redistributing excess budget to uncapped sources."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        (new_scale,) = sources_df.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_scale is None or new_scale <= scale:
            break
        scale = new_scale
    target = least(weight * scale, cap).alias("target")
    return sources_df.select(struct("source").alias("key"), "source_size", target)
