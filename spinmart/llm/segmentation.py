"""Unigram Viterbi word segmentation of concatenated names, such as ``bestcasinobonus``.

The lexicon is a table of any size. Each distinct name is joined to it on its substrings, so nothing
is broadcast without a size check, and the search only receives the words that occur in the name.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    udf,
    xxhash64,
)

from spinmart import scratch
from spinmart.llm.tasks import ship_library
from spinmart.operators.joins import skew_aware_join

MAX_WORD_LENGTH = 24


def extract_words(text: Column) -> Column:
    """Extract the runs of letters from a text, in lower case."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Build a lexicon of each ``word`` and its ``count`` across all texts."""
    words_df = df.select(explode(extract_words(text)).alias("word"))
    return words_df.filter(length("word") <= MAX_WORD_LENGTH).groupBy("word").count()


def segment(
    names_df: DataFrame, lexicon_df: DataFrame, seed_words: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-empty ``name`` with its most likely segmentation in ``words``.

    A word's probability is its relative frequency in the lexicon, with a floor of 1e-4 for
    ``seed_words``. Consecutive unmatched letters form one unknown word, with a penalty that grows
    with its length.
    """
    spark = names_df.sparkSession
    counts = lexicon_df.filter("word IS NOT NULL AND count > 0").groupBy("word")
    counts, metrics = scratch.materialize_and_measure(
        counts.agg(F.sum("count").alias("count")), "lexicon", total=F.sum("count")
    )
    total = metrics["total"] or 0

    distinct_df = names_df.select("name").filter(length("name") > 0).distinct()
    starts_df = distinct_df.withColumn(
        "start", explode(sequence(lit(1), length("name")))
    )
    window = substring("name", col("start"), MAX_WORD_LENGTH)
    windows_df = starts_df.select(xxhash64("name").alias("key"), window.alias("window"))
    sizes = sequence(lit(1), length("window"))
    prefixes = transform(sizes, lambda size: substring("window", 1, size))
    candidates_df = windows_df.select("key", explode(prefixes).alias("word")).distinct()
    candidates_df = scratch.materialize(candidates_df, "substrings")
    vocab_df = counts.join(candidates_df.select("word").distinct(), "word", "left_semi")
    matched_df = skew_aware_join(
        candidates_df, scratch.materialize(vocab_df, "words"), ["word"]
    )
    count_map = map_from_entries(collect_list(struct("word", "count")))
    known_df = matched_df.groupBy("key").agg(count_map.alias("known"))

    def segment_name(name: str, word_counts: dict[str, int] | None) -> list[str]:
        word_probs = {
            word: count / total for word, count in (word_counts or {}).items()
        }
        word_probs |= {word: max(word_probs.get(word, 0), 1e-4) for word in seed_words}
        return segment_words(name, word_probs, min(1 / (total + 1), 1e-6))

    ship_library(spark)
    words = udf(segment_name, "array<string>", useArrow=True)("name", "known")
    joined_df = distinct_df.withColumn("key", xxhash64("name")).join(
        known_df, "key", "left"
    )
    return joined_df.select("name", words.alias("words"))


def segment_words(
    name: str, word_probs: dict[str, float], unknown_prob: float
) -> list[str]:
    """Return the most probable segmentation of a name, preferring longer final words on ties.

    A one-letter unknown word has probability ``unknown_prob``, multiplied by 0.1 per extra letter.
    """
    letter_penalty = math.log(0.1)
    scores, starts = [0.0], [0]
    best_unknown = (-math.inf, 0)
    for end in range(1, len(name) + 1):
        extended_unknown = (best_unknown[0] + letter_penalty, best_unknown[1])
        best_unknown = max(
            extended_unknown, (scores[end - 1] + math.log(unknown_prob), 1 - end)
        )
        candidates = [
            (scores[start] + math.log(word_probs[name[start:end]]), -start)
            for start in range(max(end - MAX_WORD_LENGTH, 0), end)
            if name[start:end] in word_probs
        ]
        score, negated_start = max([best_unknown, *candidates])
        scores.append(score)
        starts.append(-negated_start)
    words, end = [], len(name)
    while end:
        words.append(name[starts[end] : end])
        end = starts[end]
    return words[::-1]
