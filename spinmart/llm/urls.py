"""URL classification using allow/block rules and the words in each host and path.

Hosts and paths are segmented into words, which are scored with multinomial naive Bayes. Rules, the
lexicon and word weights are all joined as DataFrames, so each can be arbitrarily large.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    expr,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    startswith,
    struct,
    translate,
    unhex,
    when,
)

from spinmart import scratch
from spinmart.llm.lookups import join_lookup
from spinmart.llm.segmentation import extract_words, segment
from spinmart.operators.joins import skew_aware_join

ALLOW, BLOCK = "allow", "block"

# Words that indicate a gambling, pornography, drug sales, advertising or spam host.
BLOCKED_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class NaiveBayes:
    """A model whose log odds of blocking a URL are ``prior`` plus each ``token``'s ``weight``."""

    prior: float
    weights: DataFrame


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``; both are empty without a ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def tokenize(
    urls: DataFrame, lexicon: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Return one ``token``, e.g. ``host:news``, per host or path word, keyed by ``place``."""
    url_parts = urls.selectExpr(
        "place", "stack(2, 'host', host, 'path', path) AS (part, text)"
    )
    url_parts = url_parts.select(
        "place", "part", explode(extract_words(col("text"))).alias("name")
    )
    segments = scratch.materialize(segment(url_parts, lexicon, known_words), "segments")
    words = skew_aware_join(url_parts, segments, ["name"]).withColumn(
        "word", explode("words")
    )
    return words.select("place", concat_ws(":", "part", "word").alias("token"))


def fit(tokens: DataFrame, labels: DataFrame, smoothing: float = 0.1) -> NaiveBayes:
    """Fit naive Bayes to tokens and (place, blocked) labels. Without labels, the odds are even."""
    blocked_count = count_if("blocked")
    allowed_count = count_if(~col("blocked"))
    token_counts = (
        tokens.join(labels.filter("blocked IS NOT NULL"), "place")
        .groupBy("token")
        .agg(blocked_count.alias("bad"), allowed_count.alias("good"))
    )
    counts, totals = scratch.materialize_and_measure(
        token_counts, "tokens", bad=F.sum("bad"), good=F.sum("good"), kinds=count("*")
    )

    def compute_log_likelihood(class_col: str) -> Column:
        smoothed_total = (totals[class_col] or 0) + smoothing * max(totals["kinds"], 1)
        return log((col(class_col) + smoothing) / smoothed_total)

    # A class without examples has no word distribution to compare with.
    has_both_classes = totals["bad"] and totals["good"]
    weight = (
        compute_log_likelihood("bad") - compute_log_likelihood("good")
        if has_both_classes
        else lit(0.0)
    )
    num_blocked_urls, num_allowed_urls = labels.agg(
        blocked_count, allowed_count
    ).first()
    prior = math.log((num_blocked_urls + 1) / (num_allowed_urls + 1))
    return NaiveBayes(prior, counts.select("token", weight.alias("weight")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``place``, ``rule`` and ``verdict`` for URLs matching a (verdict, host, path) rule.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence;
    ties prefer block rules, then lexicographic order. Rules with a null host or verdict are
    ignored, and a null path matches all paths.
    """
    valid_rules = rules.dropna(subset=["host", "verdict"]).select(
        lower("host").alias("domain"),
        coalesce("path", lit("")).alias("start"),
        "verdict",
    )
    domains = expr(
        "transform(split(host, '[.]'), (_, n) -> substring_index(host, '.', -n - 1))"
    )
    candidates = urls.select("place", "path", explode(domains).alias("domain"))
    matches = skew_aware_join(candidates, valid_rules, ["domain"]).filter(
        startswith("path", "start")
    )
    rule = concat("domain", "start").alias("rule")
    sort_key = struct(-length(rule), col("verdict") != BLOCK, rule, "verdict")
    best_matches = matches.groupBy("place").agg(F.min(sort_key).alias("best"))
    return best_matches.select("place", "best.rule", "best.verdict")


def classify_urls(
    df: DataFrame,
    rules: DataFrame,
    lexicon: DataFrame,
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` per ``url``.

    A matching rule takes precedence; otherwise a URL is blocked if its predicted probability
    exceeds ``threshold``. The model is trained on the (url, blocked) ``examples``. If omitted, it
    is trained on ``df`` itself, weakly labeling hosts that contain one of ``blocked_words`` as
    blocked, so it also learns the words that co-occur with them.

    URLs are deduplicated for training and scoring, and conflicting labels resolve to blocked. A URL
    that is null, malformed or has no known word gets the prior. All rows and other columns are
    preserved.
    """
    all_urls = df.select("url", lit(None).cast("boolean").alias("blocked"))
    if examples is not None:
        all_urls = all_urls.unionByName(examples.select("url", "blocked"))
    parts = split_url(col("url"))
    url_key = unhex(md5(concat(*parts.values())))
    unique_urls = all_urls.withColumns({"place": url_key, **parts}).groupBy(
        "place", *parts
    )
    unique_urls = scratch.materialize(
        unique_urls.agg(F.max("blocked").alias("blocked")), "places"
    )
    tokens = scratch.materialize(
        tokenize(unique_urls, lexicon, blocked_words), "tokens"
    )

    labels = unique_urls.select("place", "blocked")
    if examples is None:
        is_blocked_token = col("token").isin([f"host:{word}" for word in blocked_words])
        labels = tokens.groupBy("place").agg(F.max(is_blocked_token).alias("blocked"))
    model = fit(tokens, labels)
    evidence = skew_aware_join(tokens, model.weights, ["token"]).groupBy("place")
    # Decimal sums are exact, so the classification does not depend on row order.
    evidence = evidence.agg(
        F.sum(col("weight").cast("decimal(18, 12)")).alias("evidence")
    )

    log_odds = model.prior + coalesce(col("evidence").cast("double"), lit(0.0))
    score = 1 / (1 + exp(-log_odds))
    predicted_verdict = when(score > threshold, BLOCK).otherwise(ALLOW)
    classified = (
        unique_urls.join(evidence, "place", "left")
        .join(match_rules(unique_urls, rules), "place", "left")
        .withColumns(
            {"block_score": score, "verdict": coalesce("verdict", predicted_verdict)}
        )
        .select("place", *parts, "rule", "block_score", "verdict")
    )
    return join_lookup(df, classified, place=url_key)
