"""Exact set similarity join using prefix filtering on the least frequent items.

If two sets overlap enough, their prefixes share an item under any global item ordering. Ordering
by ascending frequency keeps the number of candidate pairs low. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from spinmart import scratch
from spinmart.operators.buckets import pair_within_buckets
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.sequences import with_running_total

# Tolerance on the filter bounds, so that rounding cannot drop a pair exactly at the threshold.
EPSILON = 1e-9


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return owners ``left`` < ``right`` with their ``shared`` count and Jaccard ``similarity``.

    ``members`` has (owner, item) rows. Exactly the pairs at or above ``threshold`` are returned.
    """
    members = scratch.materialize(members.select("owner", "item").distinct(), "members")
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in (-1, -2)))
    owners = members.groupBy("owner").agg(
        count("*").alias("size"), fingerprint.alias("content")
    )
    owners = scratch.materialize(owners.filter(col("size") >= min_size), "owners")
    # Deduplicate identical sets, keeping the smallest owner, so duplicates do not inflate the join.
    representatives = owners.groupBy("content", "size").agg(
        F.min("owner").alias("owner")
    )
    deduped_members = skew_aware_join(
        members, representatives.select("owner"), ["owner"], "left_semi"
    )
    pairs = count_shared_items(
        _generate_candidates(deduped_members, threshold), members
    )
    pairs = pairs.withColumn(
        "similarity", expr("shared / (left_size + right_size - shared)")
    )
    pairs = scratch.materialize(
        pairs.filter(col("similarity") >= threshold), "near-sets"
    )

    owner_mapping = skew_aware_join(
        owners,
        representatives.withColumnRenamed("owner", "delegate"),
        ["content", "size"],
    )
    owner_mapping = scratch.materialize(owner_mapping, "delegates")
    for side in ("left", "right"):
        side_mapping = owner_mapping.select(col("delegate").alias(side), "owner")
        pairs = (
            skew_aware_join(pairs, side_mapping, [side])
            .drop(side)
            .withColumnRenamed("owner", side)
        )
    identical_pairs = pair_within_buckets(owner_mapping, ["delegate", "size"], "owner")
    return pairs.selectExpr(
        "least(left, right) AS left",
        "greatest(left, right) AS right",
        "shared",
        "similarity",
    ).unionByName(
        identical_pairs.selectExpr(
            "left", "right", "size AS shared", "1D AS similarity"
        )
    )


def rank_items_by_rarity(members: DataFrame) -> DataFrame:
    """Add the set ``size`` and ``rest`` to distinct (owner, item) rows and materialize them.

    ``rest`` is the length of the suffix starting at the item, with the set ordered rarest first.
    """
    item_counts = members.groupBy("item").agg(count("*").alias("holders"))
    with_counts = skew_aware_join(members, item_counts, ["item"])
    # Break frequency ties by hash, so that a very large set is split into many slices.
    rarity = floor(4 * log2("holders")) * 16 + pmod(xxhash64("item"), 16)
    with_rarity = with_counts.select("owner", "item", rarity.alias("rarity"))
    ranked = with_running_total(
        with_rarity, ["owner"], ["rarity", "item"], col("rarity"), lit(1)
    )
    size_exprs = ("group_total AS size", "group_total - running_total + 1 AS rest")
    return scratch.materialize(ranked.selectExpr("owner", "item", *size_exprs), "sets")


def count_shared_items(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size, ``shared``, to each distinct owner pair, dropping disjoint pairs.

    ``pairs`` has ``left``, ``right``, ``left_size`` and ``right_size``. Each item of the smaller
    set is looked up in the larger.
    """
    owners_by_size = expr(
        "if(left_size <= right_size, array(left, right), array(right, left))"
    )
    sorted_pairs = pairs.distinct().withColumns(
        {"smaller": owners_by_size[0], "larger": owners_by_size[1]}
    )
    sorted_pairs = scratch.materialize(sorted_pairs, "candidates")
    owner_items = members.select("owner", "item")
    probe_items = skew_aware_join(
        owner_items.toDF("smaller", "item"), sorted_pairs, ["smaller"]
    )
    shared_items = probe_items.join(
        owner_items.toDF("larger", "item"), ["larger", "item"], "left_semi"
    )
    return shared_items.groupBy(*pairs.columns).agg(count("*").alias("shared"))


def _generate_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that pass the prefix and positional filters, smaller set first."""
    ranked = rank_items_by_rarity(members)

    def select_prefix(side: str, min_suffix_ratio: float) -> DataFrame:
        prefix = ranked.filter(
            col("rest") >= (min_suffix_ratio - EPSILON) * col("size")
        )
        return prefix.toDF(side, "item", f"{side}_size", f"{side}_rest")

    overlap_ratio = threshold / (1 + threshold)
    min_overlap = (overlap_ratio - EPSILON) * (col("left_size") + col("right_size"))
    larger = select_prefix("right", threshold)
    smaller = select_prefix("left", 2 * overlap_ratio)
    return (
        skew_aware_join(larger, smaller, ["item"], split_lookup=True)
        .filter("left_size < right_size OR left_size = right_size AND left < right")
        .filter(least("left_rest", "right_rest") >= min_overlap)
        .select("left", "right", "left_size", "right_size")
    )
