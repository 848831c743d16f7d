"""Exact top-k item co-occurrence for baskets of any size.

Pairs are counted directly only in small baskets, where the work per row is bounded. For large
baskets, items with the same set of large baskets and the same total basket count are grouped into
a profile, so even a basket containing every item yields few profiles. Each profile's similarity to
a few close neighbours gives a lower bound, which prunes other candidates by size and position
filtering. Only the remaining candidates are counted, so the full set of pairs is never built.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from spinmart import scratch
from spinmart.operators.graphs import assign_node_ids
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.ranking import top_per_group, with_global_position
from spinmart.operators.set_join import (
    EPSILON,
    count_shared_items,
    rank_items_by_rarity,
)
from spinmart.parallel import repartition_scan

_NEIGHBOURS = 64
_BITMAP_WORDS = 4


def find_top_cooccurring_items(
    basket_items: DataFrame, places: int, min_shared: int, large_from: int = 256
) -> DataFrame:
    """Return ``item``, ``place``, ``companion``, ``shared`` baskets and Jaccard ``similarity``.

    ``basket_items`` has (basket, item) rows. Each item gets its top ``places`` companions among
    those sharing at least ``min_shared`` baskets, ranked by similarity with ties broken by item
    order. ``large_from``, the size at which a basket counts as large, affects only performance.
    """
    basket_items = scratch.materialize(
        basket_items.select("basket", "item").distinct(), "members"
    )
    counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    # Ids follow the items' sort order, so they can be used as tie-breakers.
    items = assign_node_ids(counts.filter(col("baskets") >= min_shared).orderBy("item"))
    basket_items = scratch.materialize(
        skew_aware_join(basket_items, items, ["item"]).select("basket", "id"), "members"
    )
    large_baskets = (
        basket_items.groupBy("basket").count().filter(col("count") >= large_from)
    )
    large_baskets = scratch.materialize(large_baskets, "large-baskets")

    pairs = _count_small_basket_pairs(
        skew_aware_join(basket_items, large_baskets, ["basket"], "left_anti")
    )
    if large_baskets.isEmpty():
        pairs = _symmetrize_pairs(pairs)
    else:
        basket_numbers = with_global_position(large_baskets, ["basket"]).selectExpr(
            "basket", "position AS number"
        )
        large_basket_items = skew_aware_join(basket_items, basket_numbers, ["basket"])
        pairs = _add_large_baskets(pairs, large_basket_items, items, places, min_shared)
    pairs = scratch.materialize(pairs.filter(col("shared") >= min_shared), "pairs")

    enriched = skew_aware_join(
        pairs, items.selectExpr("id AS left", "item", "baskets"), ["left"]
    )
    companions = items.selectExpr(
        "id AS right", "item AS companion", "baskets AS other_baskets"
    )
    enriched = skew_aware_join(enriched, companions, ["right"], counted_in=pairs)
    scored = enriched.withColumn("similarity", _jaccard_similarity())
    return top_per_group(
        scored, ["left"], [desc("similarity"), "right"], places
    ).select("item", "place", "companion", "shared", "similarity")


def _jaccard_similarity() -> Column:
    return expr("shared / (baskets + other_baskets - shared)")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, left, right, right, left) AS (left, right)", "shared"
    )


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count shared baskets per item pair, returning (left, right, shared) with left < right."""
    return (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .select("ids", posexplode("ids").alias("position", "left"))
        .selectExpr("left", "explode(slice(ids, position + 2, size(ids))) AS right")
        .groupBy("left", "right")
        .agg(count("*").alias("shared"))
    )


def _add_large_baskets(
    pairs: DataFrame,
    large_basket_items: DataFrame,
    items: DataFrame,
    places: int,
    min_shared: int,
) -> DataFrame:
    """Add large-basket counts to ``pairs``, plus candidates that co-occur only in large baskets."""
    item_profiles = _build_item_profiles(large_basket_items, items)
    profiles = item_profiles.filter("id = profile")
    profile_baskets = skew_aware_join(
        large_basket_items, profiles.select("id"), ["id"], "left_semi"
    )
    profile_baskets = rank_items_by_rarity(
        profile_baskets.selectExpr("id AS owner", "number AS item")
    )

    enriched = pairs = scratch.materialize(pairs, "pairs")
    for side in ("left", "right"):
        lookup = item_profiles.selectExpr(
            f"id AS {side}", f"profile AS {side}_of", f"size AS {side}_size"
        )
        enriched = skew_aware_join(enriched, lookup, [side], "left", counted_in=pairs)
    profile_pairs = enriched.selectExpr(
        "left_of AS left", "right_of AS right", "left_size", "right_size"
    )
    overlaps = count_shared_items(profile_pairs.dropna(), profile_baskets)
    overlaps = overlaps.selectExpr(
        "left AS left_of", "right AS right_of", "shared AS more"
    )
    pair_totals = skew_aware_join(
        enriched, overlaps, ["left_of", "right_of"], "left"
    ).selectExpr("left", "right", "shared + coalesce(more, 0) AS shared")

    # Keep `places` + 1 matches, since one of them may be the item itself.
    profile_matches = _rank_large_basket_candidates(
        item_profiles, profile_baskets, places + 1, min_shared
    )
    item_matches = skew_aware_join(item_profiles, profile_matches, ["profile"]).filter(
        "id <> companion"
    )
    item_matches = item_matches.selectExpr("id AS left", "companion AS right", "shared")

    candidates = _symmetrize_pairs(
        pair_totals.filter(col("shared") >= min_shared)
    ).unionByName(item_matches)
    return candidates.groupBy("left", "right").agg(F.max("shared").alias("shared"))


def _build_item_profiles(large_basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``profile`` (smallest member id) and the profile's attributes.

    The attributes are the total count of ``baskets``, the ``size`` of the set of large baskets, and
    ``bits``, a bitmap in which each large basket toggles one bit by XOR.
    """
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "number")) for seed in (1, 2)))
    word_index = f"number div 64 % {_BITMAP_WORDS}"
    words = (
        expr(f"bit_xor(if({word_index} = {word}, shiftleft(1L, int(number % 64)), 0L))")
        for word in range(_BITMAP_WORDS)
    )
    signatures = large_basket_items.groupBy("id").agg(
        fingerprint.alias("content"),
        count("*").alias("size"),
        array(*words).alias("bits"),
    )
    signatures = scratch.materialize(
        signatures.join(items.drop("item"), "id"), "profiles"
    )
    profile_ids = signatures.groupBy("content", "baskets").agg(
        F.min("id").alias("profile")
    )
    item_profiles = skew_aware_join(signatures, profile_ids, ["content", "baskets"])
    return scratch.materialize(item_profiles.drop("content"), "profiles")


def _rank_large_basket_candidates(
    item_profiles: DataFrame, profile_baskets: DataFrame, places: int, min_shared: int
) -> DataFrame:
    """Return each ``profile``'s top ``companion`` items, counting only ``shared`` large baskets."""
    profiles = item_profiles.filter("id = profile").drop("id")
    representatives = top_per_group(item_profiles, ["profile"], ["id"], places)
    representatives = representatives.selectExpr("profile AS right", "id AS companion")

    def select_top_matches(profile_pairs: DataFrame) -> DataFrame:
        candidates = profile_pairs.selectExpr(
            *("one.profile AS left", "other.profile AS right"),
            *("one.size AS left_size", "other.size AS right_size"),
            *("one.baskets AS baskets", "other.baskets AS other_baskets"),
        )
        overlaps = count_shared_items(candidates, profile_baskets).filter(
            col("shared") >= min_shared
        )
        scored = overlaps.join(representatives, "right").withColumn(
            "similarity", _jaccard_similarity()
        )
        top_matches = top_per_group(
            scored, ["left"], [desc("similarity"), "companion"], places
        )
        return scratch.materialize(
            top_matches.withColumnRenamed("left", "profile"), "offers"
        )

    profile_struct = struct(*profiles.columns)
    blocks = with_global_position(profiles, ["bits", "baskets", "profile"])
    blocks = blocks.select(
        floor(col("position") / _NEIGHBOURS).alias("cell"), profile_struct
    )
    neighbours = select_top_matches(
        blocks.toDF("cell", "one").join(blocks.toDF("cell", "other"), "cell")
    )
    thresholds = neighbours.filter(col("place") == places).selectExpr(
        "profile", "similarity AS bar"
    )

    with_thresholds = profiles.join(thresholds, "profile", "left").fillna(0.0, "bar")
    prefixes = profile_baskets.filter(col("rest") >= min_shared).selectExpr(
        "owner AS profile", "item", "rest"
    )
    prefix_index = scratch.materialize(
        skew_aware_join(prefixes, with_thresholds, ["profile"]), "prefixes"
    )
    threshold = col("bar") - EPSILON
    probes = repartition_scan(
        prefix_index.filter(col("rest") >= threshold * col("baskets"))
    )
    profile_pairs = skew_aware_join(
        probes.select("item", "rest", "bar", profile_struct.alias("one")),
        prefix_index.select(
            "item", col("rest").alias("other_rest"), profile_struct.alias("other")
        ),
        ["item"],
        split_lookup=True,
    )
    # The Hamming distance between two bitmaps is a lower bound on the number of differing baskets.
    hamming_terms = (
        f"bit_count(one.bits[{word}] ^ other.bits[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = expr(
        f"least(rest, other_rest, (one.size + other.size - {' - '.join(hamming_terms)}) / 2)"
    )
    min_union = col("one.baskets") + col("other.baskets") - max_overlap
    candidate_pairs = profile_pairs.filter(
        (max_overlap >= min_shared) & (max_overlap >= threshold * min_union)
    )
    return select_top_matches(candidate_pairs).select("profile", "companion", "shared")
