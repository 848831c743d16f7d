"""Near-duplicate document detection using SimHash, bucketed by the anchors of a covering code.

Texts are read once; later stages use only ids and fingerprints. Fingerprints are deduplicated
before bucketing, and each bucket emits a spanning forest of its edges, so a group of duplicates is
never expanded into all pairs. No match is missed.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    format_string,
    posexplode_outer,
    row_number,
)
from xxhash import xxh64_digest

from spinmart import scratch
from spinmart.frames import get_unique_column_name
from spinmart.llm.covering import AnchorFinder, PerfectCode, select_cheapest_code
from spinmart.llm.linking import (
    compare_in_tiles,
    union_pairs,
    with_connected_components,
)
from spinmart.llm.lookups import join_lookup
from spinmart.llm.tasks import make_arrow_udf

HASH_SEED = 42

_COMPARISON_BATCH_SIZE = 1 << 20


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit integer SimHash ``fingerprint`` of each full ``text``.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including repeats. A text with too few words forms a
    single shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_arrow_udf(
        documents.sparkSession, partial(_simhash_batch, shingle_words), "bigint"
    )
    return documents.select(
        "doc_id", simhash_udf(col("text").cast("binary")).alias("fingerprint")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    code: PerfectCode | None = None,
    strip_size: int = 100_000,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with a
    null id or fingerprint are dropped. ``code`` and ``strip_size`` affect only performance; by
    default the code is selected based on the number of distinct fingerprints.
    """
    # Filtering on fingerprints before materializing them would make Spark compute them twice.
    valid_df = scratch.materialize(
        fingerprints.select("doc_id", "fingerprint"), "simhash"
    ).dropna()
    vertices = valid_df.groupBy("fingerprint").agg(
        F.min("doc_id").cast("bigint").alias("id")
    )
    vertices = scratch.materialize(vertices, "classes")
    finder = AnchorFinder(
        code or select_cheapest_code(vertices.count(), max_distance), max_distance
    )
    anchors = make_arrow_udf(valid_df.sparkSession, finder, "array<bigint>")(
        "fingerprint"
    )
    exploded = vertices.select("*", posexplode_outer(anchors).alias("place", "anchor"))
    members = exploded.withColumn("at_home", col("place") == 0).drop("place")
    find_edges = partial(_find_spanning_edges, max_distance)
    edges = compare_in_tiles(
        members, ["anchor"], strip_size, find_edges, "id bigint, root bigint"
    )
    components = with_connected_components(vertices, edges).select(
        "fingerprint", "component_id"
    )
    return join_lookup(valid_df, components, fingerprint=col("fingerprint"))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each document.

    Texts without words all have fingerprint zero, so they share a component. Duplicate rows are
    preserved, rows with a null id are dropped, and other columns are ignored.
    """
    clustered = cluster_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )
    return clustered.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-id document, unchanged, in each component from :func:`find_near_duplicates`.

    If several rows share that id, keep one whose text sorts first. Rows with a null id are dropped.
    """
    components = find_near_duplicates(documents, shingle_words, max_distance)
    canonical_df = documents.join(
        components.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    rank_col = get_unique_column_name("_place", documents)
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    return (
        canonical_df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprints = [_simhash(text or b"", shingle_words) for text in texts.to_pylist()]
    return pa.array(fingerprints, pa.int64())


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority), "big", signed=True)


def _find_spanning_edges(max_distance: int, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the matches in a tile.

    Fingerprints whose primary anchor is this one (``at_home``) are compared with the whole tile.
    """
    ids = tile["id"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    primary_indices = np.flatnonzero(tile["at_home"].to_numpy())
    roots = np.arange(len(ids))
    batch_size = max(_COMPARISON_BATCH_SIZE // len(ids), 1)
    for start in range(0, len(primary_indices), batch_size):
        batch = primary_indices[start : start + batch_size]
        left, right = np.nonzero(
            np.bitwise_count(fingerprints[batch, None] ^ fingerprints) <= max_distance
        )
        union_pairs(roots, batch[left], right)
    is_non_root = ids != ids[roots]
    return pa.table({"id": ids[is_non_root], "root": ids[roots[is_non_root]]})
