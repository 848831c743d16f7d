"""Lempel-Ziv phrase fingerprints for estimating compression-based text similarity.

A text is parsed into the phrases that an LZ78 compressor would put in its dictionary. The phrases
are hashed into bins, and each bin keeps its minimum hash. The fraction of matching bins in two
fingerprints estimates the Jaccard similarity of the phrase sets. See Raff and Nicholas, "An
Alternative to NCD for Large Sequences", 2017, and Li, Owen and Zhang, "One Permutation Hashing",
2012.
"""

from collections.abc import Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, sequence, size, substring
from xxhash import xxh3_64_intdigest

from spinmart.llm.tasks import make_arrow_udf

_BIN_BYTES = 2
_EMPTY_BIN_HASH = np.iinfo(np.uint64).max


def with_fingerprints(
    df: DataFrame, column_map: Mapping[str, str], bins: int = 256
) -> DataFrame:
    """Add full-text fingerprints; ``column_map`` maps each text column to a binary output column.

    A fingerprint has two bytes per bin regardless of text length, and depends only on the text. A
    null text is treated as empty and yields all zeros. Preserves all rows and other columns, and
    overwrites existing output columns. Duplicate texts within a batch are parsed once.
    """
    if bins < 1:
        raise ValueError("a fingerprint needs at least one bin")
    batch_fn = partial(_fingerprint_columns, bins)
    fingerprints = make_arrow_udf(df.sparkSession, batch_fn, "array<binary>")(
        *column_map
    )
    return df.withColumns(
        {name: fingerprints[i] for i, name in enumerate(column_map.values())}
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bins, ignoring those empty in both; 1 if all are empty."""
    starts = sequence(lit(1), length(left), lit(_BIN_BYTES))

    def get_bin(fingerprint: Column, start: Column) -> Column:
        return substring(fingerprint, start, _BIN_BYTES)

    num_mismatches = size(
        F.filter(starts, lambda i: get_bin(left, i) != get_bin(right, i))
    )
    empty = lit(bytes(_BIN_BYTES))
    non_empty = F.filter(
        starts, lambda i: (get_bin(left, i) != empty) | (get_bin(right, i) != empty)
    )
    return 1 - num_mismatches / greatest(size(non_empty), lit(1))


def dictionary_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by parsing left to right into the shortest unseen phrases."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_fingerprint(bins: int, text: str) -> bytes:
    phrases = dictionary_phrases(text)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, phrases)), np.uint64, len(phrases)
    )
    min_hashes = np.full(bins, _EMPTY_BIN_HASH, np.uint64)
    np.minimum.at(
        min_hashes,
        (hashes % np.uint64(bins)).astype(np.intp),
        hashes // np.uint64(bins),
    )
    # A minimum hash is still uniform after the modulo, which avoids spurious matches on long texts.
    return (
        np.where(min_hashes == _EMPTY_BIN_HASH, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .tobytes()
    )


def _fingerprint_columns(bins: int, *columns: pa.Array) -> pa.Array:
    get_fingerprint = cache(partial(_compute_fingerprint, bins))
    rows = zip(*(column.to_pylist() for column in columns))
    fingerprints = [[get_fingerprint(text or "") for text in row] for row in rows]
    return pa.array(fingerprints, pa.list_(pa.binary()))
