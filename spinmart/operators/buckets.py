"""Generate candidate pairs within buckets, splitting skewed buckets across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from spinmart import scratch
from spinmart.operators.joins import skew_aware_join


def pair_within_buckets(
    df: DataFrame, keys: Sequence[str], member_col: str, tile: int = 500
) -> DataFrame:
    """Return ``keys``, ``left`` and ``right`` for each pair in the same bucket, with left < right.

    Intended for cases where bucket collisions are rare or the pairs are the desired output.
    Oversized buckets are salted into tiles of about ``tile`` by ``tile`` members.
    """
    bucket_sizes = df.groupBy(*keys).count().filter(col("count") > 1)
    members = skew_aware_join(
        df.select(*keys, member_col), scratch.materialize(bucket_sizes, "buckets"), keys
    )
    num_salts = ceil(col("count") / tile)
    salt = pmod(xxhash64(member_col), num_salts)
    all_salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1))

    def build_join_side(output_col: str, salt_col: str, replica_col: str) -> DataFrame:
        return members.select(
            *keys,
            col(member_col).alias(output_col),
            salt.alias(salt_col),
            all_salts.alias(replica_col)
        )

    # Force a sort-merge join; a broadcast join would not spread the tiles across tasks.
    return (
        build_join_side("left", "_row", "_column")
        .join(
            build_join_side("right", "_column", "_row").hint("merge"),
            [*keys, "_row", "_column"],
        )
        .filter(col("left") < col("right"))
        .drop("_row", "_column")
    )
