"""Ranking operators: top-N per group, weighted mode and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from spinmart import scratch
from spinmart.frames import create_int_literal_df


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows sorted by ``order_by``, ranked from 1 in ``place``.

    Spark plans a filter on ``row_number`` as a partial group limit: each map task keeps only its
    own top rows, so even a huge group reaches its reducer as a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def weighted_mode(value: Column, weight: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``weight``; ties go to the smallest."""
    sort_key = struct((-weight).alias("behind"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number over all rows sorted by ``order_by``.

    An unpartitioned window would do this in a single task. Here each range partition numbers its
    own rows, and only each partition's first id and row count are collected to the driver.
    """
    numbered = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    numbered = scratch.materialize(numbered, "positions")
    partition_stats = numbered.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    offsets, next_position = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_id))
        next_position += row_count
    offsets_df = create_int_literal_df(df.sparkSession, offsets, "_range", "_shift")
    return numbered.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_id") + col("_shift")).alias("position")
    )
