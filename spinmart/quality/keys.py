"""Uniqueness, referential integrity and skew reports for the star schema's declared keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from spinmart import scratch
from spinmart.frames import union_all
from spinmart.functions.numbers import sum_or_zero
from spinmart.operators.ranking import top_per_group
from spinmart.warehouse.inventory import table_name_column
from spinmart.warehouse.star import fact_weight
from spinmart.warehouse.table import Table


def find_duplicate_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate primary key values and the columns in which their rows differ."""
    attributes = sorted(name for name in table.columns if name not in table.key)

    def get_name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        df.groupBy(*table.key)
        .agg(
            count("*").alias("row_count"),
            concat_ws(",", *map(get_name_if_differing, attributes)).alias(
                "differing_columns"
            ),
        )
        .filter(col("row_count") > 1)
        .select(
            table_name_column(table),
            concat_ws(",", *table.key).alias("key_value"),
            "row_count",
            "differing_columns",
        )
    )


def check_referential_integrity(
    fact_df: DataFrame, table: Table, dimension_df: DataFrame
) -> DataFrame:
    """Return a one-row integrity summary of the unenforced foreign key to a dimension.

    A fact is ``keyless`` if its key is null, ``orphaned`` if the dimension lacks that key, and
    ``multiplied`` if the dimension has it more than once. An inner join would give ``joined_rows``.
    Both sides are only counted per key, so this is cheap even when that join would be huge.
    """
    (key,) = table.key
    tagged_dfs = [
        fact_df.select(
            key, fact_weight(fact_df).alias("facts"), lit(0).alias("matches")
        ),
        dimension_df.selectExpr(key, "0 AS facts", "1 AS matches"),
    ]
    totals = (F.sum(name).alias(name) for name in ("facts", "matches"))

    def count_facts_where(condition: str) -> Column:
        return sum_or_zero(when(expr(condition), col("facts")))

    key_counts = union_all(tagged_dfs).groupBy(key).agg(*totals)
    return key_counts.agg(
        table_name_column(table),
        sum_or_zero("facts").alias("facts"),
        count_facts_where(f"{key} IS NULL").alias("keyless"),
        count_facts_where(f"{key} IS NOT NULL AND matches = 0").alias("orphaned"),
        count_facts_where("matches > 1").alias("multiplied"),
        sum_or_zero(expr("facts * matches")).alias("joined_rows"),
        count_if(col("facts") == 0).alias("unused_keys"),
    )


def measure_distribution_skew(
    tables: Iterable[tuple[Table, DataFrame]], top_n: int = 10
) -> DataFrame:
    """Return the most frequent values of each table's distribution key, counting null as a value.

    ``share`` is the value's fraction of the table's rows, and ``times_mean`` is its row count
    divided by the mean row count per value.
    """

    def count_by_key(table: Table, df: DataFrame) -> DataFrame:
        key = table.bucket_by or table.partition_by
        counts = df.groupBy(key).agg(F.sum(fact_weight(df)).alias("row_count"))
        key_value = col(key).cast("string").alias("key_value")
        return counts.select(table_name_column(table), key_value, "row_count")

    counts = scratch.materialize(
        union_all(count_by_key(*pair) for pair in tables), "key-counts"
    )
    totals = counts.groupBy("table_name").agg(
        F.sum("row_count").alias("table_rows"), avg("row_count").alias("mean_rows")
    )
    top_keys = top_per_group(
        counts, ["table_name"], [desc("row_count"), "key_value"], top_n
    )
    return top_keys.join(totals, "table_name").selectExpr(
        "table_name",
        "place",
        "key_value",
        "row_count",
        "row_count / table_rows AS share",
        "row_count / mean_rows AS times_mean",
    )
