"""Helpers for creating, combining and estimating the size of DataFrames."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinmart.schemas import to_ddl

# Below this input size, an extra Spark job costs more than the shuffle it would save.
BULKY_BYTES = 8 << 20

_GENERATE_NODE_PATTERN = re.compile(r"^[ :+-]*Generate ", re.MULTILINE)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python workers."""
    records = list(rows)
    table = pa.table(
        {name: [row[i] for row in records] for i, name in enumerate(columns)}
    )
    return spark.createDataFrame(table, to_ddl(columns))


def create_int_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[int]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of integers, inlined as literals in the query plan."""
    values = ", ".join(
        f"({', '.join(f'{number:d}L' for number in row)})" for row in rows
    )
    if not values:
        return spark.range(0).select(*(col("id").alias(name) for name in columns))
    return spark.sql(f"VALUES {values}").toDF(*columns)


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to a temporary column name until it collides with no column in ``dfs``."""
    existing_columns = {column.lower() for df in dfs for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def with_session_config(rows: DataFrame, config: Mapping[str, str | int]) -> DataFrame:
    """Bind ``rows`` to a cloned session with ``config`` applied, so other jobs are unaffected."""
    spark = rows.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in config.items():
        cloned_session.conf.set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, rows._jdf.logicalPlan()),
        cloned_session,
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Check the optimizer's size estimate against the session's broadcast threshold.

    The estimate ignores rows added by ``explode``, so plans that use it are never broadcastable.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    plan = rows._jdf.queryExecution().optimizedPlan()
    return int(
        plan.stats().sizeInBytes()
    ) <= threshold and not _GENERATE_NODE_PATTERN.search(plan.treeString())


def has_large_input(rows: DataFrame) -> bool:
    """Return whether the sources of ``rows`` are large enough to justify a data reduction pass."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return sum(sizes) >= BULKY_BYTES
