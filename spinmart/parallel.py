"""Cluster utilization helpers for partition sizing, caching and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a shuffle stage: at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before costly per-row work, unless it has more partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that straggler tasks do not leave executors idle.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
