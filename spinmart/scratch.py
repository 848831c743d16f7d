"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached on executors, so they survive
executor loss. Each scratch directory is unique and is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from spinmart import filesystem
from spinmart.frames import with_session_config

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COMPRESSION = "zstd"
# Maximum partitions a task writes at once. Together their files buffer one default-size row group.
MOST_FOLDERS, ROW_GROUP_BYTES = 8, 128 << 20


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, one is created in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spinmart-"))
    return sc.getCheckpointDir()


def create_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory; ``label`` is only a debugging aid."""
    path = f"{get_shared_root(spark)}/spinmart-{label}-{uuid.uuid4().hex}"
    return filesystem.create_temp_dir(spark, path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write the result to Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_folder(rows.sparkSession, label))


@contextmanager
def materialized(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit, as long-running streams require.

    ``partition_by`` names a column with at most :data:`MOST_FOLDERS` distinct values. Filters on
    it benefit from partition pruning. It becomes the last column of the result.
    """
    folder = create_folder(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        filesystem.remove_temp_dir(rows.sparkSession, folder)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest ``kept`` checkpoints."""

    def __init__(self, spark: SparkSession, label: str, kept: int = 1) -> None:
        self._spark = spark
        self._label = label
        self._kept = kept
        self._folders: list[str] = []

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`. ``rows`` may depend on the retained checkpoints."""
        self._folders.append(create_folder(self._spark, self._label))
        materialized_df = _write_and_read(rows, self._folders[-1])
        if len(self._folders) > self._kept:
            filesystem.remove_temp_dir(self._spark, self._folders.pop(0))
        return materialized_df

    def discard_latest(self) -> None:
        """Delete the latest checkpoint when the loop will not continue from it."""
        filesystem.remove_temp_dir(self._spark, self._folders.pop())


def materialize_and_measure(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregates over all rows."""
    materialized_df = materialize(rows, label)
    metrics_df = materialized_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialized_df, metrics_df.collect()[0].asDict()


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    writer = (
        _create_partitioned_writer(rows, partition_by) if partition_by else rows.write
    )
    writer.mode("append").parquet(folder, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(folder)
    )


def _create_partitioned_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Create a writer with one open file per partition, avoiding Spark's default per-task sort."""
    # Spark falls back to sorting as soon as it has this many files open.
    configured_df = with_session_config(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": MOST_FOLDERS + 1}
    )
    writer = configured_df.write.option(
        "parquet.block.size", ROW_GROUP_BYTES // MOST_FOLDERS
    )
    # Each open file would hold its own encoding dictionaries, and switching between them is slow.
    return writer.option("parquet.enable.dictionary", False).partitionBy(column)
