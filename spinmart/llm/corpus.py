"""Helpers for a corpus: a directory of documents and related tables stored as Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spinmart import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(filesystem.escape_glob(f"{data_dir}/{name}.parquet"))


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of the ID string modulo ``num_folds`` is ``fold``; false for nulls."""
    checksum = crc32(col(id_column).cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
