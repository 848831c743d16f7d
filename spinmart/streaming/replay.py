"""Replay historical data in batches to backfill a stream's tables or test the stream.

Both replay functions are generators: each iteration delivers one batch to the stream's input
directory. Every row appears in exactly one batch.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, unix_millis

from spinmart import filesystem, scratch
from spinmart.sources.archive import LandingZone


def replay_events(
    events: DataFrame, target_dir: str, num_batches: int
) -> Iterator[int]:
    """Replay a table as batches of Parquet files, in stored row order."""
    spark = events.sparkSession
    staging_dir = scratch.create_folder(spark, "replay")
    batched_df = _with_batch_number(events, monotonically_increasing_id(), num_batches)
    batched_df.write.mode("append").partitionBy("instalment").parquet(staging_dir)
    for batch_number in range(num_batches):
        batch_dir = f"{staging_dir}/instalment={batch_number}"
        if filesystem.glob_exists(spark, filesystem.escape_glob(batch_dir)):
            filesystem.move(spark, batch_dir, f"{target_dir}/{batch_number}")
        yield batch_number


def replay_log_files(
    archive: DataFrame, landing_zone: LandingZone, num_batches: int
) -> Iterator[int]:
    """Replay a line archive as batches of text files, in ``arrived_at`` order."""
    arrival_ms = unix_millis(col("arrived_at").cast("timestamp"))
    batched_df = _with_batch_number(archive, arrival_ms, num_batches)
    for batch_number in range(num_batches):
        landing_zone.restore_lines(batched_df.filter(col("instalment") == batch_number))
        yield batch_number


def _with_batch_number(df: DataFrame, sort_key: Column, num_batches: int) -> DataFrame:
    """Assign rows to similarly sized batches, numbered from 0, using quantiles of ``sort_key``."""
    keyed_df = df.withColumn("_position", sort_key)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = keyed_df.approxQuantile("_position", probabilities, 0.01)
    batch_number = sum(
        ((col("_position") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return keyed_df.select(*df.columns, batch_number.alias("instalment"))
