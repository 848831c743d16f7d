"""Schema drift and arrival lag reports for raw JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from spinmart import scratch
from spinmart.functions.timestamps import is_valid_epoch_ms, utc_date
from spinmart.schemas import EVENT_COLUMNS
from spinmart.sources.records import is_valid_record, count_object_shapes


def profile_json_keys(raw_df: DataFrame) -> DataFrame:
    """Count JSON objects by ``source``, top-level key and value type.

    This exposes new or misspelled keys, which a fixed schema silently ignores.
    """
    # Append a null sentinel entry to each shape, so that the same pass also counts the objects.
    entries = count_object_shapes(raw_df.select("source", "body"), ["source"]).select(
        "source", "records", inline(array_append("kinds", lit(None)))
    )
    counts = entries.groupBy("source", "json_key", "kind").agg(
        F.sum("records").alias("records")
    )
    counts = scratch.materialize(counts, "keys")
    object_counts = counts.filter(col("kind").isNull()).selectExpr(
        "source", "records AS objects"
    )
    return (
        counts.filter(col("kind").isNotNull())
        .join(object_counts, "source")
        .selectExpr(
            "source", "json_key", "kind", "records", "records / objects AS share"
        )
    )


def measure_arrival_lag(records: DataFrame) -> DataFrame:
    """Count parsed log records, files and redelivered records by arrival day and days of lag.

    A record counts as ``resent`` if it duplicates an earlier one. The longest significant lag
    determines the lookback window that each load needs.
    """
    arrival_day = col("arrived_at").cast("date")
    arrivals = records.filter(is_valid_record() & is_valid_epoch_ms("ts")).select(
        struct(*EVENT_COLUMNS).alias("event"),
        struct("file_path", arrival_day.alias("day")).alias("file"),
        utc_date("ts").alias("event_day"),
        arrival_day.alias("arrival_day"),
    )
    # A single pass yields one row per file and one per distinct event with its first arrival day.
    by_file = ["event_day", "file"]
    by_event = ["event_day", "event"]
    groups = arrivals.groupingSets(
        [by_file, by_event], "event_day", "file", "event"
    ).agg(F.min("arrival_day").alias("arrival_day"), count("*").alias("records"))
    records_in_files = F.sum(when(col("file").isNotNull(), col("records")))
    days_late = datediff("arrival_day", "event_day").alias("days_late")
    return groups.groupBy("arrival_day", days_late).agg(
        records_in_files.alias("records"),
        count("file").alias("files"),
        (records_in_files - count("event")).alias("resent"),
    )
