"""Column-level data profiling reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    when,
)

from spinmart.frames import union_all
from spinmart.functions.numbers import sum_or_zero
from spinmart.functions.text import truncate_to_bytes

# Default size of a text column in SQL warehouses when no length is declared.
DEFAULT_TEXT_BYTES = 256


def column_profile(table: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count of each column.

    String columns also get an empty-string count and a maximum byte length. Columns of the same
    type are unpivoted and counted together, so each is scanned once and frequent values are
    partially aggregated before the shuffle.
    """

    def count_values(data_type: str) -> DataFrame:
        byte_length = (
            octet_length("value") if data_type == "string" else lit(None).cast("int")
        )
        counts = (
            _unpivot_columns(table, data_type).groupBy("column_name", "value").count()
        )
        has_value = col("value").isNotNull().alias("has_value")
        return counts.select(
            "column_name", "count", has_value, byte_length.alias("bytes")
        )

    # Add a zero-count placeholder row per column, so that an empty table still has a profile.
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        explode(lit(table.columns)).alias("column_name"),
        lit(0).alias("count"),
        lit(False).alias("has_value"),
        lit(None).alias("bytes"),
    )
    data_types = dict.fromkeys(data_type for _, data_type in table.dtypes)
    is_string = col("column_name").isin(_get_columns_of_type(table, "string"))
    empty_count = sum_or_zero(when(col("bytes") == 0, col("count")))
    return (
        union_all([*map(count_values, data_types), placeholders])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~col("has_value"), col("count"))).alias("null_count"),
            count_if("has_value").alias("distinct_count"),
            when(is_string, empty_count).alias("empty_count"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def overlong_texts(table: DataFrame, max_bytes: int = DEFAULT_TEXT_BYTES) -> DataFrame:
    """Return each column's distinct strings longer than ``max_bytes`` and their truncated form."""
    return (
        _unpivot_columns(table, "string")
        .filter(octet_length("value") > max_bytes)
        .groupBy("column_name", col("value").alias("full_text"))
        .count()
        .select(
            "column_name",
            "full_text",
            octet_length("full_text").alias("byte_length"),
            length("full_text").alias("code_points"),
            col("count").alias("row_count"),
            truncate_to_bytes(col("full_text"), max_bytes).alias("fitted_text"),
        )
    )


def _get_columns_of_type(table: DataFrame, data_type: str) -> list[str]:
    return [name for name, column_type in table.dtypes if column_type == data_type]


def _unpivot_columns(table: DataFrame, data_type: str) -> DataFrame:
    return table.unpivot(
        [], _get_columns_of_type(table, data_type), "column_name", "value"
    )
