"""Helpers for date-partitioned tables, so that a load reads only the days it affects.

Tables are partitioned by week, because partitioning by day and load would create too many
directories. Within a week, files are clustered by day so scans can skip on Parquet statistics.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from spinmart.functions.timestamps import week_start
from spinmart.schemas import Columns
from spinmart.warehouse.table import Table

# None represents rows with a null day.
Days = Collection[date | None]


def date_partitioned_table(name: str, columns: Columns) -> Table:
    """Define a load-tracked table with ``columns`` plus ``day`` and the ``week`` partition column."""
    all_columns = {**columns, "day": "date", "week": "date"}
    return Table(
        name, all_columns, partition_by="week", cluster_by="day", track_loads=True
    )


def with_date_partitions(df: DataFrame, day: Column) -> DataFrame:
    """Add the ``day`` clustering column and the ``week`` partition column."""
    return df.withColumn("day", day).withColumn("week", week_start(col("day")))


def collect_distinct_days(df: DataFrame) -> Days:
    """Collect distinct ``day`` values. The result is bounded by the date range, not data volume."""
    return {day for (day,) in df.select("day").distinct().collect()}


def expand_days(days: Days, before: int, after: int) -> Days:
    """Return each non-null day with the ``before`` preceding and ``after`` following days."""
    offsets = range(-before, after + 1)
    ordinals = {day.toordinal() + offset for day in days if day for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def build_day_filter(days: Days) -> Column:
    """Build a predicate for ``days`` that enables partition pruning and row group skipping."""
    dates = {day for day in days if day}
    weeks = {day - timedelta(days=day.weekday()) for day in dates}

    def build_in_predicate(column: str, values: set[date]) -> str:
        literals = ", ".join(f"DATE '{value}'" for value in sorted(values))
        predicate = f"{column} IN ({literals})" if values else "false"
        return f"({predicate} OR {column} IS NULL)" if None in days else predicate

    return expr(
        f"{build_in_predicate('week', weeks)} AND {build_in_predicate('day', dates)}"
    )
