"""Window functions for groups too large for one task.

A regular window sorts each group in a single task. Here the caller passes a ``slice_by`` expression
that is non-decreasing in the sort order, such as a timestamp truncated to the hour. Windows run
within slices, and a second window, over one row per slice, propagates results across slice
boundaries. The result matches that of a regular window. Keys and slices must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from spinmart import scratch


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Return ``keys``, ``order_by`` and ``next``: the next row's ``order_by`` columns, or null."""
    order_struct = struct(*order_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    with_next = df.select(*keys, *order_by, slice_by.alias("_slice")).withColumns(
        {
            "next": lead(order_struct).over(slice_window),
            "_head": first(order_struct).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    boundary_rows = with_next.filter("next IS NULL").withColumn(
        "next", lead("_head").over(group_window)
    )
    return (
        with_next.filter("next IS NOT NULL")
        .unionByName(boundary_rows)
        .drop("_slice", "_head")
    )


def find_runs(
    df: DataFrame, keys: Sequence[str], order_col: str, slice_by: Column, value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal, non-null ``value_col`` values (gaps and islands).

    Each row has ``keys``, ``value_col``, the run's first ``order_col``, its 1-based ``number`` and
    ``until``, the start of the next run. ``order_col`` must be unique within a group.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    # Treat each slice's first row as a run start until the previous slice's last value is known.
    candidate_starts = scratch.materialize(
        df.select(*keys, order_col, value_col, slice_by.alias("_slice"))
        .withColumn("_before", lag(value_col).over(slice_window))
        .filter(~col("_before").eqNullSafe(col(value_col)))
        .withColumns(
            {
                "_nth": row_number().over(slice_window),
                "_next": lead(order_col).over(slice_window),
            }
        ),
        "run-starts",
    )
    slice_stats = candidate_starts.groupBy(*keys, "_slice").agg(
        count("*").alias("_starts"),
        F.min(struct(order_col, value_col, "_next")).alias("_first"),
        max_by(value_col, order_col).alias("_last"),
    )

    group_window = Window.partitionBy(*keys)
    previous_value = lag("_last").over(group_window.orderBy("_slice"))
    preceding_slices, following_slices = (
        group_window.orderBy(direction("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for direction in (asc, desc)
    )
    continues_run = previous_value.eqNullSafe(col("_first")[value_col]).cast("int")
    first_run_start = expr(f"if(_goes_on = 1, _first._next, _first.{order_col})")
    boundary_state = slice_stats.withColumn("_goes_on", continues_run).select(
        *keys,
        "_slice",
        "_goes_on",
        expr("sum(_starts - _goes_on)").over(preceding_slices).alias("_offset"),
        F.min(first_run_start).over(following_slices).alias("_then"),
    )
    run_starts = candidate_starts.join(boundary_state, [*keys, "_slice"]).filter(
        "_nth > _goes_on"
    )
    number_expr = "nvl(_offset, 0) + _nth - _goes_on AS number"
    until_expr = "nvl(_next, _then) AS until"
    return run_starts.selectExpr(*keys, value_col, order_col, number_expr, until_expr)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    value: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value``, and ``group_total``."""
    sliced = df.withColumn("_slice", slice_by)
    group_window = Window.partitionBy(*keys)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_total").over(group_window.orderBy("_slice")) - col("_total")
            ).alias("_offset"),
            F.sum("_total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns,
        (col("_offset") + F.sum(value).over(running_window)).alias("running_total"),
        "group_total",
    )


def with_nearest_markers(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_by: Column,
    marker_col: str,
) -> DataFrame:
    """Add ``below`` and ``above``: the nearest marker at or before, and at or after, each row.

    ``marker_col`` is either null or a struct whose first field is the row's ``order_col``. Applied
    to a union of query rows and candidate rows, this acts as an as-of join.
    """
    sliced = df.withColumn("_slice", slice_by)
    group_window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    boundary_markers = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(marker_col).alias("_last"), F.min(marker_col).alias("_first"))
        .select(
            *keys,
            "_slice",
            F.max("_last").over(group_window.orderBy("_slice")).alias("_below"),
            F.min("_first").over(group_window.orderBy(desc("_slice"))).alias("_above"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice")
    return sliced.join(boundary_markers, [*keys, "_slice"]).select(
        *df.columns,
        coalesce(
            F.max(marker_col).over(slice_window.orderBy(order_col)), "_below"
        ).alias("below"),
        coalesce(
            F.min(marker_col).over(slice_window.orderBy(desc(order_col))), "_above"
        ).alias("above"),
    )
