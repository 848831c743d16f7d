"""Exact integer arithmetic and guards against null or non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit


def truncating_div(value: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Spark's ``/`` would cast them to double."""
    return call_function("div", value, lit(divisor))


def floor_div(value: str, divisor: int) -> Column:
    """Divide an integer column or SQL expression, rounding toward negative infinity."""
    return expr(f"({value}) div {divisor} - CAST(({value}) % {divisor} < 0 AS int)")


def is_finite(value: Column) -> Column:
    """False for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for an empty or all-null group."""
    return coalesce(F.sum(value), lit(0))
