"""Exact medians without gathering a group's values in one place, as ``median`` would."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor

from spinmart import scratch
from spinmart.functions.numbers import truncating_div
from spinmart.operators.sequences import with_running_total


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, slice_width: float = 100_000
) -> DataFrame:
    """Return ``keys``, the group's ``count`` and the ``median`` of its non-null ``value``.

    For an even count the median is the mean of the middle two. Equal values are counted first,
    and no task then sees more of a group than the different values within one ``slice_width``.
    """
    histogram = rows.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    histogram = scratch.materialize(histogram, "histogram")
    ranked = with_running_total(
        histogram, keys, [value], floor(col(value) / slice_width), col("count")
    )
    lower_middle = truncating_div(col("group_total") + 1, 2)
    upper_middle = truncating_div(col("group_total"), 2) + 1
    in_the_middle = (col("running_total") >= lower_middle) & (
        col("running_total") - col("count") < upper_middle
    )
    return (
        ranked.filter(in_the_middle)
        .groupBy(*keys)
        .agg(
            F.max("group_total").alias("count"),
            avg(col(value).cast("double")).alias("median"),
        )
    )
