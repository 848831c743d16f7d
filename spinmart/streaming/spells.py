"""Sessionize plays into spells (periods of continuous listening), allowing arbitrarily late data.

A late play can extend an existing spell or merge two spells. Rewriting the affected date partitions
would cost far more than processing the batch, so the table is an append-only changelog: -1 retracts
a spell and +1 inserts its replacement. :func:`get_current_spells` sums the changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from spinmart import scratch
from spinmart.functions.events import is_play, all_not_null
from spinmart.functions.numbers import floor_div
from spinmart.functions.timestamps import DAY_MS, MINUTE_MS, clamped_utc_date
from spinmart.streaming.runner import StreamTarget
from spinmart.warehouse.days import (
    expand_days,
    date_partitioned_table,
    collect_distinct_days,
    build_day_filter,
    with_date_partitions,
)
from spinmart.warehouse.store import Warehouse

READS = ("page", "userid", "ts")

MAX_GAP_MS = 30 * MINUTE_MS

SPELL_COLUMNS = {
    "userid": "bigint",
    "start_ts": "bigint",
    "end_ts": "bigint",
    "plays": "bigint",
}

# Spells are partitioned by start date. The rare spells lasting a day or more go in the null
# partition, so matching a play only requires scanning that partition and the surrounding dates.
SPELLS = date_partitioned_table("listening_spells", {**SPELL_COLUMNS, "change": "int"})


def track_spells(events: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain each user's spells, including those in progress, in ``listening_spells``."""
    plays = events.filter(is_play() & all_not_null("userid") & (col("ts") > 0))
    target.prepare(SPELLS)
    return target.start(plays.select("userid", "ts"), add_plays)


def add_plays(warehouse: Warehouse, plays: DataFrame, load_id: str) -> None:
    """Merge a micro-batch of (userid, ts) rows into the stored spells."""
    warehouse.create(SPELLS)
    with scratch.materialized(
        _preaggregate_plays(plays), "spell-fragments"
    ) as new_intervals:
        days = expand_days(
            collect_distinct_days(_with_partition_columns(new_intervals)),
            before=2,
            after=1,
        )
        existing_changes = warehouse.read_other_loads(SPELLS, load_id).filter(
            build_day_filter({*days, None})
        )
        existing_spells = get_current_spells(
            existing_changes.join(new_intervals, "userid", "left_semi")
        )
        changes = _build_changelog(
            existing_spells,
            _merge_intervals(new_intervals.unionByName(existing_spells)),
        )
        warehouse.append(SPELLS, _with_partition_columns(changes), load_id)


def get_current_spells(changes: DataFrame) -> DataFrame:
    """Return the spells inserted into the ``listening_spells`` changelog and not retracted."""
    net_changes = changes.groupBy(*SPELL_COLUMNS).agg(F.sum("change").alias("balance"))
    return net_changes.filter(col("balance") > 0).select(*SPELL_COLUMNS)


def _with_partition_columns(spells: DataFrame) -> DataFrame:
    is_under_one_day = col("end_ts") - col("start_ts") < DAY_MS
    return with_date_partitions(
        spells, when(is_under_one_day, clamped_utc_date("start_ts"))
    )


def _preaggregate_plays(plays: DataFrame) -> DataFrame:
    """Aggregate each user's plays into time buckets of width ``MAX_GAP_MS``.

    Plays in one bucket always belong to the same spell. This leaves at most 48 rows per user per day.
    """
    return (
        plays.groupBy("userid", floor_div("ts", MAX_GAP_MS))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("plays"),
        )
        .select(*SPELL_COLUMNS)
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``MAX_GAP_MS`` apart."""
    user_window = Window.partitionBy("userid").orderBy("start_ts", "end_ts")
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("start_ts") - prev_max_end_ts > MAX_GAP_MS)
        .withColumn("spell", count_if("opens").over(user_window))
        .groupBy("userid", "spell")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("plays").alias("plays"),
        )
        .select(*SPELL_COLUMNS)
    )


def _build_changelog(old_spells: DataFrame, new_spells: DataFrame) -> DataFrame:
    """Return changelog rows: -1 for spells only in ``old_spells``, +1 for those only in ``new_spells``."""
    return (
        new_spells.withColumn("change", lit(1))
        .unionByName(old_spells.withColumn("change", lit(-1)))
        .groupBy(*SPELL_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
