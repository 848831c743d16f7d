"""SCD Type 2 history of user subscription levels, with support for late-arriving events.

A late event can split a validity period, and the start of the second half depends on the user's
next event. That cannot be derived from the periods, so every observed (userid, ts, level) is stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinmart import scratch
from spinmart.frames import union_all
from spinmart.functions.events import all_not_null
from spinmart.functions.timestamps import epoch_hour
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.sequences import find_runs
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

PERIOD_COLUMNS = {
    "userid": "bigint",
    "version_no": "int",
    "level": "string",
    "valid_from": "bigint",
    "valid_to": "bigint",
    "is_current": "boolean",
}

# last_seen is the timestamp of the user's latest observation, used to detect late-arriving events.
LEVEL_HISTORY = Table(
    "user_level_history",
    {**PERIOD_COLUMNS, "last_seen": "bigint"},
    key=("userid", "version_no"),
    sort_by=("userid", "version_no"),
)
LEVEL_OBSERVATIONS = Table(
    "user_level_observations",
    {"userid": "bigint", "ts": "bigint", "level": "string"},
    track_loads=True,
)

_USER_KEY = ["userid"]


def merge_level_history(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Merge a batch of events into the history, producing the same result as a full rebuild.

    Each user's periods are recomputed from their earliest event in the batch onward. Observations
    from other loads are used only for users with late-arriving events.
    """
    warehouse.create(LEVEL_HISTORY)
    observations = events.select(*LEVEL_OBSERVATIONS.columns).filter(
        all_not_null(*LEVEL_OBSERVATIONS.columns)
    )
    warehouse.append(LEVEL_OBSERVATIONS, observations, load_id)
    incoming = warehouse.read_load(LEVEL_OBSERVATIONS, load_id)
    history = warehouse.read(LEVEL_HISTORY)
    affected_users = scratch.materialize(
        _get_affected_users(incoming, history), "affected-users"
    )

    existing = skew_aware_join(
        history, affected_users.select("userid", "since"), _USER_KEY, "left"
    )
    retained_starts = existing.filter(col("valid_from") < col("since")).selectExpr(
        "userid", "valid_from AS ts", "level"
    )
    replayed = skew_aware_join(
        warehouse.read_other_loads(LEVEL_OBSERVATIONS, load_id),
        affected_users.filter("is_late").select("userid", "since"),
        _USER_KEY,
    ).filter(col("ts") >= col("since"))

    periods = _build_validity_periods(
        union_all([retained_starts, replayed.drop("since"), incoming])
    )
    rebuilt = skew_aware_join(
        periods, affected_users.select("userid", "last_seen"), _USER_KEY
    )
    unchanged = existing.filter(col("since").isNull()).drop("since")
    warehouse.rewrite(LEVEL_HISTORY, unchanged.unionByName(rebuilt))


def _get_affected_users(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return each incoming user's earliest timestamp, late-arrival flag and new ``last_seen``."""
    ts_ranges = incoming.groupBy("userid").agg(
        F.min("ts").alias("since"), F.max("ts").alias("until")
    )
    current = history.filter("is_current").select("userid", "last_seen")
    return ts_ranges.join(current, "userid", "left").selectExpr(
        "userid",
        "since",
        "since <= last_seen AS is_late",
        "greatest(until, last_seen) AS last_seen",
    )


def _build_validity_periods(observations: DataFrame) -> DataFrame:
    """Collapse each user's same-level runs into periods, using the max level on timestamp ties."""
    levels = observations.groupBy("userid", "ts").agg(F.max("level").alias("level"))
    return find_runs(levels, _USER_KEY, "ts", epoch_hour("ts"), "level").selectExpr(
        "userid",
        "CAST(number AS int) AS version_no",
        "level",
        "ts AS valid_from",
        "until AS valid_to",
        "until IS NULL AS is_current",
    )
