"""Audience reports: active users, listening habits, retention and upgrades.

Window functions here run over each user's distinct days, so even the most active account has at
most one row per calendar day in its window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from spinmart import scratch
from spinmart.functions.events import is_play, all_not_null
from spinmart.functions.numbers import is_finite, sum_or_zero, truncating_div
from spinmart.functions.timestamps import (
    HOUR_MS,
    is_valid_epoch_ms,
    utc_date,
    week_start,
)
from spinmart.operators.joins import skew_aware_join
from spinmart.operators.ranking import weighted_mode

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def compute_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active users and new users for each day with activity.

    On any day, a user is counted via their most recent active day. Each active day therefore covers
    the days until the user's next one, so counts can be summed without deduplicating users.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    user_window = Window.partitionBy("userid").orderBy("day")
    user_days = (
        _filter_valid_events(events)
        .select("userid", utc_date("ts").alias("day"))
        .distinct()
    )
    daily_coverage = (
        user_days.select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("reach"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "reach")
        .agg(count("*").alias("users"), count_if("is_first").alias("new_users"))
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
    )

    def sum_within_days(days: int, count_col: str) -> Column:
        return F.sum(when(col("age") < days, col(count_col)))

    return (
        daily_coverage.groupBy(date_add("day", col("age")).alias("event_day"))
        .agg(
            *(
                sum_within_days(days, "users").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            sum_within_days(1, "new_users").alias("new_users"),
        )
        .filter(all_not_null("new_users"))
    )


def build_listener_profiles(events: DataFrame) -> DataFrame:
    """Summarize each listener's play volume, artist count, top artist and longest daily streak."""
    plays = _filter_valid_events(events).filter(is_play())
    seconds = when(is_finite(col("length")) & (col("length") > 0), col("length"))
    play_stats = (
        plays.groupBy("userid", "artist")
        .agg(count("*").alias("plays"), F.sum(seconds).alias("seconds"))
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            sum_or_zero("seconds").alias("track_seconds"),
            count("artist").alias("artists"),
            weighted_mode(col("artist"), col("plays")).alias("top_artist"),
        )
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    day_number = row_number().over(Window.partitionBy("userid").orderBy("day"))
    streak_stats = (
        plays.select("userid", utc_date("ts").alias("day"))
        .distinct()
        .withColumn("streak", unix_date("day") - day_number)
        .groupBy("userid", "streak")
        .count()
        .groupBy("userid")
        .agg(
            F.sum("count").cast("int").alias("play_days"),
            F.max("count").cast("int").alias("longest_streak"),
        )
    )
    return play_stats.join(streak_stats, "userid")


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that is active in each week since."""
    user_cohorts = (
        events.filter(all_not_null("userid") & is_valid_epoch_ms("registration"))
        .groupBy("userid")
        .agg(F.min("registration").alias("joined"))
        .select("userid", week_start(utc_date("joined")).alias("cohort_week"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_users")
    )
    user_weeks = (
        _filter_valid_events(events)
        .select("userid", week_start(utc_date("ts")).alias("week"))
        .distinct()
    )
    week_offset = truncating_div(datediff("week", "cohort_week"), 7).cast("int")
    return (
        user_weeks.join(user_cohorts, "userid")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_offset",
            "cohort_users",
            "active_users",
            "active_users / cohort_users AS retention",
        )
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users at each step of the ordered funnel: free play, plans page, upgrade, paid play.

    Users are counted in the week of their first free play.
    """
    valid_events = _filter_valid_events(events)

    def play_ts(level: str) -> Column:
        return when(col("level") == level, col("ts"))

    def get_first_visit(page: str, previous_step: DataFrame) -> DataFrame:
        """Return each user's first visit to ``page`` after the previous step's ``reached`` time."""
        visits = valid_events.filter(col("page") == page).select("userid", "ts")
        later_visits = skew_aware_join(
            visits, previous_step.select("userid", "reached"), ["userid"]
        )
        later_visits = later_visits.filter(col("ts") > col("reached"))
        return later_visits.groupBy("userid").agg(F.min("ts").alias("reached"))

    free_listeners = scratch.materialize(
        valid_events.filter(is_play())
        .groupBy("userid")
        .agg(
            F.min(play_ts("free")).alias("reached"),
            F.max(play_ts("paid")).alias("last_paid"),
        )
        .filter(all_not_null("reached")),
        "free-listeners",
    )
    plan_visitors = scratch.materialize(
        get_first_visit("Plans", free_listeners), "plan-visitors"
    )
    upgraded_users = get_first_visit("UpgradeDone", plan_visitors)
    return (
        free_listeners.join(
            plan_visitors.withColumnRenamed("reached", "saw_plans"), "userid", "left"
        )
        .join(upgraded_users.withColumnRenamed("reached", "upgraded"), "userid", "left")
        .groupBy(week_start(utc_date("reached")).alias("week_start"))
        .agg(
            count("*").alias("listened"),
            count("saw_plans").alias("saw_plans"),
            count("upgraded").alias("upgraded"),
            count_if(col("last_paid") > col("upgraded")).alias("played_paid"),
            (avg(col("upgraded") - col("reached")) / HOUR_MS).alias(
                "mean_hours_to_upgrade"
            ),
        )
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null user id and a valid timestamp."""
    return events.filter(all_not_null("userid") & is_valid_epoch_ms("ts"))
