"""Predict churn: the probability that a user has no plays in the weeks after a cutoff.

The model is trained as of one horizon earlier, so all training labels are known by the cutoff.
No data at or after the cutoff leaks into the model or its features.
"""

from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr, lit

from spinmart import scratch
from spinmart.functions.events import CLOSING_PAGE, is_play, all_not_null
from spinmart.functions.numbers import floor_div
from spinmart.functions.timestamps import DAY_MS, epoch_ms

# Earlier timestamps come from devices with unset clocks and cannot be used to measure inactivity.
MIN_VALID_EVENT_TIME = datetime(2000, 1, 1)
_L2_PENALTY = 0.02
_IDLE_DAYS = "coalesce(-max(last_seen), 0)"

# Aggregates over a user's active days before the as-of date; day -1 is the day before it.
_FEATURES = {
    "log_plays": "log1p(sum(plays))",
    "log_plays_7d": "log1p(sum(if(day >= -7, plays, 0)))",
    "log_plays_28d": "log1p(sum(if(day >= -28, plays, 0)))",
    "log_days": "log1p(count(*))",
    "log_days_28d": "log1p(count_if(day >= -28))",
    "idle_days": _IDLE_DAYS,
    "log_idle_days": f"log1p({_IDLE_DAYS})",
    "only_unset_clocks": "max(last_seen) IS NULL",
    "paid_share": "sum(paid_events) / sum(events)",
    "has_closed": "sum(closings) > 0",
}


def predict_churn_risk(
    events: DataFrame, cutoff: datetime, horizon_days: int = 28
) -> DataFrame:
    """Return ``plays_before``, ``churned`` and ``risk`` for each user seen before ``cutoff``.

    ``churned`` is the observed label: whether the user had no plays in the next ``horizon_days``.
    """
    daily_activity = scratch.materialize(
        _aggregate_daily_activity(events, epoch_ms(cutoff), horizon_days), "user-days"
    )
    train_df, counts = scratch.materialize_and_measure(
        _build_labelled_features(daily_activity, -horizon_days, horizon_days),
        "churn-examples",
        users=count("*"),
        churned=count_if("churned"),
    )
    scoring_df = _build_labelled_features(daily_activity, 0, horizon_days)
    if 0 < counts["churned"] < counts["users"]:
        risk = _predict_probability(
            _fit_logistic_regression(
                train_df.withColumn("label", col("churned").cast("double"))
            )
        )
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = lit((counts["churned"] + 1) / (counts["users"] + 2))
    # Round off floating-point noise caused by nondeterministic summation order across tasks.
    return scoring_df.select(
        "userid", "plays_before", "churned", F.round(risk, 6).alias("risk")
    )


def _fit_logistic_regression(train_df: DataFrame) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights, with the intercept last.

    MLlib's solution depends on the order in which task results are summed. One extra Newton step
    roughly doubles the number of correct digits, so reruns agree at the reported precision.
    """
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    estimator = LogisticRegression(regParam=_L2_PENALTY, tol=1e-9, maxIter=2**31 - 1)
    model = estimator.fit(assembler.transform(train_df))
    weights = np.append(model.coefficients.toArray(), model.intercept)

    inputs = [*(f"double({name})" for name in _FEATURES), "1d"]
    agg_exprs = (
        [f"coalesce(var_samp({x}), 0)" for x in inputs],
        [f"avg((risk - label) * {x})" for x in inputs],
        [f"avg(risk * (1 - risk) * {x} * {y})" for x in inputs for y in inputs],
    )
    scored = train_df.withColumn("risk", _predict_probability(weights))
    stats = scored.selectExpr(
        *(f"array({', '.join(exprs)})" for exprs in agg_exprs)
    ).first()
    variances, loss_gradient, loss_hessian = map(np.array, stats)
    # MLlib penalises standardised weights and fixes the weight of a constant feature at zero.
    trainable = np.append(variances[:-1] > 0, True)
    gradient = loss_gradient + _L2_PENALTY * variances * weights
    hessian = loss_hessian.reshape(len(inputs), -1) + np.diag(_L2_PENALTY * variances)
    weights[trainable] -= np.linalg.lstsq(
        hessian[np.ix_(trainable, trainable)], gradient[trainable], rcond=None
    )[0]
    return weights


def _predict_probability(weights: np.ndarray) -> Column:
    *coefficients, intercept = weights.tolist()
    terms = (
        col(name).cast("double") * coef for name, coef in zip(_FEATURES, coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


def _aggregate_daily_activity(
    events: DataFrame, cutoff_ms: int, horizon_days: int
) -> DataFrame:
    """Aggregate events per user and day up to the horizon. Times are in days from the cutoff."""
    ms_since_cutoff = f"greatest(ts, {epoch_ms(datetime.min)}) - {cutoff_ms}"
    is_valid_ts = f"ts >= {epoch_ms(MIN_VALID_EVENT_TIME)}"
    return (
        events.filter(
            all_not_null("userid") & (col("ts") < cutoff_ms + horizon_days * DAY_MS)
        )
        .groupBy("userid", floor_div(ms_since_cutoff, DAY_MS).alias("day"))
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(col("level") == "paid").alias("paid_events"),
            count_if(col("page") == CLOSING_PAGE).alias("closings"),
            expr(
                f"max({ms_since_cutoff}) FILTER (WHERE {is_valid_ts}) / {DAY_MS} AS last_seen"
            ),
        )
    )


def _build_labelled_features(
    daily_activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build user features from before ``as_of_day`` and churn labels from the following horizon."""
    daily_activity = daily_activity.withColumns(
        {name: col(name) - as_of_day for name in ("day", "last_seen")}
    )
    features = (expr(agg_expr).alias(name) for name, agg_expr in _FEATURES.items())
    history_by_user = daily_activity.filter("day < 0").groupBy("userid")
    retained = daily_activity.filter(f"day >= 0 AND day < {horizon_days} AND plays > 0")
    return (
        history_by_user.agg(F.sum("plays").alias("plays_before"), *features)
        .join(
            retained.selectExpr("userid", "false AS churned").distinct(),
            "userid",
            "left",
        )
        .fillna(True, "churned")
    )
