"""Machine learning jobs for a dataset directory. All models train only on the staged data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinmart.models import (
    churn,
    forecast,
    recommendations,
    release_years,
    segments,
    unusual_accounts,
)
from spinmart.sources.dataset import Dataset
from spinmart.warehouse.store import Warehouse

CHURN_CUTOFF = datetime(2020, 12, 28)
FORECAST_START = datetime(2021, 1, 25)


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten unplayed song recommendations for each listener."""
    warehouse = Warehouse.temporary(spark)
    table = recommendations.RECOMMENDATIONS
    warehouse.rewrite(
        table, recommendations.recommend(Dataset(spark, data_dir).events())
    )
    return warehouse.read(table)


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = CHURN_CUTOFF
) -> DataFrame:
    """Predict each user's probability of having no plays in the four weeks from ``cutoff``."""
    return churn.predict_churn_risk(Dataset(spark, data_dir).events(), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by play count, artist variety and subscription level."""
    return segments.segment_listeners(Dataset(spark, data_dir).events())


def hourly_plays_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast hourly plays for the week beginning at ``start``."""
    return forecast.forecast_week(Dataset(spark, data_dir).events(), start)


def song_year_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the release year of each newly delivered song."""
    dataset = Dataset(spark, data_dir)
    return release_years.estimate_years(dataset.songs(), dataset.new_songs())


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per account and flag those that appear shared or automated."""
    return unusual_accounts.score_accounts(Dataset(spark, data_dir).events())
