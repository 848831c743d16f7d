"""Job entry points that run the analytical reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from spinmart.analytics import (
    affinity,
    audience,
    catalog,
    charts,
    operations,
    sessions,
    sketches,
)
from spinmart.analytics.star_reports import compute_monthly_audience
from spinmart.plans import runs
from spinmart.sources.dataset import Dataset
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.views import StarView


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs of each week, with their previous week's rank."""
    return charts.build_weekly_chart(_load_weighted_facts(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per listener location, with their lift."""
    return charts.get_top_artists_by_location(_load_weighted_facts(spark, data_dir))


def plays_calendar_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with all subtotals."""
    return charts.build_calendar_cube(_load_weighted_facts(spark, data_dir))


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of listening, weighted by play and by listener."""
    return charts.compute_artist_shares(_load_weighted_facts(spark, data_dir))


def platform_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device platform's monthly share of plays."""
    return charts.compute_platform_shares(_load_weighted_facts(spark, data_dir))


def catalog_use_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog songs played at least once, by release decade."""
    return catalog.compute_catalog_usage_by_decade(
        _load_weighted_facts(spark, data_dir), Dataset(spark, data_dir).songs()
    )


def artist_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists, plays and listeners per five-degree grid cell of artist location."""
    return catalog.aggregate_artists_by_grid_cell(
        _load_weighted_facts(spark, data_dir), Dataset(spark, data_dir).songs()
    )


def star_audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly audience by decade from the star schema after a newer batch is staged."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    runs.append_run(warehouse, runs.TypedDelivery(dataset.events(), dataset.songs()))
    runs.stage(warehouse, runs.TypedDelivery(dataset.new_events(), dataset.new_songs()))
    return compute_monthly_audience(warehouse)


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and new users for each day."""
    return audience.compute_rolling_active_users(Dataset(spark, data_dir).events())


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's play volume, artist count, top artist and longest daily streak."""
    return audience.build_listener_profiles(Dataset(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each registration-week cohort."""
    return audience.compute_cohort_retention(Dataset(spark, data_dir).events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free listeners who reach each funnel step: plans page, upgrade and paid play."""
    return audience.compute_upgrade_funnel(Dataset(spark, data_dir).events())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each signed-in session's time span, events, plays, and entry and exit pages."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).events())


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each track is skipped within its first 30 seconds."""
    return sessions.compute_skip_rates(Dataset(spark, data_dir).events())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and median duration of each page transition."""
    return sessions.compute_page_transitions(Dataset(spark, data_dir).events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return operations.compute_daily_peak_concurrency(Dataset(spark, data_dir).events())


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly error rates and flag spikes relative to the preceding 24 hours."""
    return operations.compute_hourly_error_rates(Dataset(spark, data_dir).events())


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists that co-occur with each artist in the most sessions."""
    return affinity.get_related_artists(Dataset(spark, data_dir).events())


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of artists that are frequently played in the same session."""
    return affinity.find_frequent_artist_sets(Dataset(spark, data_dir).events())


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids into identities based on shared names."""
    return affinity.cluster_artist_ids(Dataset(spark, data_dir).songs())


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over the transitions between consecutive plays."""
    return affinity.compute_track_pagerank(Dataset(spark, data_dir).events())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of consecutively played artists."""
    return affinity.detect_artist_communities(Dataset(spark, data_dir).events())


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who have played similar sets of songs."""
    return affinity.find_similar_listeners(Dataset(spark, data_dir).events())


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store audience sketches, then estimate each artist's listeners using only the sketches."""
    warehouse = Warehouse.temporary(spark)
    sketches.store_audience_sketches(warehouse, Dataset(spark, data_dir).events())
    return sketches.estimate_artist_audience(warehouse.read(sketches.AUDIENCE_SKETCHES))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session length, per month and overall."""
    return sketches.compute_session_length_percentiles(
        Dataset(spark, data_dir).events()
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tracks that account for a large share of all plays."""
    return sketches.find_heavy_hitter_tracks(Dataset(spark, data_dir).events())


def _load_weighted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return StarView(Dataset(spark, data_dir)).weighted_facts()
