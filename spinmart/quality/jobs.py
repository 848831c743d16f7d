"""Data quality report jobs that run on a dataset directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinmart import scratch
from spinmart.frames import union_all
from spinmart.operators.sieves import different_rows
from spinmart.parallel import run_concurrently, repartition_scan
from spinmart.quality import best_match, columns, differences, keys, matching, raw
from spinmart.sources.dataset import Dataset
from spinmart.warehouse import staging
from spinmart.warehouse.inserts import Staged, populate_star_tables
from spinmart.warehouse.inventory import table_name_column
from spinmart.warehouse.model import (
    ARTISTS,
    DIMENSIONS,
    LOAD_ERRORS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from spinmart.warehouse.star import COPIES
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.views import StarView


def load_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every archived record that fails to load, with its location and reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.create(LOAD_ERRORS)
    parsed_feeds = [
        (staging.LOG_FEED, dataset.parsed_logs()),
        (staging.SONG_FEED, dataset.parsed_song_files()),
    ]
    run_concurrently(
        spark,
        (partial(staging.record_errors, warehouse, *pair) for pair in parsed_feeds),
    )
    return warehouse.read(LOAD_ERRORS)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in the raw logs and catalog files."""
    dataset = Dataset(spark, data_dir)
    archives = [
        (staging.LOG_FEED, dataset.log_archive()),
        (staging.SONG_FEED, dataset.song_archive()),
    ]
    bodies = (
        df.select(lit(feed.source).alias("source"), "body") for feed, df in archives
    )
    return raw.profile_json_keys(repartition_scan(union_all(bodies)))


def log_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late log records arrive and how many are redelivered."""
    return raw.measure_arrival_lag(Dataset(spark, data_dir).parsed_logs())


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, distinct and empty counts and the maximum string length per staging column."""
    return _report_per_staging_table(Dataset(spark, data_dir), columns.column_profile)


def overlong_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged strings that would overflow a 256-byte column."""
    return _report_per_staging_table(Dataset(spark, data_dir), columns.overlong_texts)


def primary_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in the user, song and artist dimensions."""
    view = StarView(Dataset(spark, data_dir))
    tables = (USERS, SONGS, ARTISTS)
    return union_all(
        keys.find_duplicate_keys(table, view.read(table)) for table in tables
    )


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fact rows a join to each dimension would drop or duplicate."""
    view = StarView(Dataset(spark, data_dir))
    facts = view.reusable(
        view.weighted_facts(), COPIES, *(table.key[0] for table in DIMENSIONS)
    )
    return union_all(
        keys.check_referential_integrity(facts, table, view.read(table))
        for table in DIMENSIONS
    )


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most frequent key values of each table that has a distribution key."""
    view = StarView(Dataset(spark, data_dir))
    dimensions = [(table, view.read(table)) for table in (SONGS, TIME)]
    return keys.measure_distribution_skew(
        [(SONGPLAYS, view.weighted_facts()), *dimensions]
    )


def star_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys whose rows change on a rebuild from both deliveries, deduplicated."""
    dataset = Dataset(spark, data_dir)
    live = Warehouse.temporary(spark)
    rebuilt = Warehouse.temporary(spark)
    combined_inputs = (
        dataset.events().union(dataset.new_events()),
        dataset.songs().union(dataset.new_songs()),
    )
    deduped_inputs = (
        scratch.materialize(different_rows(df), "deliveries") for df in combined_inputs
    )
    builds = [
        lambda: populate_star_tables(live, Staged(dataset.events(), dataset.songs())),
        lambda: populate_star_tables(rebuilt, Staged(*deduped_inputs)),
    ]
    run_concurrently(spark, builds)
    return differences.diff_star_tables(live, rebuilt)


def fact_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile events with fact rows per day: events loaded, events dropped and join fan-out."""
    dataset = Dataset(spark, data_dir)
    return matching.reconcile_daily_events(dataset.events(), dataset.songs())


def catalog_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the played songs that the fact join drops or duplicates, with the cause."""
    dataset = Dataset(spark, data_dir)
    return matching.find_mismatched_tracks(dataset.events(), dataset.songs())


def songplays_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to at most one song, normalizing case and spacing and ranking by duration."""
    dataset = Dataset(spark, data_dir)
    return best_match.best_matches(dataset.events(), dataset.songs())


def unmatched_title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog title for each unmatched track."""
    dataset = Dataset(spark, data_dir)
    return matching.suggest_titles(dataset.events(), dataset.songs())


def _report_per_staging_table(
    dataset: Dataset, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        report_fn(dataset.table(table.name)).select(table_name_column(table), "*")
        for table in STAGING_TABLES
    )
