"""Test the scans and shuffles in the physical plans that build the star schema."""

import re

import pytest

from spinmart.quality.jobs import star_key_integrity
from spinmart.sources.dataset import Dataset
from spinmart.warehouse.inserts import Staged, build_valid_rows
from spinmart.warehouse.jobs import songplays_fact, songplays_star_join
from spinmart.warehouse.model import (
    ARTISTS,
    DIMENSIONS,
    EVENT_STG,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from tests.support import physical_plan, settings, without_broadcasts

COLUMNS_READ = {
    SONGPLAYS.name: [
        "artist level location page sessionid song ts useragent userid",
        "song_id title artist_id artist_name",
    ],
    USERS.name: ["firstname gender lastname level userid"],
    SONGS.name: ["song_id title duration year artist_id"],
    ARTISTS.name: [
        "artist_id artist_name artist_latitude artist_longitude artist_location"
    ],
    TIME.name: ["ts"],
}


def parametrize_tables(tables):
    return pytest.mark.parametrize("table", tables, ids=lambda table: table.name)


@pytest.fixture
def staged(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield Staged(data.events(), data.songs())


@parametrize_tables(STAR_TABLES)
def test_unused_columns_are_pruned(staged, table):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(build_valid_rows(table, staged))
    )
    assert [
        " ".join(re.findall(r"(\w+):", schema)) for schema in schemas
    ] == COLUMNS_READ[table.name]


def test_fact_filters_are_pushed_down(staged):
    pushed = re.search(
        r"PushedFilters: \[(.*?)\]", physical_plan(build_valid_rows(SONGPLAYS, staged))
    )
    assert {"EqualTo(page,NextSong)", "IsNotNull(userid)"} <= set(pushed[1].split(", "))


def test_song_catalog_is_broadcast_only_below_threshold(spark, staged):
    assert "Exchange hashpartitioning" not in physical_plan(
        build_valid_rows(SONGPLAYS, staged)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = physical_plan(build_valid_rows(SONGPLAYS, staged))
    assert re.search(r"SortMergeJoin \[song#\d+, artist#\d+, _salt", plan)


@parametrize_tables(DIMENSIONS)
def test_dimension_is_partially_deduplicated_before_single_shuffle(staged, table):
    operators = re.findall(
        r"HashAggregate|Exchange", physical_plan(build_valid_rows(table, staged))
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@parametrize_tables(STAR_TABLES)
def test_plan_avoids_single_partition_python_udfs_and_cross_joins(
    spark, warehouse, staged, table
):
    warehouse.create(table)
    stored = warehouse.as_stored(table)
    with without_broadcasts(spark):
        plan = physical_plan(
            stored.arrange(stored.conform(build_valid_rows(table, staged)))
        )
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_staging_is_written_without_a_shuffle(staged):
    assert "Exchange" not in physical_plan(EVENT_STG.arrange(staged.events))


@pytest.mark.parametrize(
    "job, scans",
    [(songplays_fact, 2), (songplays_star_join, 3), (star_key_integrity, 4)],
)
def test_fact_join_is_not_recomputed(spark, sample_dir, monkeypatch, job, scans):
    events = Dataset(spark, sample_dir).events()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Dataset, "events", lambda _: events.mapInArrow(count_rows, events.schema)
    )
    with without_broadcasts(spark):
        job(spark, sample_dir).write.format("noop").mode("append").save()
    assert rows_read.value <= scans * events.count()
