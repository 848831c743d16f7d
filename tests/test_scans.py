"""Test that loads and counts limit repeated scans without losing rows. All data is synthetic."""

import pytest

from spinmart import frames, scratch
from spinmart.sources.dataset import Dataset
from spinmart.warehouse import star
from spinmart.warehouse.inserts import Staged, insert
from spinmart.warehouse.model import QUARANTINES, SONGPLAYS
from tests import datasets
from tests.support import (
    assert_same_rows,
    measured,
    play,
    make_song,
    without_broadcasts,
)


@pytest.mark.parametrize("count", [0, 3, 800])
def test_partitioned_scratch_skips_sort_and_prunes_partitions(spark, count):
    columns = ["nullif(hex(id % 3), '0') AS text", "nullif(id % 8, 0) AS part"]
    df = spark.range(count, numPartitions=2).selectExpr(*columns)
    original_conf = spark.conf.getAll
    with measured(spark) as metrics, scratch.materialized(
        df, "parts", "part"
    ) as stored_df:
        partitions = [
            stored_df.filter(stored_df.part.eqNullSafe(n or None)).collect()
            for n in range(8)
        ]
    assert_same_rows([row for partition in partitions for row in partition], df)
    # The source range is scanned once for the write, and each stored row is read back once.
    assert (metrics.rows_read, metrics.memory) == (2 * count, 0)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("title", ["Alpha", "Never played"])
def test_large_load_scans_matched_plays_only_for_range_partitioning(
    spark, warehouse, monkeypatch, tmp_path, title
):
    monkeypatch.setattr(frames, "BULKY_BYTES", 0)
    events = [
        play(1000 * n, location="Harbor Town", useragent="Player/1.0")
        for n in range(800)
    ]
    for location in ("Harbor Town", "0", "1", "=", "=0", "", None):
        events += [
            play(*keys, location=location) for keys in ((1, 1), (None, 1), (1, None))
        ]
    songs = [
        make_song(title=title),
        make_song(title=title),
        make_song(None, title),
        make_song(title=None),
    ]
    dataset = Dataset(spark, datasets.write(tmp_path, event_stg=events, song_stg=songs))
    with without_broadcasts(spark), measured(spark) as metrics:
        insert(warehouse, SONGPLAYS, Staged(dataset.events(), dataset.songs()))

    matched_df = star.build_songplay_rows(dataset.events(), dataset.songs())
    is_complete = SONGPLAYS.is_complete()
    assert_same_rows(
        warehouse.read(SONGPLAYS).drop("songplayid"), matched_df.filter(is_complete)
    )
    assert_same_rows(
        warehouse.read(QUARANTINES[SONGPLAYS.name]), matched_df.filter(~is_complete)
    )
    # Inputs are scanned for dictionary encoding, hot key detection and the join. Matched rows
    # are scanned to sample the range boundaries and to populate the partitions.
    assert 0 < metrics.rows_read <= 3 * len(events + songs) + 2 * matched_df.count()
