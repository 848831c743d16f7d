"""Tests for physical table layouts and the guarantees of each write mode."""

from collections import defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit
from spinmart.warehouse import days
from spinmart.warehouse.model import (
    ALL_TABLES,
    BOOKKEEPING_TABLES,
    SONGPLAYS,
    STAR_TABLES,
    TIME,
)
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table
from tests.support import (
    assert_same_rows,
    physical_plan,
    list_table_files,
    without_broadcasts,
)

NOTES = Table(
    "notes",
    {"id": "bigint", "topic": "string", "text": "string"},
    key=("topic",),
    required=("topic",),
    identity="id",
)


def notes_frame(spark, *rows):
    return spark.createDataFrame(rows, "topic string, text string")


def texts(warehouse):
    return warehouse.read(NOTES).drop("id")


def test_append_resolves_columns_by_name_or_position(spark, warehouse):
    swapped_df = spark.createDataFrame([("a", "b")], ["Text", "topic"])
    warehouse.append(NOTES, swapped_df)
    warehouse.append_by_position(NOTES, swapped_df)
    warehouse.append(NOTES, swapped_df.select("topic"))
    assert_same_rows(texts(warehouse), [("b", "a"), ("a", "b"), ("b", None)])


@pytest.mark.parametrize("column", ["id", "mood"])
def test_append_rejects_identity_and_unknown_columns(spark, warehouse, column):
    with pytest.raises(ValueError, match=column):
        warehouse.append(
            NOTES, notes_frame(spark, ("a", "b")).withColumn(column, lit(1))
        )


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    warehouse.append(NOTES, notes_frame(spark, ("a", "kept")))
    with pytest.raises(PySparkException, match="notes.topic must not be null"):
        warehouse.append(NOTES, notes_frame(spark, ("b", "fine"), (None, "bad")))
    assert_same_rows(texts(warehouse), [("a", "kept")])


def test_retried_load_overwrites_only_its_own_rows(spark, warehouse):
    for load_id, text in (("x/1", "first try"), ("2", "other"), ("x/1", "second try")):
        warehouse.append(NOTES, notes_frame(spark, ("a", text)), load_id)
    assert_same_rows(texts(warehouse), [("a", "other"), ("a", "second try")])


def test_load_id_requires_load_tracking(spark, warehouse):
    warehouse.create(NOTES)
    with pytest.raises(ValueError, match="without load tracking"):
        warehouse.append(NOTES, notes_frame(spark, ("a", "b")), "1")


@pytest.mark.parametrize("table", [NOTES, NOTES.tracked()], ids=["plain", "tracked"])
def test_ids_increase_across_appends_and_are_never_reused(spark, warehouse, table):
    def get_ids(topic):
        return sorted(
            row.id for row in warehouse.read(NOTES).collect() if row.topic == topic
        )

    warehouse.create(table)
    for topic, row_count in (("a", 20), ("nothing", 0), ("b", 20)):
        warehouse.append(NOTES, notes_frame(spark, *[(topic, "same")] * row_count))
    first_ids, second_ids = get_ids("a"), get_ids("b")
    warehouse.delete_matching(
        NOTES, notes_frame(spark, ("b", None)).select("topic"), ["topic"]
    )
    warehouse.append(NOTES, notes_frame(spark, ("c", "same")))
    assert len({*first_ids, *second_ids}) == 40 and (get_ids("a"), get_ids("b")) == (
        first_ids,
        [],
    )
    assert (
        1 <= first_ids[0]
        and first_ids[-1] < second_ids[0]
        and second_ids[-1] < get_ids("c")[0]
    )


@pytest.mark.parametrize("load_id", [None, "1"])
def test_task_retries_do_not_lose_or_duplicate_rows_or_ids(spark, warehouse, load_id):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    df = spark.range(0, 1000, numPartitions=4).selectExpr("string(id) AS topic")
    warehouse.append(NOTES, df.mapInArrow(fail_on_first_attempt, df.schema), load_id)
    stored_df = warehouse.read(NOTES)
    assert_same_rows(stored_df.select("topic"), df)
    assert stored_df.select("id").distinct().count() == 1000


@pytest.mark.parametrize("step, survivor", [("_insert", "old"), ("_rename", "new")])
def test_interrupted_rewrite_does_not_lose_data(
    spark, warehouse, monkeypatch, step, survivor
):
    def interrupt(*_):
        raise InterruptedError

    warehouse.append(NOTES, notes_frame(spark, ("a", "old")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, step, interrupt)
        warehouse.rewrite(NOTES, notes_frame(spark, ("a", "new")))
    assert_same_rows(texts(warehouse), [("a", survivor)])
    warehouse.upsert(NOTES, notes_frame(spark, ("b", "later")))
    assert_same_rows(texts(warehouse), [("a", survivor), ("b", "later")])


def test_delete_preserves_load_ids_in_tracked_table(spark, warehouse):
    for load_id in "12":
        warehouse.append(
            NOTES, notes_frame(spark, ("a", load_id), ("b", load_id)), load_id
        )
    warehouse.delete_matching(
        NOTES, notes_frame(spark, ("b", None)).select("topic"), ["topic"]
    )
    warehouse.append(NOTES, notes_frame(spark, ("c", "2")), "2")
    assert_same_rows(
        warehouse.read_loads(NOTES).drop("id"), [("a", "1", "1"), ("c", "2", "2")]
    )


def assert_layouts(warehouse):
    for table in STAR_TABLES:
        buckets_by_key = defaultdict(set)
        for path in list_table_files(warehouse, table):
            column_values = pq.ParquetFile(path).read().to_pydict()
            assert column_values[table.sort_by[0]] == sorted(
                column_values[table.sort_by[0]]
            )
            for key in column_values.get(table.bucket_by, ()):
                buckets_by_key[key].add(path.name.split(".")[0].rpartition("_")[2])
        assert all(len(buckets) == 1 for buckets in buckets_by_key.values())
        assert warehouse.as_stored(table).bucket_by == table.bucket_by

    assert "Exchange" not in physical_plan(
        warehouse.read(SONGPLAYS).groupBy("userid").count()
    )
    partition_files = warehouse.read(TIME).filter("year = 2021").inputFiles()
    assert partition_files and all("/year=2021/" in path for path in partition_files)


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse):
    facts_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, id) AS userid", "TIMESTAMP_NTZ '2021-01-01' AS starttime"
    )
    with without_broadcasts(spark):
        warehouse.append(SONGPLAYS, facts_df)
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows
        for path in list_table_files(warehouse, SONGPLAYS)
    ]
    assert sum(row_counts) == 24_000 and max(row_counts) <= 6_000


def test_table_definitions_round_trip_through_catalog(spark, warehouse):
    declared = {table.name: table for table in (*ALL_TABLES, *BOOKKEEPING_TABLES)}
    for table in declared.values():
        warehouse.create(table)
    spark.range(1).write.saveAsTable(f"{warehouse.database}.foreign")
    assert {
        table.name: replace(table, buckets=None) for table in warehouse.tables()
    } == declared


def test_day_filter_prunes_partitions_and_is_pushed_down(spark, warehouse):
    table = days.date_partitioned_table("diary", {"id": "bigint"})
    day = expr("date_from_unix_date(int(nullif(id, 30)))")
    warehouse.append(table, days.with_date_partitions(spark.range(-10, 31), day))
    monday = date(1970, 1, 5)
    filtered_df = warehouse.read(table).filter(
        days.build_day_filter({*days.expand_days([monday], 1, 0), None})
    )
    assert_same_rows(filtered_df.select("id"), [(3,), (4,), (30,)])
    assert len({Path(uri).parent for uri in filtered_df.inputFiles()}) == 3
    assert "PushedFilters: [Or(In(day" in physical_plan(filtered_df)


def test_database_name_and_location_are_validated(spark, tmp_path):
    with pytest.raises(ValueError, match="plain database name"):
        Warehouse(spark, "a`; DROP DATABASE b")
    with pytest.raises(ValueError, match="as a pattern"):
        Warehouse(spark, "a", f"{tmp_path}/*")


def test_drop_temporary_drops_only_temporary_databases(spark, warehouse, tmp_path):
    persistent_warehouse = Warehouse(spark, "spinmart_lasting", str(tmp_path))
    Warehouse.drop_temporary(spark)
    assert spark.catalog.databaseExists(persistent_warehouse.database)
    assert not spark.catalog.databaseExists(warehouse.database)
