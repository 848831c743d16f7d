"""Test compaction, rollback, schema evolution, export and time-range reads within and across processes."""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit
from spinmart.plans import upkeep
from spinmart.warehouse.jobs import songplays_time_range
from spinmart.warehouse.model import (
    ALL_TABLES,
    EVENT_STG,
    FACT_COLUMNS,
    QUARANTINES,
    SONGPLAYS,
    USERS,
)
from spinmart.warehouse.store import Warehouse
from tests.support import (
    assert_same_rows,
    events_frame,
    make_frame,
    play,
    run_sql,
    list_table_files,
)


def facts_frame(spark, *timestamps):
    return make_frame(
        spark, FACT_COLUMNS, [{"starttime": ts, "userid": 1} for ts in timestamps]
    )


def snapshot_tables(warehouse):
    tables = (*ALL_TABLES, QUARANTINES[SONGPLAYS.name])
    return {
        table.name: sorted(map(repr, warehouse.read(table).collect()))
        for table in tables
    }


@pytest.mark.parametrize("step, survivor", [("_insert", 1), ("_rename", 3)])
def test_interrupted_rewrites_across_restarts_do_not_lose_data(
    spark, monkeypatch, step, survivor
):
    def interrupt(*_):
        raise InterruptedError

    warehouse_instances = Warehouse.temporary_openings(spark)
    next(warehouse_instances).append(
        USERS, make_frame(spark, USERS.columns, [{"userid": 1}])
    )
    for userid in (2, 3):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Warehouse, step, interrupt)
            next(warehouse_instances).rewrite(
                USERS, make_frame(spark, USERS.columns, [{"userid": userid}])
            )
    assert_same_rows(
        next(warehouse_instances).read(USERS).select("userid"), [(survivor,)]
    )


def test_added_columns_persist_across_restarts_without_rewriting_files(spark):
    warehouse_instances = Warehouse.temporary_openings(spark)
    warehouse = next(warehouse_instances)
    events_df = events_frame(spark, [play(1)])
    warehouse.append(EVENT_STG, events_df, "old")
    files_before = list_table_files(warehouse, EVENT_STG)
    for _ in range(2):
        evolved_table = warehouse.add_columns(EVENT_STG, {"build": "bigint"})
    with pytest.raises(ValueError, match="another type"):
        warehouse.add_columns(EVENT_STG, {"build": "string"})
    assert list_table_files(warehouse, EVENT_STG) == files_before

    reopened_warehouse = next(warehouse_instances)
    reopened_warehouse.append(EVENT_STG, events_df.withColumn("build", lit(7)))
    upkeep.compact(reopened_warehouse)
    assert_same_rows(
        reopened_warehouse.read(evolved_table).select("ts", "build"),
        [(1, None), (1, 7)],
    )


def test_time_range_read_scans_only_matching_month_partition(spark, warehouse):
    start = datetime(2020, 11, 24)
    end = datetime(2020, 12, 1)
    in_range = [start, end - timedelta(seconds=1)]
    outliers = [datetime(1970, 1, 1), datetime(1985, 6, 1), datetime(9000, 1, 1)]
    warehouse.append(
        SONGPLAYS, facts_frame(spark, *in_range, *outliers, datetime(2020, 11, 23), end)
    )
    assert warehouse.read_between(SONGPLAYS, None, datetime(1980, 1, 1)).count() == 1
    assert len(list_table_files(warehouse, SONGPLAYS)) == 4

    # Corrupt the files in all other partitions so the read fails unless they are pruned.
    for path in list_table_files(warehouse, SONGPLAYS):
        if path.parent.name != "period=202011":
            path.write_bytes(b"unreadable")
    tz_aware_start = datetime(2020, 11, 24, 2, tzinfo=timezone(timedelta(hours=2)))
    week_df = warehouse.read_between(SONGPLAYS, tz_aware_start, end)
    assert week_df.columns == list(SONGPLAYS.columns)
    assert sorted(row.starttime for row in week_df.collect()) == in_range


def test_time_ranges_match_sql_and_have_consistent_ids(spark, data_dir):
    ranges_df = songplays_time_range(spark, data_dir)
    assert_same_rows(
        ranges_df.drop("songplayid"), run_sql("facts_in_ranges", data_dir)[1]
    )
    facts = {row[1:] for row in ranges_df.collect()}
    assert len({fact[0] for fact in facts}) == len(facts)
