"""Diffs between two stored star schemas, such as a rebuild and the live one it will replace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from spinmart.frames import union_all
from spinmart.operators.codes import TextCodes
from spinmart.warehouse.inventory import ENTITY_KEYS, table_name_column
from spinmart.warehouse.model import STAR_TABLES, TIME
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table


def diff_star_tables(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return each user, song, artist or day whose rows differ, per star table. Read-only."""
    return union_all(
        diff_table(table, old.read(table), new.read(table)) for table in STAR_TABLES
    )


def diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return old, new, added and removed row counts for each ``key_value`` whose rows differ.

    Duplicates are counted, comparison is null-safe, and surrogate keys are ignored. Uses two
    aggregations and no shuffle join, so neither duplicates nor a hot key can overload one task.
    """
    entity_key = ENTITY_KEYS[table.name]
    row_struct = struct(
        *(name for name in table.columns if name != table.identity)
    ).alias("row")
    codes = TextCodes.learn(new_df, table.repetitive)
    tagged_dfs = (
        codes.shorten(df).select(row_struct, lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    row_counts = union_all(tagged_dfs).groupBy("row")
    row_counts = row_counts.agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    key = (
        col("row")[entity_key].cast("date")
        if table.name == TIME.name
        else col("row")[entity_key]
    )
    return (
        row_counts.groupBy(
            table_name_column(table), key.cast("string").alias("key_value")
        )
        .agg(
            F.sum("old").alias("rows_old"),
            F.sum("new").alias("rows_new"),
            expr("sum(greatest(new - old, 0)) AS rows_added"),
            expr("sum(greatest(old - new, 0)) AS rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
    )
