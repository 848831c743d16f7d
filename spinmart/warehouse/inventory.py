"""Warehouse metadata and statistics, computed from the catalog and data files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    input_file_name,
    lit,
    octet_length,
    struct,
    when,
)

from spinmart.frames import create_small_df, union_all
from spinmart.functions.numbers import sum_or_zero
from spinmart.operators.codes import TextCodes
from spinmart.operators.sieves import split_off_singles
from spinmart.warehouse.model import ALL_TABLES
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

# The column that identifies the main entity in each table.
ENTITY_KEYS = {
    "event_stg": "userid",
    "song_stg": "song_id",
    "songplays": "userid",
    "users": "userid",
    "songs": "songid",
    "artists": "artistid",
    "time": "starttime",
}


def table_name_column(table: Table) -> Column:
    """Return a literal ``table_name`` column for a report."""
    return lit(table.name).alias("table_name")


def count_table_rows(
    warehouse: Warehouse, tables: Iterable[Table] = ALL_TABLES
) -> dict[str, int]:
    """Return the current row count of each table, computed in a single job."""
    counts = (
        warehouse.read(table).agg(table_name_column(table), count("*"))
        for table in tables
    )
    return dict(union_all(counts).collect())


def compute_table_stats(
    warehouse: Warehouse, with_ids: bool = False, with_keys: bool = True
) -> DataFrame:
    """Count total and distinct rows per table, plus distinct entity keys if ``with_keys`` is set.

    Surrogate keys are compared only if ``with_ids`` is set. Counting entity keys requires an extra
    scan of large tables.
    """

    def compute_stats(table: Table) -> DataFrame:
        compare_cols = [
            name for name in table.columns if with_ids or name != table.identity
        ]
        df = warehouse.read(table)
        entity_key = ENTITY_KEYS[table.name]
        split = split_off_singles(df, compare_cols)
        encoded_df = TextCodes.learn(df, table.repetitive).shorten(split.rows)
        # Rows known to be unique share a null grouping key, so each task shuffles only their count.
        duplicate_key = when(col(split.passed), struct(*compare_cols))
        grouped = encoded_df.groupBy(duplicate_key.alias("row")).count()
        group_sizes = grouped.selectExpr(
            f"row.{entity_key}", "count", "if(row IS NULL, count, 1) AS kinds"
        )
        agg_exprs = [
            sum_or_zero("count").alias("row_count"),
            sum_or_zero("kinds").alias("distinct_rows"),
        ]
        if with_keys:
            unique_df, _ = split
            group_sizes = group_sizes.unionByName(
                unique_df.select(entity_key), allowMissingColumns=True
            )
            agg_exprs.append(count_distinct(entity_key).alias("distinct_keys"))
        return group_sizes.agg(table_name_column(table), *agg_exprs)

    return union_all(map(compute_stats, ALL_TABLES))


def compute_key_stats(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys per table, using the entity key if no key is declared."""

    def compute_stats(table: Table) -> DataFrame:
        (key,) = table.key or (ENTITY_KEYS[table.name],)
        agg_exprs = (
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
        )
        return warehouse.read(table).agg(table_name_column(table), *agg_exprs)

    return union_all(map(compute_stats, ALL_TABLES))


def compute_file_stats(warehouse: Warehouse) -> DataFrame:
    """Count the ``rows`` and non-empty data ``files`` of each table."""

    def compute_stats(table: Table) -> DataFrame:
        rows_per_file = warehouse.read(table).groupBy(input_file_name()).count()
        agg_exprs = (sum_or_zero("count").alias("rows"), count("*").alias("files"))
        return rows_per_file.agg(table_name_column(table), *agg_exprs)

    return union_all(map(compute_stats, ALL_TABLES))


def compute_column_stats(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus total bytes for string columns."""

    def compute_stats(table: Table) -> DataFrame:
        string_cols = [
            name for name, data_type in table.columns.items() if data_type == "string"
        ]
        stack_args = [
            # Adding zero normalizes -0.0 to 0.0.
            f"'{name}', string(`{name}`{' + 0' if data_type in ('float', 'double') else ''})"
            for name, data_type in table.columns.items()
        ]
        unpivot_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value)"
        )
        value_counts = (
            warehouse.read(table)
            .selectExpr(unpivot_expr)
            .groupBy("column_name", "value")
            .count()
        )
        # Placeholders ensure that every column is reported even if the table is empty.
        placeholder_rows = ((name, None, 0) for name in table.columns)
        placeholder_df = create_small_df(
            warehouse.spark, placeholder_rows, **dict(value_counts.dtypes)
        )
        total_bytes = sum_or_zero(octet_length("value") * col("count"))
        return (
            value_counts.union(placeholder_df)
            .groupBy(table_name_column(table), "column_name")
            .agg(
                F.sum("count").alias("row_count"),
                expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
                count("value").alias("distinct_count"),
                when(col("column_name").isin(string_cols), total_bytes).alias(
                    "text_bytes"
                ),
            )
        )

    return union_all(map(compute_stats, tables))


def get_stored_schema(warehouse: Warehouse, table: Table) -> dict[str, str]:
    """Return the table's column names and types from the catalog.

    Spark lists partition columns last. This restores the declared column order and omits columns
    that exist only for partitioning.
    """
    types = dict(warehouse.spark.table(warehouse.name_of(table)).dtypes)
    return {
        name: types[name]
        for name in warehouse.as_stored(table).columns
        if name in types
    }


def list_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per table column, with its position, data type and the table's row count."""
    row_counts = count_table_rows(warehouse)
    rows = [
        (table.name, ordinal, name, data_type, row_counts[table.name])
        for table in ALL_TABLES
        for ordinal, (name, data_type) in enumerate(
            get_stored_schema(warehouse, table).items(), 1
        )
    ]
    return create_small_df(
        warehouse.spark,
        rows,
        table_name="string",
        ordinal="int",
        column_name="string",
        data_type="string",
        row_count="bigint",
    )
