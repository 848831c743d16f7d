"""Table definitions: columns, constraints and physical layout."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    month,
    pmod,
    spark_partition_id,
    xxhash64,
    year,
)

from spinmart.frames import is_broadcastable
from spinmart.functions.events import all_not_null
from spinmart.operators.codes import NO_CODES, TextCodes
from spinmart.schemas import Columns, to_ddl
from spinmart.scratch import COMPRESSION

LOAD_ID = "load_id"
PERIOD = "period"
_CREATED_BY = "spinmart"


def period(timestamp: Column) -> Column:
    """Return the yyyyMM partition value, clamping years outside 2000-2099 to 199912 or 210001."""
    year_month = year(timestamp) * 100 + month(timestamp)
    return least(greatest(year_month, lit(199912)), lit(210001))


@dataclass(frozen=True)
class Table:
    """The definition of a Parquet table in the warehouse.

    Attributes:
        name: The table name within the database.
        columns: Column names and SQL types, in schema order.
        key: The primary key. It is used for upserts but not enforced.
        required: NOT NULL columns. A null in any of them fails the entire write.
        identity: A column that appends populate with unique, increasing IDs.
        bucket_by: The bucketing column. Rows with the same value go to the same bucket.
        buckets: The number of buckets; defaults to the warehouse's bucket count.
        partition_by: The partition column. Each partition can be read or overwritten separately.
        period_of: A timestamp column used to partition by month, so that time range reads can
            prune partitions. The derived partition column is hidden from readers and writers.
        sort_by: The sort order within each file, which keeps min/max statistics selective.
        cluster_by: A column whose equal values are co-located. This is cheaper than a full sort.
        track_loads: Whether to partition by ``load_id``. Each load then becomes visible as a
            whole, and retrying it overwrites its rows instead of duplicating them.
        versioned: Whether appended rows supersede those with the same key and a lower identity.
            Reads return the latest, so updates need no rewrite; compaction drops older versions.
        repetitive: Low-cardinality, non-layout string columns to dictionary-encode for shuffles.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    identity: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None
    partition_by: str | None = None
    period_of: str | None = None
    sort_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    track_loads: bool = False
    versioned: bool = False
    repetitive: tuple[str, ...] = ()

    @staticmethod
    def is_defined_in(metadata: dict) -> bool:
        """Return whether a catalog entry was created from a :meth:`definition`."""
        return metadata.get("table_properties", {}).get("defined_by") == _CREATED_BY

    @classmethod
    def from_catalog(cls, metadata: dict) -> "Table":
        """Reconstruct a table definition from the output of ``DESCRIBE EXTENDED ... AS JSON``."""

        def parse_property(key: str) -> tuple[str, ...]:
            value = metadata.get("table_properties", {}).get(key)
            return tuple(value.split(",")) if value else ()

        hidden_columns = (
            (LOAD_ID, PERIOD) if parse_property("period_of") else (LOAD_ID,)
        )

        def get_first_visible(names: Iterable[str]) -> str | None:
            return next((name for name in names if name not in hidden_columns), None)

        columns = {
            column["name"]: column["type"]["name"] for column in metadata["columns"]
        }
        partition_columns = metadata.get("partition_columns", ())
        return cls(
            name=metadata["table_name"],
            columns={
                name: dtype
                for name, dtype in columns.items()
                if name not in hidden_columns
            },
            key=parse_property("primary_key"),
            required=parse_property("not_null"),
            identity=get_first_visible(parse_property("identity")),
            bucket_by=get_first_visible(metadata.get("bucket_columns", ())),
            buckets=metadata.get("num_buckets"),
            partition_by=get_first_visible(partition_columns),
            period_of=get_first_visible(parse_property("period_of")),
            sort_by=parse_property("sort_key"),
            cluster_by=get_first_visible(parse_property("cluster_key")),
            track_loads=LOAD_ID in partition_columns,
            versioned=bool(parse_property("versioned")),
            repetitive=parse_property("repetitive"),
        )

    def tracked(self) -> "Table":
        """Return a copy with load tracking enabled."""
        return replace(self, track_loads=True)

    def extended(self, **columns: str) -> "Table":
        """Return a copy with the given columns appended to the schema."""
        return replace(self, columns={**self.columns, **columns})

    def is_complete(self) -> Column:
        """Return a predicate that is true when all required columns are non-null."""
        return all_not_null(*self.required)

    @property
    def stored_columns(self) -> Columns:
        """The declared columns plus the hidden partition columns."""
        period_column = {PERIOD: "int"} if self.period_of else {}
        return {
            **self.columns,
            **period_column,
            **({LOAD_ID: "string"} if self.track_loads else {}),
        }

    @property
    def partition_columns(self) -> list[str]:
        """The partition column names, outermost first."""
        names = (
            self.partition_by,
            self.period_of and PERIOD,
            self.track_loads and LOAD_ID,
        )
        return [name for name in names if name]

    def definition(self) -> str:
        """Return the DDL that follows the table name in ``CREATE TABLE``."""
        clauses = [
            f"({to_ddl(self.stored_columns)}) USING parquet",
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')",
        ]
        if self.partition_columns:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_columns)})")
        if self.bucket_by:
            sort_clause = (
                f"SORTED BY ({', '.join(self.sort_by)}) " if self.sort_by else ""
            )
            clauses.append(
                f"CLUSTERED BY ({self.bucket_by}) {sort_clause}INTO {self.buckets} BUCKETS"
            )
        properties = {
            "defined_by": _CREATED_BY,
            "primary_key": ",".join(self.key),
            "not_null": ",".join(self.required),
            "identity": self.identity or "",
            "sort_key": ",".join(self.sort_by),
            "cluster_key": self.cluster_by or "",
            "period_of": self.period_of or "",
            "versioned": "yes" if self.versioned else "",
            "repetitive": ",".join(self.repetitive),
        }
        assignments = (f"'{key}' = '{value}'" for key, value in properties.items())
        clauses.append(f"TBLPROPERTIES ({', '.join(assignments)})")
        return "\n".join(clauses)

    def conform(self, df: DataFrame) -> DataFrame:
        """Match columns by name, cast them to the table schema, and enforce NOT NULL constraints.

        Columns missing from ``df`` are filled with nulls.
        """
        input_columns = {name.lower() for name in df.columns}
        unknown_columns = input_columns - self.stored_columns.keys()
        if unknown_columns:
            raise ValueError(
                f"table {self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

        def build_cast_expr(name: str, dtype: str) -> str:
            expr = (
                f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype})"
            )
            if name in self.required:
                expr = f"coalesce({expr}, raise_error('{self.name}.{name} must not be null'))"
            return f"{expr} AS `{name}`"

        df = df.selectExpr(
            *(build_cast_expr(*column) for column in self.stored_columns.items())
        )
        return (
            df.withColumn(PERIOD, period(col(self.period_of))) if self.period_of else df
        )

    def arrange(
        self, df: DataFrame, tasks: int | None = None, codes: TextCodes = NO_CODES
    ) -> DataFrame:
        """Repartition and sort rows for the table's layout to avoid writing small files.

        A table without a layout, such as a staging table, is written without a shuffle, coalesced
        to at most ``tasks`` partitions if given. Rows that are dictionary-encoded with ``codes``
        are decoded after the shuffle.
        """
        if self.bucket_by or self.sort_by or (tasks and self._order()):
            if codes == NO_CODES:
                codes = TextCodes.learn(df, self.repetitive)
                df = codes.shorten(df)
            df = self._in_ranges(df, tasks)
        elif tasks:
            df = df.coalesce(tasks)
        elif self.cluster_by or self.partition_by:
            df = self._in_clusters(df)
        return self.in_file_order(codes.restore(df))

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort within partitions according to the table's layout, without a shuffle."""
        sort_columns = self._order()
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _order(self) -> list[Column | str]:
        bucket = (
            [pmod(F.hash(self.bucket_by), lit(self.buckets))] if self.bucket_by else []
        )
        sort_columns = [
            *bucket,
            *self.sort_by,
            *([self.cluster_by] if self.cluster_by else []),
        ]
        return [*self.partition_columns, *sort_columns] if sort_columns else []

    def _in_ranges(self, df: DataFrame, tasks: int | None) -> DataFrame:
        """Range-partition rows evenly by (partition columns, bucket, sort key).

        A skewed bucket or table partition is therefore split across tasks, each writing one file
        with its own range of the sort key.
        """
        # Use the source partition ID as a tiebreaker so that equal keys can be split across ranges.
        tagged_df = df.withColumn("_source", spark_partition_id())
        num_partitions_arg = [tasks] if tasks else []
        # Without a sort key, a row hash lets a cluster be split even within one source partition.
        row_hash = (
            [xxhash64(*df.columns)] if self.cluster_by and not self.sort_by else []
        )
        return tagged_df.repartitionByRange(
            *num_partitions_arg, *self._order(), "_source", *row_hash
        ).drop("_source")

    def _in_clusters(self, df: DataFrame) -> DataFrame:
        """Repartition by the clustering key, letting adaptive execution split skewed partitions.

        Small writes are dominated by the cost of opening files, so they are spread over all cores.
        """
        cluster_key = self.cluster_by or self.partition_by
        if is_broadcastable(df):
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, cluster_key
            )
        return df.hint("rebalance", cluster_key)
