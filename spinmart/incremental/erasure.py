"""Erase the data of users who closed their accounts."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from spinmart import scratch
from spinmart.functions.events import CLOSING_PAGE, all_not_null
from spinmart.functions.numbers import sum_or_zero
from spinmart.incremental.ledger import insert_unseen
from spinmart.parallel import run_concurrently
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

CLOSED_ACCOUNTS = Table("closed_accounts", {"account": "bigint"})


class ErasureResult(NamedTuple):
    """Row and user counts for an erasure on one table."""

    table_name: str
    rows_before: int
    rows_deleted: int
    rows_after: int
    users_deleted: int
    users_after: int


def erase_closed_accounts(
    warehouse: Warehouse, events: DataFrame
) -> list[ErasureResult]:
    """Erase users whose account closure is in ``events`` or was recorded by an earlier erasure.

    User IDs are persisted first because the closure events are also erased. This makes a failed
    erasure safe to retry and lets the next erasure remove late-arriving events.
    """
    closure_events = events.filter(
        (col("page") == CLOSING_PAGE) & all_not_null("userid")
    )
    insert_unseen(
        warehouse, CLOSED_ACCOUNTS, closure_events.selectExpr("userid AS account")
    )
    return erase_users(warehouse, warehouse.read(CLOSED_ACCOUNTS).toDF("userid"))


def list_user_data_tables(warehouse: Warehouse) -> list[Table]:
    """List every table with a ``userid`` column, so quarantine and ledger tables are included."""
    return [table for table in warehouse.tables() if "userid" in table.columns]


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[ErasureResult]:
    """Delete all rows for ``users`` from the files of each table in :func:`list_user_data_tables`.

    Remaining rows keep their IDs and layout. Tables with no matching rows are not rewritten.
    """
    users = scratch.materialize(users.select("userid").distinct(), "erased-users")
    tasks = (
        partial(_erase_from_table, warehouse, table, users)
        for table in list_user_data_tables(warehouse)
    )
    return run_concurrently(warehouse.spark, tasks)


def _erase_from_table(
    warehouse: Warehouse, table: Table, users: DataFrame
) -> ErasureResult:
    def collect_counts() -> tuple[int, int, int]:
        """Count the table's rows, distinct users and users to erase."""
        # Grouping directly by the bucketing key would limit the scan to one task per bucket.
        counts_by_user = (
            warehouse.read(table).groupBy(struct("userid").alias("user")).count()
        )
        flagged = counts_by_user.select("user.userid", "count").join(
            users.withColumn("doomed", lit(True)), "userid", "left"
        )
        return flagged.agg(
            sum_or_zero("count"), count("userid"), count("doomed")
        ).collect()[0]

    rows_before, users_before, users_to_erase = collect_counts()
    rows_after = rows_before
    users_after = users_before
    if users_to_erase:
        warehouse.delete_matching(table, users, ["userid"])
        rows_after, users_after, _ = collect_counts()
    return ErasureResult(
        table_name=table.name,
        rows_before=rows_before,
        rows_deleted=rows_before - rows_after,
        rows_after=rows_after,
        users_deleted=users_before - users_after,
        users_after=users_after,
    )
