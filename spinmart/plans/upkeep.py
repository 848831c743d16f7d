"""Warehouse maintenance: file compaction and load rollback."""

import re
from collections.abc import Collection
from functools import partial

from spinmart.errors import RollbackError
from spinmart.parallel import run_concurrently
from spinmart.plans import runs
from spinmart.warehouse import journal
from spinmart.warehouse.model import JOURNAL
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

# Journal entry for a run whose rows can no longer be distinguished from those of other runs.
_COMPACTED = "compacted"
_STREAM_BATCH = re.compile(r"([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})-(\d+)")


def compact(warehouse: Warehouse) -> None:
    """Compact every table that has many small files, preserving all rows, ids and layouts.

    Compaction can be interrupted and retried at any point. It is also safe after an interrupted
    run or stream: only loads known to be complete are merged, so a restart still overwrites the
    partial output.
    """
    finished_run_ids = runs.finished_runs(warehouse)
    journal.note(
        warehouse,
        finished_run_ids - journal.runs_with(warehouse, _COMPACTED),
        _COMPACTED,
    )

    def compact_table(table: Table) -> None:
        load_ids = warehouse.load_ids(table)
        warehouse.compact(
            table, load_ids & finished_run_ids | _get_committed_batches(load_ids)
        )

    run_concurrently(
        warehouse.spark, (partial(compact_table, table) for table in warehouse.tables())
    )


def roll_back_load(warehouse: Warehouse, run_id: str) -> None:
    """Delete the latest named run's rows from the staging, star, quarantine and ledger tables.

    Rows are tracked by load id, so no source data is needed and identical rows from other loads
    are preserved. An unknown run is a no-op. An interrupted rollback must be retried before the
    next named run.
    """
    steps = journal.finished_steps(warehouse, run_id)
    if steps and (latest := runs.latest_run(warehouse)) != run_id:
        raise RollbackError(
            f"the later run {latest} builds on {run_id}; undo that first"
        )
    if _COMPACTED in steps:
        raise RollbackError(
            f"a compaction has merged the rows of run {run_id} with others"
        )
    if steps:
        journal.note(warehouse, [run_id], runs.UNDOING)
    delete_actions = (
        partial(warehouse.remove_load, table, run_id) for table in warehouse.tables()
    )
    run_concurrently(warehouse.spark, delete_actions)
    if steps:
        entries = warehouse.read(JOURNAL)
        warehouse.rewrite(JOURNAL, entries.filter(entries.run_id != run_id))


def _get_committed_batches(load_ids: Collection[str]) -> set[str]:
    """Return the micro-batch load ids known to be committed: all but the latest of each stream."""
    batches = [match for match in map(_STREAM_BATCH.fullmatch, load_ids) if match]
    latest_by_stream = dict(sorted((batch[1], int(batch[2])) for batch in batches))
    return {batch[0] for batch in batches if int(batch[2]) < latest_by_stream[batch[1]]}
