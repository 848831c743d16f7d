"""Exceptions raised when the warehouse rejects a load or a change."""


class OperationRejectedError(Exception):
    """An operation was rejected to protect data integrity. The message gives the reason."""


class BadRecordError(OperationRejectedError):
    """A strict load encountered a bad record."""


class NotNullViolation(OperationRejectedError):
    """A strict insert had ``rows`` rows violating NOT NULL; ``nulls`` holds per-column counts."""

    def __init__(self, table_name: str, rows: int, null_counts: dict[str, int]) -> None:
        self.table_name = table_name
        self.rows = rows
        self.nulls = null_counts
        details = ", ".join(
            f"{table_name}.{name} is null in {n}" for name, n in null_counts.items()
        )
        super().__init__(
            f"nothing was inserted, as {rows} rows break NOT NULL: {details}"
        )


class UnmanagedTableError(OperationRejectedError):
    """A table cannot be dropped or rewritten because no warehouse created its directory."""


class UntrackedTableError(OperationRejectedError, ValueError):
    """An idempotent load targeted a table without load tracking."""


class UnfinishedRunError(OperationRejectedError):
    """A merge run or rollback was interrupted and must be retried before another run starts."""


class RollbackError(OperationRejectedError):
    """A load cannot be rolled back because later operations depend on it."""


class RestoreError(OperationRejectedError):
    """An export does not match its manifest, or the tables to restore are not empty."""
