"""Exceptions raised explicitly by the jobs."""

from collections.abc import Sequence


class LendmartError(Exception):
    """Base class for non-retryable errors caused by the input data or the stored tables."""


class EmptyTableError(LendmartError):
    """Raised when a table that must contain rows is empty."""

    def __init__(self, table: str):
        super().__init__(f"Table {table} is empty")
        self.table = table


class RowCountError(LendmartError):
    """Raised when a table does not have the expected row count."""

    def __init__(self, table: str, expected: int, actual: int):
        super().__init__(
            f"Table {table} has {actual} rows where {expected} were expected"
        )
        self.table = table


class QualityError(LendmartError):
    """Raised when a table violates data quality rules; ``failures`` describes each violation."""

    def __init__(self, table: str, failures: Sequence[str], row_count: int):
        super().__init__(
            f"Table {table} fails {len(failures)} quality rule(s): {'; '.join(failures)}"
        )
        self.table = table
        self.failures = list(failures)
        self.row_count = row_count


class InvalidTimestampError(LendmartError):
    """Raised when a loan timestamp cannot be parsed."""


class DeliveryError(LendmartError):
    """Raised when a delivery file is missing, is empty or has a row count mismatch."""


class TableExistsError(LendmartError):
    """Raised when a write is rejected because the target table already exists."""


class MissingTableError(LendmartError):
    """Raised when a stored table does not exist or its last write did not complete."""


class MixedMartError(LendmartError):
    """Raised when a mart's tables come from different refreshes, so their keys do not match."""
