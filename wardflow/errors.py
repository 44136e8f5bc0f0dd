"""Exceptions that callers are expected to handle."""

from pyspark.sql import DataFrame


class WardflowError(Exception):
    """Base class for the exceptions defined by this package."""


class IntegrityError(WardflowError):
    """Rows violate a constraint of the target table."""


class RejectedRowsError(IntegrityError):
    """An insert was aborted without writing; `refused` holds the invalid rows and their `reason`."""

    def __init__(self, message: str, refused: DataFrame) -> None:
        super().__init__(message)
        self.refused = refused


class ConflictingJobsError(WardflowError):
    """The input was already loaded into the database under different rules; nothing was changed."""


class ConcurrentWriteError(WardflowError):
    """A concurrent writer committed first; nothing was written and the operation can be retried."""


class DepthLimitError(WardflowError):
    """A hierarchy exceeds the maximum depth set by the caller."""


class WithdrawalError(WardflowError):
    """A withdrawal was rejected; nothing was changed."""

    sqlstate = "45000"


class UnknownMedicationError(WithdrawalError):
    """The medication is not in the stock table."""

    def __init__(
        self, message: str = "Nonexistent record for the given medication."
    ) -> None:
        super().__init__(message)


class InsufficientStockError(WithdrawalError):
    """The stock is unknown or less than the requested amount."""

    def __init__(self, message: str = "Insufficient medication dosage.") -> None:
        super().__init__(message)


class StockOverflowError(WithdrawalError):
    """A refill would push the stock above the maximum storable dosage."""

    def __init__(self, message: str = "Medication dosage out of range.") -> None:
        super().__init__(message)
