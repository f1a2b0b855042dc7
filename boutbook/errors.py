"""Exceptions raised by boutbook jobs."""

from collections.abc import Mapping


class BoutbookError(Exception):
    """Base class for this package's exceptions."""


class EmptyReportError(BoutbookError):
    """A report that must have rows is empty."""


class MalformedRowsError(BoutbookError):
    """Strict extraction encountered a row that it cannot parse."""


class IncompleteSnapshotError(BoutbookError):
    """No completed snapshot has the requested name."""


class ConvergenceError(BoutbookError):
    """An iterative job reached its limit before converging, so its result would be incomplete."""


class ConcurrentPublishError(BoutbookError):
    """Another job published first, so this job's input is stale."""


class MigrationConflictError(BoutbookError):
    """A strict migration would have to discard data."""


class LoadValidationError(BoutbookError):
    """A load failed validation.

    ``faults`` maps each failure reason to its count, and ``places`` maps it to the location of its
    first occurrence, if known.
    """

    def __init__(
        self,
        source: str,
        faults: Mapping[str, int],
        locations: Mapping[str, str] | None = None,
    ):
        self.source = source
        self.faults = dict(faults)
        self.places = dict(locations or {})
        reasons = ", ".join(
            f"{fault}={count}"
            + (f" ({self.places[fault]})" if fault in self.places else "")
            for fault, count in self.faults.items()
        )
        super().__init__(f"refused to load {source!r}: {reasons}")
