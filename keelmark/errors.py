"""Exceptions raised when a job rejects its input. Invalid data is never repaired."""


class NoInput(FileNotFoundError):
    """A download folder is missing or has no data to load."""


class Refused(ValueError):
    """A data quality check failed the job before anything was published."""


class RejectedFilesError(Refused):
    """Input files failed validation during a strict load."""


class LookAheadError(Refused):
    """A strict build found prices published after the as-of timestamp of the row that would use them."""


class ConstraintViolationError(Refused):
    """A table has a null in a required column or a duplicate key."""


class ReconciliationError(Refused):
    """Two versions of a result differ when they are required to match."""
