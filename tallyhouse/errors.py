"""Exceptions raised when a job rejects its input. The job's target is left unchanged."""


class TallyhouseError(Exception):
    """Base class for all Tallyhouse errors."""


class SchemaError(TallyhouseError):
    """Raised when columns are missing, unexpected or of the wrong type."""


class ConstraintViolationError(TallyhouseError):
    """Raised when rows violate a constraint on the target table."""


class DependencyError(TallyhouseError):
    """Raised when a constraint or another table still depends on the object being removed."""


class TableExistsError(TallyhouseError):
    """Raised when creating a table that already exists."""
