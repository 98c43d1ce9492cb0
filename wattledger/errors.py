"""Exceptions that abort a load before it publishes any output."""


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint required by the target table or report."""


class ConflictError(RuntimeError):
    """Raised when a concurrent run has published a table since this run read it. This run publishes nothing."""
