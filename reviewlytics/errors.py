"""Exceptions raised when a job cannot continue."""


class ReviewlyticsError(Exception):
    """Base class of all errors raised by this library."""


class ConfigurationError(ReviewlyticsError):
    """A setting or argument is missing or invalid."""


class MissingInputError(ReviewlyticsError):
    """An input file or directory does not exist."""


class SchemaError(ReviewlyticsError):
    """An input is missing a required column or has duplicate column names."""


class EmptyTableError(ReviewlyticsError):
    """A table that must contain rows is empty."""


class ConflictError(ReviewlyticsError):
    """An output already exists, or tables were modified concurrently during a write."""


class ConvergenceError(ReviewlyticsError):
    """Model fitting reached the iteration limit before meeting its convergence criterion."""


class StageError(ReviewlyticsError):
    """A pipeline stage failed, so downstream stages were not started."""
