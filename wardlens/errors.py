"""Exceptions that fail a job before it publishes invalid results."""


class DataCheckError(RuntimeError):
    """Raised when a job's input or output fails a data quality check."""


class ClusteringError(ValueError):
    """Raised when the points cannot be split into the requested number of clusters."""
