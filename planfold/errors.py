"""Exceptions that abort a job."""


class DataQualityError(ValueError):
    """The input would produce an incorrect result, for example by double-counting an amount."""


class ConcurrentRunError(RuntimeError):
    """Another run published to the same location first."""
