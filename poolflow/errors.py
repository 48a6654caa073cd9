"""Exceptions that callers can catch and handle."""


class PoolflowError(Exception):
    """Base class for all poolflow exceptions."""


class NotFoundError(PoolflowError):
    """A dataset, model, dictionary or pool that was asked for does not exist."""


class InvalidInputError(PoolflowError, ValueError):
    """Raised when an argument, setting or file is not in the expected format."""
