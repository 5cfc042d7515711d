"""Exceptions for job failures that an operator can act on."""


class MarketyardError(Exception):
    """Base class for all marketyard exceptions."""


class InputError(MarketyardError):
    """Raised when a source file or one of its columns is missing."""


class ConstraintError(MarketyardError):
    """Raised when rows violate a constraint that must hold before publishing."""


class NotPublishedError(MarketyardError):
    """Raised when reading a table that has not been published yet."""


class ConcurrentReleaseError(MarketyardError):
    """Raised when another job published to the warehouse while this job was running."""
