"""Exceptions raised by the library."""


class QuaysideError(Exception):
    """Base class for all Quayside exceptions."""


class SettingsError(QuaysideError):
    """The deployment settings are incomplete or don't allow the requested operation."""


class MappingError(QuaysideError):
    """A table mapping is invalid or selects no tables."""


class InvalidStartTypeError(QuaysideError):
    """The requested start type is invalid for the target's current state."""


class LoadFailedError(QuaysideError):
    """A run ended without loading every selected table."""


class CopyNotFoundError(QuaysideError):
    """A table has no complete copy to read."""


class UnownedFolderError(QuaysideError):
    """An attempt was made to empty a folder that this process didn't create."""


class WriteConflictError(QuaysideError):
    """A table or log was modified by a concurrent writer."""
