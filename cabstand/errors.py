"""Exceptions that fail a job with a user-facing message."""


class JobError(Exception):
    """Base class for this library's exceptions."""


class SettingsError(JobError):
    """A setting is missing, unknown or out of range."""


class InputError(JobError):
    """An input is missing or lacks the declared columns."""


class CheckError(JobError):
    """Stored results failed a data integrity check."""


class ConvergenceError(JobError):
    """An iterative job did not converge within its iteration limit."""
