"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job aborted deliberately before publishing its result."""


class SetupError(JobError, ValueError):
    """A required path or setting is missing or invalid."""


class IncompleteFetchError(JobError):
    """A request for a listed county has no usable response."""


class UnbalancedSeriesError(JobError):
    """A county's block groups don't sum to the county total."""


class ConvergenceError(JobError):
    """A model fit did not converge within the iteration limit."""
