"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base class for errors that stop a job. The message explains the cause."""


class ConfigurationError(JobError):
    """The Spark session or a job argument is misconfigured."""


class MissingInputError(JobError):
    """A required table, column or model does not exist."""


class MalformedFileError(JobError):
    """An input file cannot be read without data loss or corruption."""


class NotEnoughDataError(JobError):
    """The input exists but has too few rows for a meaningful result."""
