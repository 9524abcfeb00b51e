"""Exceptions for job failures caused by data rather than code."""


class DataError(ValueError):
    """The data is invalid for the requested operation."""


class TooManyValuesError(DataError):
    """A bounded collection, such as a vocabulary, exceeds its size limit."""


class ExportRefusedError(DataError):
    """Feature tables were not published because they failed the pre-export checks."""


class ValidationFailedError(DataError):
    """Feature tables failed at least one validation check."""
