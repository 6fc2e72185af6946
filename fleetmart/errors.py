"""Exceptions that callers can handle."""


class FleetmartError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ParameterError(FleetmartError, ValueError):
    """An argument or session setting is invalid."""


class InputError(FleetmartError):
    """An input is missing, malformed or does not meet the job's requirements."""


class TargetError(FleetmartError):
    """The output folder cannot be written to in its current state."""


class ValidationError(FleetmartError):
    """Stored tables failed an audit or reconciliation check."""
