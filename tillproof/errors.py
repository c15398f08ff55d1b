"""Errors that stop a job before it publishes anything."""


class InputError(ValueError):
    """Raised when the input is invalid for reconciliation. The message explains what to fix."""
