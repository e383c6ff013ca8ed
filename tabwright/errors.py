"""Errors that callers are expected to handle."""


class UnfitData(ValueError):
    """Raised when the input data is unsuitable for the requested operation."""
