"""Custom exceptions raised by jobs."""


class JazidaError(Exception):
    """Base class for all exceptions in this library."""


class SchemaContractError(JazidaError):
    """A table's columns do not match its declared schema."""


class GateFailed(JazidaError):
    """A blocking quality check found errors."""


class TableVersionError(JazidaError):
    """A table version is not available, or another writer published it first."""
