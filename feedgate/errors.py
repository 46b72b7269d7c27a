"""Exceptions that callers of the library are expected to handle."""


class ContractError(ValueError):
    """A contract is missing or invalid. Raised before any data is written."""


class WriteRefused(ValueError):
    """A write was rejected. The target table is unchanged."""


class SchemaConflictError(WriteRefused):
    """A write would change the data type of an existing column."""


class Outage(RuntimeError):
    """A load failed for reasons unrelated to its files, which stay pending and are not marked failed."""
