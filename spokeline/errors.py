"""Exceptions that callers may want to handle separately."""


class BadInputError(ValueError):
    """Raised when a job receives invalid input, such as a malformed row in strict mode."""


class SchemaConflictError(TypeError):
    """Raised when a declared column is missing or has a different type in rows or stored files."""


class UndrainedStreamError(RuntimeError):
    """Raised when a stream that must consume all its input times out before doing so."""
