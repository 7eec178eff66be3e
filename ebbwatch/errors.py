"""Exception types that callers may want to handle separately."""


class InputError(ValueError):
    """The input is invalid: a column is missing, a table is empty or feature dimensions do not match."""


class InsufficientDataError(InputError):
    """The input is well formed, but has no rows to fit on, or lacks one of the two classes."""


class ModelUnavailableError(LookupError):
    """The model asked for is not registered, not in Production, lost or only half written."""
