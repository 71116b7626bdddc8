"""Exceptions that callers may want to handle separately from ordinary invalid arguments."""


class SchemaContractError(ValueError):
    """Column names or types do not match the feature catalog."""


class SizeLimitError(ValueError):
    """An input or in-memory structure exceeds its size limit."""


class QualityGateError(ValueError):
    """The data or a model failed a quality check that downstream steps rely on."""


class NoTrainingRowsError(ValueError):
    """A split produced an empty training set."""


class NotFittedError(RuntimeError):
    """Scoring was attempted with an object that is not a fitted model."""
