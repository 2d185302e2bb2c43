"""Exceptions that jobs report with user-facing error messages."""


class InputError(ValueError):
    """Raised when an argument or input table is invalid."""


class TrainingError(ValueError):
    """Raised when the training data cannot be split into two classes."""


class MissingClassError(TrainingError):
    """Raised when a forest's training data has no rows for one of the two classes."""

    def __init__(self, axis: str, label: int):
        super().__init__(f"axis {axis}: no training row is in class {label}")
        self.label = label


class ModelError(ValueError):
    """Raised when a saved forest is missing, corrupt or trained for a different axis."""
