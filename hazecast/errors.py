"""Exception types that callers can handle individually."""

from collections.abc import Sequence


class HazecastError(Exception):
    """Base class for data and workspace errors, as opposed to Spark failures."""


class TableNotFound(HazecastError, LookupError):
    """No table exists with the requested name and version."""


class IncompleteSnapshot(HazecastError):
    """A snapshot may be missing rows because its write is in progress or was interrupted."""


class ModelNotFound(HazecastError, LookupError):
    """The requested model version was never published."""


class NotEnoughData(HazecastError, ValueError):
    """There are too few rows to fit or validate a model."""


class MissingInputs(HazecastError, ValueError):
    """Rows cannot be scored because required model input columns are missing."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(
            f"Cannot score without the input columns: {', '.join(columns)}"
        )
        self.columns = list(columns)
