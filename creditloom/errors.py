"""Input validation errors, raised before expensive processing starts."""


class MissingInputError(FileNotFoundError):
    """A required table or file does not exist."""


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class TooLargeError(ValueError):
    """An object that must stay small, such as a vocabulary or a model, exceeded its size limit."""
