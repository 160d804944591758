"""User-facing exceptions."""


class LudomineError(Exception):
    """Base class for errors that the CLI prints without a traceback."""


class MissingInputError(LudomineError):
    """An input path does not exist or contains no files."""


class MissingColumnError(LudomineError):
    """The input is missing a required column."""


class InvalidInputError(LudomineError):
    """The input data violates an assumption that the results depend on."""


class SettingError(LudomineError):
    """A job parameter or Spark setting is missing or out of range."""
