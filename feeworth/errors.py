"""Exceptions raised for invalid job inputs."""


class InputError(ValueError):
    """Raised when an input table, file or saved model is unusable. The message names the input and the reason."""
