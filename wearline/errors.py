"""Exceptions raised by jobs and operators."""

from collections.abc import Collection


class WearlineError(Exception):
    """The data violates a constraint that the caller asked to enforce."""


class CardinalityError(WearlineError):
    """A key that must be unique occurs more than once."""


class TooLargeError(WearlineError):
    """Data that must fit on a single node exceeds its size limit."""


class TableExistsError(WearlineError):
    """The target table already exists and the write is not allowed to modify it."""


class ClientError(WearlineError):
    """The scoring service rejected a request as invalid (HTTP 4xx)."""


class ServerError(WearlineError):
    """The scoring service failed (HTTP 5xx)."""


def check_choice(name: str, value: object, choices: Collection) -> None:
    """Raise ``ValueError`` if an argument is not one of the allowed choices."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {list(choices)}, not {value!r}")
