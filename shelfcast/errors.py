"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """An input is missing, incomplete or does not match the declared schema."""


class TooFewDates(InputError):
    """The data has too few distinct dates for the requested validation splits."""
