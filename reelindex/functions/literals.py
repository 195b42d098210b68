"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import datetime, timedelta

# Escape the dollar sign to prevent Spark's ``${...}`` variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def string(value: str) -> str:
    """Return an escaped string literal. Safe for arbitrary input."""
    return f"'{value.translate(_ESCAPES)}'"


def string_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(string, values))


def timestamp(value: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal, independent of the session and system time zones."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def interval(value: timedelta) -> str:
    """Return an interval literal with microsecond precision."""
    return f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS"
