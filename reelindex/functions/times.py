"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from reelindex.functions import literals

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = timedelta(microseconds=1)


def micros_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in microseconds."""
    return f"(({end} - {start}) div {literals.interval(_MICROSECOND)})"


def floor_time(timestamp: str, step: timedelta) -> str:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``step``."""
    remainder = f"pmod({micros_between(_EPOCH, timestamp)}, {step // _MICROSECOND})"
    return f"({timestamp} - {remainder} * {literals.interval(_MICROSECOND)})"


def mark_text(timestamp: str) -> str:
    """Format a timestamp for state files: six fractional digits, or none if they are all zero."""
    formatted = f"cast({timestamp} AS string)"
    return f"if(contains({formatted}, '.'), rpad({formatted}, 26, '0'), {formatted})"


def in_time_range(timestamp: str, start: datetime | None, end: datetime | None) -> str:
    """Check whether a timestamp is in ``[start, end)``. A bound of None means unbounded."""
    bounds = [(">=", start), ("<", end)]
    predicates = [
        f"{timestamp} {op} {literals.timestamp(bound)}" for op, bound in bounds if bound
    ]
    return " AND ".join(predicates) or "true"
