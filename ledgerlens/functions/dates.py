"""Calendar arithmetic on DATE and TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date


def month_start(ts: str) -> str:
    # Spark can tell that this is null only for null input. With trunc it would recompute the month
    # for every null check it infers from a join.
    return f"date_sub(date({ts}), day(date({ts})) - 1)"


def calendar_months_between(start: str, end: str) -> str:
    """Count calendar months from ``start`` to ``end``, ignoring the day: any date in the next month gives 1."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def start_of_day_literal(day: date) -> str:
    """Return the start of ``day`` as a literal that can be compared with a timestamp without a cast."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def epoch_seconds(ts: str) -> str:
    """Return whole seconds since the Unix epoch, with no time zone or DST adjustment."""
    return f"(((unix_date(date({ts})) * 24L + hour({ts})) * 60 + minute({ts})) * 60 + second({ts}))"


def require_month_start(day: date) -> date:
    """Validate that ``day`` is the first of a month, since accounting periods are whole months."""
    if day.day != 1:
        raise ValueError(
            f"a period must start on the first day of a month, not on {day}"
        )
    return day
