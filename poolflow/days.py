"""Date parsing and date range helpers for job parameters."""

import calendar
import re
from datetime import UTC, date, datetime, timedelta

from poolflow.errors import InvalidInputError


def utc_now() -> datetime:
    """Return the current UTC time, which is the default run time for all jobs."""
    return datetime.now(UTC)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise InvalidInputError(
            f"the range of days ends on {end_date}, before its start on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def parse_month(month: str) -> date:
    """Parse a YYYY-MM string and return the first day of that month."""
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise InvalidInputError(f"a month is written as YYYY-MM, not {month!r}")
    return date.fromisoformat(f"{month}-01")


def days_of_month(month: str) -> list[date]:
    """Return all dates in the given month (YYYY-MM)."""
    start = parse_month(month)
    return days_between(
        start, start.replace(day=calendar.monthrange(start.year, start.month)[1])
    )
