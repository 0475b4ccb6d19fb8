"""Default as-of date and time for jobs.

Results never depend on the wall clock: jobs that need the date take it as a parameter, so any past
day can be replayed. Those parameters default to the business date below.
"""

from datetime import UTC, date, datetime, time, timedelta


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


RUN_DATE = date(2026, 9, 5)
NOW = utc_midnight(RUN_DATE + timedelta(days=1))
