"""Run time defaults and date helpers. Jobs never read the wall clock, so runs are reproducible."""

from datetime import date, datetime

# As-of time used when the caller does not pass one. The CLI always passes one explicitly.
DEFAULT_RUN_TIME = datetime(2025, 10, 20, 12)

# Default as-of time for jobs that report on the state after the change feeds have been applied.
DEFAULT_FEED_RUN_TIME = datetime(2025, 12, 1)


def shift_years(day: date, years: int) -> date:
    """Shift a date by ``years``, clamping 29 February to the 28th in non-leap years."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def calendar_end(run_time: datetime) -> date:
    """Return the last day of the mart's calendar, one year after the run date."""
    return shift_years(run_time.date(), 1)
