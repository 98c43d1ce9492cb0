"""Contract terms and key columns shared by all reports."""

import datetime as dt

# A payment counts toward the close if it is made at most this many days after its due date.
GRACE_DAYS = 60
CLOSED_STATUS = "fechado"

# Reports never read the wall clock, so reruns are deterministic. Callers can override these defaults.
DEFAULT_RUN_DATE = dt.date(2025, 9, 1)
DEFAULT_REPORT_MONTH = dt.date(2025, 1, 1)

PLANT_KEY = ["generator", "plant", "utility"]
PLANT_MONTH_KEY = [*PLANT_KEY, "accrual_month"]
CUSTOMER_MONTH_KEY = ["installation", "accrual_month"]


def end_of_day(day: dt.date) -> dt.datetime:
    """Return the exclusive upper bound of ``day``: midnight UTC of the following day."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def run_timestamp(run_date: dt.date) -> dt.datetime:
    """Return the timestamp recorded on a run's closes: noon UTC on ``run_date``."""
    return dt.datetime.combine(run_date, dt.time(12), dt.timezone.utc)
