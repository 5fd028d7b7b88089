"""Time arithmetic the dashboards use.

All bucketing is in UTC; jobs expect ``spark.sql.session.timeZone`` to be UTC
(see ``playtally.session.apply_job_settings``).  Durations are whole seconds as bigint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(t: Column | str) -> Column:
    return F.unix_seconds(col_of(t))


def seconds_between(a: Column | str, b: Column | str) -> Column:
    """Elapsed seconds from a to b."""
    return epoch_seconds(b) - epoch_seconds(a)


def minutes_crossed(a: Column | str, b: Column | str) -> Column:
    """Minute boundaries crossed from a to b: floor(b/60) - floor(a/60) on epoch seconds.

    10:00:59 to 10:31:00 is 31 minutes, not the 30 of a plain difference.
    """
    return F.floor(epoch_seconds(b) / 60) - F.floor(epoch_seconds(a) / 60)


def hour_start(t: Column | str) -> Column:
    return F.date_trunc("hour", col_of(t))


def week_start(t: Column | str) -> Column:
    """Monday of the week, as a date."""
    return F.to_date(F.date_trunc("week", col_of(t)))


def month_start(t: Column | str) -> Column:
    return F.trunc(F.to_date(col_of(t)), "month")


def rolling_day(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour days between two instants, rounded down."""
    return F.floor(seconds_between(earlier, later) / DAY_SECONDS).cast("bigint")
