"""Which event rows the dashboards count.

A row is in scope when its event_time lies in the reporting window (both ends
included), its client version is not the test build and its version is at or
above the minimum.  Versions compare as plain binary text, exactly as the
dashboards always have: '0.4.0' passes while '0.30.10' and '0.100.0' do not.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """Reporting window and build filter shared by every dashboard."""

    start: dt.datetime = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    end: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    excluded_version: str = "dashboards_test"
    min_version: str = "0.30.3"

    def in_window(self, time_col: Column | str = "event_time") -> Column:
        """Inclusive time window; aware datetimes make it independent of time zones."""
        t = F.col(time_col) if isinstance(time_col, str) else time_col
        return (t >= F.lit(self.start)) & (t <= F.lit(self.end))

    def version_ok(self, version_col: Column | str = "app_version") -> Column:
        """Not the test build, and at or above the minimum version as text."""
        v = F.col(version_col) if isinstance(version_col, str) else version_col
        return (v != F.lit(self.excluded_version)) & (v >= F.lit(self.min_version))

    def row_in_scope(self) -> Column:
        return self.in_window() & self.version_ok()


DEFAULT_SCOPE = Scope()
