"""Default parameters of the saved dashboard and drill-down views (UTC)."""

import datetime as dt

UTC = dt.timezone.utc

# Drill-down window of the dashboard's saved view.
WINDOW_START = dt.datetime(2026, 2, 11, 13, 0, 0, tzinfo=UTC)
WINDOW_END = dt.datetime(2026, 2, 11, 14, 0, 0, tzinfo=UTC)

# Date whose previous day 10:00-11:00 the root-cause assistant inspects.
AS_OF = dt.date(2026, 2, 12)

# Range searched for outages.
MONITOR_SINCE = dt.datetime(2026, 2, 2, 0, 0, 0, tzinfo=UTC)
MONITOR_UNTIL = dt.datetime(2026, 2, 16, 0, 0, 0, tzinfo=UTC)

# First hour searched for slow drifts; the days before it show what is normal.
DRIFT_SINCE = dt.datetime(2026, 2, 9, 0, 0, 0, tzinfo=UTC)

# Slice and window of the drill-down chart.
TREND_SLICE = {"platform": "iOS", "app_version": "1.3.0", "region": "SG"}
TREND_START = dt.datetime(2026, 2, 11, 12, 0, 0, tzinfo=UTC)
TREND_END = dt.datetime(2026, 2, 11, 15, 0, 0, tzinfo=UTC)

# First arrival time treated as new by the incremental refresh.
REFRESH_CUTOFF = dt.datetime(2026, 2, 15, 0, 0, 0, tzinfo=UTC)

# Time the incident reports are stamped with.
REPORT_TS = dt.datetime(2026, 2, 16, 12, 0, 0, tzinfo=UTC)
