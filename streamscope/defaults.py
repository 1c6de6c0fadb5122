"""Default parameters of the scheduled jobs.

The telemetry tables cover one fixed three-hour window; report instants fall 30 seconds
into a minute, the way the minute cron ticks land after the samples of that second.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

UTC = timezone.utc

WINDOW_START = datetime(2024, 6, 3, 0, 0, 0, tzinfo=UTC)
WINDOW_END = datetime(2024, 6, 3, 3, 0, 0, tzinfo=UTC)
DEFAULT_AS_OF = datetime(2024, 6, 3, 2, 0, 30, tzinfo=UTC)

# Group reports run every half hour, metric exports every two minutes.
GROUP_TICK_FIRST = datetime(2024, 6, 3, 0, 30, 30, tzinfo=UTC)
GROUP_TICK_LAST = datetime(2024, 6, 3, 2, 30, 30, tzinfo=UTC)
EXPORT_TICK_FIRST = datetime(2024, 6, 3, 0, 10, 30, tzinfo=UTC)
EXPORT_TICK_LAST = datetime(2024, 6, 3, 2, 58, 30, tzinfo=UTC)

GBPS_DIVISOR = float(2 ** 30)

REPORT_TIME_ZONE = "Asia/Shanghai"


def minutes(n: int) -> timedelta:
    return timedelta(minutes=n)
