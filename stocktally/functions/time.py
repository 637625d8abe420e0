"""UTC calendar buckets of timestamps, independent of the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; reports
promise UTC days, hours and minutes, so they are computed from epoch
microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    us = F.unix_micros(ts if isinstance(ts, Column) else F.col(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(_US["day"])).cast("int"))


def utc_trunc(unit: str, ts) -> Column:
    """A timestamp truncated to the UTC ``minute``, ``hour`` or ``day``."""
    us = F.unix_micros(ts if isinstance(ts, Column) else F.col(ts))
    step = F.lit(_US[unit])
    return F.timestamp_micros((F.floor(us / step) * step).cast("long"))
