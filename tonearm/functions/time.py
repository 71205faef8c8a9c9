"""Rendering epoch seconds as wall-clock text in a named time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_to_utc_wall_clock(seconds: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of an epoch second, session-zone free."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )


def local_time(seconds: Column, tz: str = "America/New_York", fmt: str = WALL_CLOCK_FORMAT) -> Column:
    """Epoch seconds as wall-clock text in ``tz`` (daylight saving applied).

    Independent of ``spark.sql.session.timeZone``: the instant is first expressed as a UTC
    wall-clock value, then converted between named zones.
    """
    utc = epoch_to_utc_wall_clock(seconds)
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc), fmt)
