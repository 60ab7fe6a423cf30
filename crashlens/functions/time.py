"""UTC day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def day_start_micros(day: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``day``."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def lag_days(ts: Column, day: Column) -> Column:
    """Days, as a fraction, from 00:00 UTC of ``day`` to ``ts``; NULL if either is."""
    return (F.unix_micros(ts) - day_start_micros(day)).cast("double") / F.lit(float(MICROS_PER_DAY))
