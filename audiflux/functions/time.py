"""Time bucketing that does not depend on the session time zone.

TIMESTAMP values are instants; days and hours here are UTC, computed from
epoch microseconds so that no session setting changes a result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date (DATE) holding an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))


def utc_day_start(ts) -> Column:
    """Start of the UTC day holding an instant, as a TIMESTAMP."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_DAY_US)))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding an instant, as a TIMESTAMP."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))
