"""UTC calendar arithmetic on epoch seconds.

Dates are computed from epoch days (whole days since 1970) rather than timestamps, so results do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    greatest,
    lit,
    month,
    pmod,
    signum,
    when,
    year,
)

from starcast.functions.columns import ColumnOrName, as_column, floor_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Default time binning: 74 bins of ten weeks each.
BIN_DAYS = 70
MAX_BINS = 74

# 2003-01-01 00:00 UTC, when half-star ratings became available.
HALF_STARS_START_TS = 1_041_379_200

# 10000-01-01 00:00 UTC. Raw input can contain later timestamps, which are outside the supported date range.
MAX_TIMESTAMP_EXCLUSIVE = 253_402_300_800

# The exponent of the time deviation in Koren, "Collaborative Filtering with Temporal Dynamics" (KDD 2009).
DRIFT_EXPONENT = 0.4

_DATE_FIELDS = {"year": year, "month": month, "mday": dayofmonth, "wday": dayofweek}
CALENDAR_FIELDS = (*_DATE_FIELDS, "hour")


def nearest_epoch_day(ts: ColumnOrName = "ts") -> Column:
    """Round ``ts`` to the nearest UTC midnight and return its epoch day. Noon rounds up to the next day."""
    return floor_divide(as_column(ts) + SECONDS_PER_DAY // 2, SECONDS_PER_DAY)


def day_to_date(epoch_day: ColumnOrName) -> Column:
    """Convert an epoch day to a date, or to null if it overflows an int."""
    return date_from_unix_date(as_column(epoch_day).try_cast("int"))


def utc_date(ts: ColumnOrName = "ts") -> Column:
    """Return the UTC date of ``ts``."""
    return day_to_date(floor_divide(as_column(ts), SECONDS_PER_DAY))


def calendar_field(name: str, ts: ColumnOrName = "ts") -> Column:
    """Extract one of ``CALENDAR_FIELDS`` in UTC, aliased to ``name``. ``wday`` is 1 (Sunday) to 7 (Saturday)."""
    if name == "hour":
        return (
            pmod(floor_divide(as_column(ts), SECONDS_PER_HOUR), 24)
            .cast("int")
            .alias(name)
        )
    return _DATE_FIELDS[name](utc_date(ts)).alias(name)


def time_bin(
    epoch_day: ColumnOrName,
    first_day: Column | int | None,
    bin_days: int = BIN_DAYS,
    max_bins: int | None = MAX_BINS,
) -> Column:
    """Return the 1-based time bin of an epoch day, starting at ``first_day``.

    Bins are right-closed, and the first also includes its left edge. Days before the first bin or after the last
    return null; ``max_bins=None`` removes the upper limit.
    """
    offset = as_column(epoch_day) - lit(first_day).cast("bigint")
    in_range = (
        offset >= 0 if max_bins is None else offset.between(0, bin_days * max_bins)
    )
    return when(in_range, greatest(lit(1), ceil(offset / bin_days)).try_cast("int"))


def rating_era(ts: ColumnOrName = "ts") -> Column:
    """Return ``'whole'`` before half-star ratings were introduced and ``'half'`` from then on."""
    ts = as_column(ts)
    return when(ts < HALF_STARS_START_TS, "whole").when(
        ts >= HALF_STARS_START_TS, "half"
    )


def time_deviation(days_from_mean: Column, exponent: float = DRIFT_EXPONENT) -> Column:
    """Return the damped, signed distance from a user's mean rating day."""
    return signum(days_from_mean) * F.pow(F.abs(days_from_mean), exponent)
