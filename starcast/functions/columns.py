"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

ColumnOrName = Column | str

# Bounds and valid values of the rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_LEVELS = tuple(half_stars / 2 for half_stars in range(1, 11))


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is None."""
    return lit(value).cast("double")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, columns)


def floor_divide(value: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def row_hash(*columns: ColumnOrName) -> Column:
    """Return a null-safe 64-bit hash. Plain ``xxhash64`` skips nulls, so (1, null) and (null, 1) would collide."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def clip_to_rating_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale, filling nulls with the scale's midpoint."""
    filled = coalesce(prediction, lit((MIN_RATING + MAX_RATING) / 2))
    return least(greatest(filled, lit(MIN_RATING)), lit(MAX_RATING))


def root_mean_square(error: Column) -> Column:
    """Aggregate: return the root mean square of the non-null errors."""
    return sqrt(avg(error * error))


def has_distinct_values(column: ColumnOrName) -> Column:
    """Aggregate: return whether any values differ. Unlike a variance check, this has no floating-point error."""
    return F.min(column) < F.max(column)


def sample_stddev(column: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation, exactly zero for equal values and null for fewer than two."""
    return when(has_distinct_values(column), stddev_samp(column)).when(
        count(column) > 1, 0.0
    )
