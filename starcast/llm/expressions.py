"""Helpers for processing a whole text within a single row, using built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

from starcast.functions.columns import ColumnOrName

# In Spark regexes, whitespace matches only the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_all(text: Column, regex: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a regex, or the given capture group of each."""
    return regexp_extract_all(text, lit(regex), group)


def prefix_sum(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Uses a Hillis-Steele scan: each pass doubles the window that every element sums, for O(n log n) work. Appending to
    an array would be O(n^2).
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - offset), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(numbers, scan)
