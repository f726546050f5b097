"""Column expressions for parsing titles and genres.

A *combination* is a full pipe-delimited genres value such as ``Caper|Farce``, and a *tag* is one of its elements.
Text is never trimmed or case-folded, so different spellings are distinct values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    split,
    substring,
    substring_index,
    when,
)

from starcast.functions.columns import ColumnOrName


def _pieces(genres: ColumnOrName) -> Column:
    return split(genres, r"\|")


def tag_count(genres: ColumnOrName = "genres") -> Column:
    """Count the tags in a combination, including empty and duplicate ones."""
    return array_size(_pieces(genres))


def first_tag(genres: ColumnOrName = "genres") -> Column:
    """Return the first tag of a combination, which identifies its genre family."""
    return substring_index(genres, "|", 1)


def distinct_tags(genres: ColumnOrName = "genres") -> Column:
    """Return the distinct non-empty tags of a combination, or an empty array for null."""
    return coalesce(array_distinct(array_remove(_pieces(genres), "")), array())


def release_year(title: ColumnOrName = "title") -> Column:
    """Parse the year from a title suffix like ``(1975)``: the four characters before the last, if all are digits."""
    digits = substring(title, -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))
