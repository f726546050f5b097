"""Readers for the raw archive format: headerless, unquoted text delimited by ``::``.

    user::movie::rating::seconds
    movie::title::genres

Lines are read as text rather than CSV, because quotes in titles are literal and malformed lines must be preserved
verbatim. Parsing never fails on a malformed line. Any text file path may also point to a zip archive containing the
file, or to a folder of such archives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from starcast.functions.columns import MAX_RATING, MIN_RATING
from starcast.operators.joins import lookup
from starcast.sources.scratch import materialize, materialize_all
from starcast.sources.tables import RATING_COLUMNS
from starcast.sources.zipped import is_zipped, read_zipped_lines

SEPARATOR = "::"
TEXT_SCHEMA = "line string"

# Names of the two text files inside a zip archive.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

# Numbers may be padded with spaces. Eighteen digits always fit a bigint; signs and exponents are not allowed.
_INTEGER_PATTERN = " *[0-9]{1,18} *"
_DECIMAL_PATTERN = r" *[0-9]+(\.[0-9]+)? *"
_RATING_FIELDS = {
    "user_id": (_INTEGER_PATTERN, "bigint"),
    "movie_id": (_INTEGER_PATTERN, "bigint"),
    "rating": (_DECIMAL_PATTERN, "double"),
    "ts": (_INTEGER_PATTERN, "bigint"),
}
_MOVIE_COLUMNS = ("movie_id", "title", "genres", "file", "line")


def read_lines(spark: SparkSession, path: str, member: str) -> DataFrame:
    """Read ``line, file`` from a text file, a folder of text files, or the given ``member`` of zip archives."""
    if is_zipped(spark, path):
        return read_zipped_lines(spark, path, member)
    return with_source_file(spark.read.schema(TEXT_SCHEMA).text(path))


def with_source_file(lines_df: DataFrame) -> DataFrame:
    """Add the source ``file`` to lines read directly from a file source, so quarantined lines can be traced."""
    return lines_df.select("line", col("_metadata.file_path").alias("file"))


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _full_match(column: Column, pattern: str) -> Column:
    return column.rlike(rf"\A{pattern}\z")


def parse_ratings(lines_df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse each ``line`` into the four typed rating columns, recording validation errors in ``problem``.

    ``problem`` is ``'fields'`` if the line does not have exactly four fields, ``'number'`` if a field is not a plain
    number, and ``'range'`` if the rating is out of range. All four columns are null for an invalid line.
    """
    line = col("line")
    separator_regex = _escape_regex(separator)
    # Spark recompiles the split pattern for every row, so only malformed lines, which are rare, are split.
    is_well_formed = _full_match(
        line, separator_regex.join(pattern for pattern, _ in _RATING_FIELDS.values())
    )
    values = {
        name: substring_index(
            substring_index(line, separator, position), separator, -1
        ).try_cast(data_type)
        for position, (name, (_, data_type)) in enumerate(
            _RATING_FIELDS.items(), start=1
        )
    }
    problem = (
        when(
            is_well_formed,
            when(~values["rating"].between(MIN_RATING, MAX_RATING), "range"),
        )
        .when(size(split(line, separator_regex)) == len(values), "number")
        .otherwise("fields")
    )
    valid_values = (
        when(isnull("problem"), value).alias(name) for name, value in values.items()
    )
    return lines_df.withColumn("problem", problem).select(
        *lines_df.columns, *valid_values, "problem"
    )


def parse_movies(lines_df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse each ``line`` into ``movie_id``, ``title``, ``genres`` and ``problem``.

    Extra separators remain in ``genres``, and a missing title or genres field becomes an empty string. The only
    possible ``problem`` is ``'number'``, for an id that is not a non-negative integer.
    """
    fields = split("line", _escape_regex(separator), 3)
    raw_id = substring_index("line", separator, 1)
    has_valid_id = _full_match(raw_id, _INTEGER_PATTERN)
    return lines_df.withColumns(
        {
            "movie_id": when(has_valid_id, raw_id.try_cast("bigint")),
            "title": coalesce(get(fields, 1), lit("")),
            "genres": coalesce(get(fields, 2), lit("")),
            "problem": when(~has_valid_id, "number"),
        }
    )


def clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid rows, where the parsed columns make it redundant."""
    return parsed_df.withColumn("line", when(isnotnull("problem"), col("line")))


def _split_valid_invalid(
    parsed_df: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    is_valid = isnull("problem")
    return parsed_df.filter(is_valid).select(*columns), parsed_df.filter(
        ~is_valid
    ).select("file", "line", "problem")


def read_ratings(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed ratings of a text file, and its invalid lines as ``file, line, problem``."""
    parsed_df = parse_ratings(read_lines(spark, path, RATINGS_MEMBER), separator)
    return _split_valid_invalid(
        materialize(clear_valid_line_text(parsed_df)), *RATING_COLUMNS
    )


def read_movies(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> tuple[DataFrame, DataFrame]:
    """Return a text file's parsed movies with their ``file, line``, and its invalid lines. Ids are not deduplicated."""
    return _split_valid_invalid(
        materialize(parse_movies(read_lines(spark, path, MOVIES_MEMBER), separator)),
        *_MOVIE_COLUMNS,
    )


def read_archive_lines(
    spark: SparkSession, ratings_path: str, movies_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw lines of the ratings and movies files with ``read_lines``."""
    return read_lines(spark, ratings_path, RATINGS_MEMBER), read_lines(
        spark, movies_path, MOVIES_MEMBER
    )


def parse_archive(
    rating_lines_df: DataFrame, movie_lines_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the rating and movie lines. Materialize the results before use, as raw text is much larger and slower."""
    return clear_valid_line_text(parse_ratings(rating_lines_df)), parse_movies(
        movie_lines_df
    )


def split_parsed_archive(
    parsed_ratings_df: DataFrame, parsed_movies_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the valid ratings, the valid movies, and the invalid lines of both as ``source, file, line, problem``."""
    ratings_df, bad_ratings_df = _split_valid_invalid(
        parsed_ratings_df, *RATING_COLUMNS
    )
    movies_df, bad_movies_df = _split_valid_invalid(parsed_movies_df, *_MOVIE_COLUMNS)
    quarantine_df = bad_ratings_df.selectExpr("'ratings' AS source", "*").union(
        bad_movies_df.selectExpr("'movies'", "*")
    )
    return ratings_df, movies_df, quarantine_df


def read_archive(
    rating_lines_df: DataFrame, movie_lines_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse both inputs once, materialize them to scratch storage, and apply ``split_parsed_archive``."""
    return split_parsed_archive(
        *materialize_all(*parse_archive(rating_lines_df, movie_lines_df))
    )


def deduplicate_movies(movies_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per ``movie_id``, so joins do not duplicate ratings, and the conflicting lines to quarantine.

    For each id, the row with the fewest empty fields is kept, with ties broken lexicographically. Rows with a
    different title or genres get the problem ``'conflict'``.
    """
    n_empty = (col("title") == "").cast("int") + (col("genres") == "").cast("int")
    best_df = materialize(
        movies_df.groupBy("movie_id").agg(
            F.min(struct(n_empty, "title", "genres")).alias("best")
        )
    )
    mismatched_df = lookup(movies_df, best_df, "movie_id").filter(
        "title != best.title OR genres != best.genres"
    )
    conflicts_df = mismatched_df.selectExpr(
        "'movies' AS source", "file", "line", "'conflict' AS problem"
    )
    return best_df.select("movie_id", "best.title", "best.genres"), conflicts_df
