"""Ingestion and export jobs: parsing, loading, auditing, merging and exporting ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.text import release_year
from starcast.operators.audit import audit_inputs
from starcast.operators.current import current_ratings_table, latest_ratings, merge_feed
from starcast.operators.profile import rating_averages, with_movie_details
from starcast.operators.rows import union_with_label, filter_rated
from starcast.sources import archive, tables
from starcast.sources.csv import read_csv, write_csv
from starcast.sources.deliveries import SETTLED_BYTES, Deliveries, compact, take_in
from starcast.sources.editions import get_latest_edition, is_published
from starcast.sources.inventory import list_archives, build_inventory
from starcast.sources.results import export, write_results
from starcast.sources.scratch import resolve_output_folder
from starcast.sources.zipped import read_zipped_lines


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating lines into typed columns, reporting any parse error in ``problem``."""
    return archive.parse_ratings(tables.rating_lines(spark, data_dir)).drop("line")


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw movie lines into id, title, genres and release year."""
    parsed = archive.parse_movies(tables.movie_lines(spark, data_dir))
    return parsed.drop("line", "problem").withColumn("release_year", release_year())


def _export_lines(
    rating_lines: DataFrame, movie_lines: DataFrame, output: str | None
) -> DataFrame:
    ratings, movies, quarantine = archive.read_archive(rating_lines, movie_lines)
    output_tables = {
        "ratings": with_movie_details(ratings, movies.drop("file", "line")),
        "quarantine": quarantine,
    }
    return write_results(
        output_tables, resolve_output_folder(ratings.sparkSession, output, "archive")
    )["ratings"]


def load_rating_archive(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str | None = None
) -> DataFrame:
    """Join an archive's two text files and export the result as ``ratings``, with invalid lines in ``quarantine``.

    Movies are not deduplicated: a rating appears once for each movie line that it matches.
    """
    return _export_lines(
        *archive.read_archive_lines(spark, ratings_path, movies_path), output
    )


def load_zipped_archives(
    spark: SparkSession, archives: str, output: str | None = None
) -> DataFrame:
    """Like ``load_rating_archive``, but read directly from a zip archive or from all zip archives under a folder.

    Every ``ratings.dat`` and ``movies.dat`` is read regardless of its path, so ratings join to movies across archives.
    """
    members = archive.RATINGS_MEMBER, archive.MOVIES_MEMBER
    return _export_lines(
        *(read_zipped_lines(spark, archives, member) for member in members), output
    )


def archive_inventory(spark: SparkSession, archives: str) -> DataFrame:
    """Decompress each member of a zip archive or folder of archives; report its line count and digest, or its error."""
    return build_inventory(list_archives(spark, archives))


def load_new_deliveries(
    spark: SparkSession, archives: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new zip archives into the store in ``output``, and return all ratings with movie details.

    Duplicate archives are loaded once, corrected ones replace their earlier version, and corrupt ones are deferred.
    Each rating appears once, joined to the most complete record of its movie across all deliveries.
    """
    ratings, movies, _ = take_in(
        spark, archives, resolve_output_folder(spark, output, "deliveries")
    ).contents()
    return with_movie_details(ratings, movies)


def compact_deliveries(
    spark: SparkSession, output: str, settled_bytes: int = SETTLED_BYTES
) -> DataFrame:
    """Compact a delivery store's small batches, drop superseded rows, and return its ratings with movie details."""
    ratings, movies, _ = compact(spark, output, settled_bytes).contents()
    return with_movie_details(ratings, movies)


def delivery_ledger(spark: SparkSession, output: str) -> DataFrame:
    """List every archive processed by ``load_new_deliveries``, with its load status."""
    return Deliveries(get_latest_edition(spark, output)).ledger()


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's title and genres to every rating."""
    return with_movie_details(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    )


def rating_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and duplicate ratings, unknown and unrated movies, and titles without a year."""
    return audit_inputs(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table, which the first run initialises from the rating log."""
    table = current_ratings_table(
        spark, resolve_output_folder(spark, output, "current-ratings")
    )
    if not is_published(spark, table.folder):
        table.replace(latest_ratings(tables.ratings(spark, data_dir)))
    return merge_feed(table, tables.rating_feed(spark, data_dir))


def publish_movie_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each movie's rating count and mean as ``parquet`` and ``csv``, then read back and return both."""
    averages = rating_averages(
        filter_rated(tables.ratings(spark, data_dir)), "movie_id"
    )
    summary = (
        tables.movies(spark, data_dir)
        .join(averages, "movie_id", "left")
        .fillna({"n": 0})
    )
    folder = resolve_output_folder(spark, output, "movie-summary")
    reader = spark.read.schema(summary.schema)
    with export(spark, folder) as staging_dir:
        summary.write.parquet(f"{staging_dir}/parquet")
        write_csv(reader.parquet(f"{staging_dir}/parquet"), f"{staging_dir}/csv")
    exports = {
        "parquet": reader.parquet(f"{folder}/parquet"),
        "csv": read_csv(spark, f"{folder}/csv", summary.schema),
    }
    return union_with_label("format", exports)
