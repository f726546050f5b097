"""Tests for reading zip archives. All archive contents, including corrupt data, are synthetic."""

import io
import tracemalloc
import zipfile

import pytest

from starcast.plans.ingest import load_rating_archive, load_zipped_archives
from tests.helpers import assert_same_rows, write_lines
from tests.made_up import MOVIE_LINES, RATING_LINES


def write_zip(path, members, compression=zipfile.ZIP_DEFLATED):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(
                name,
                (
                    content
                    if isinstance(content, bytes)
                    else "".join(f"{line}\n" for line in content)
                ),
            )
    return str(path)


def read_all_lines(reader):
    return [
        line
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for line in batch["line"].to_pylist()
    ]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("deliveries") / "100% new"
    ignored_lines = ["9::9::1::9"]
    first_members = {
        "x/ratings.dat": RATING_LINES[:2],
        "y/z/ratings.dat": RATING_LINES[2:9],
        "tags.dat": ignored_lines,
    }
    write_zip(input_dir / "a.zip", first_members)
    write_zip(
        input_dir / "B.ZIP",
        {
            "movies.dat": MOVIE_LINES[:2],
            "ratings.dat": b"",
            "old-ratings.dat": ignored_lines,
        },
    )
    late_members = {
        "w\\ratings.dat": RATING_LINES[9:],
        "movies.dat": MOVIE_LINES[2:],
        "ratings.dat/": b"",
    }
    write_zip(input_dir / "late" / "c.zip", late_members, zipfile.ZIP_STORED)
    write_zip(input_dir / "_incoming" / "d.zip", {"ratings.dat": ignored_lines})
    write_lines(input_dir / "ratings.dat", ignored_lines)
    return str(input_dir)


@pytest.fixture(scope="module")
def from_text(spark, tmp_path_factory):
    text_dir = tmp_path_factory.mktemp("text")
    paths = write_lines(text_dir / "ratings.dat", RATING_LINES), write_lines(
        text_dir / "movies.dat", MOVIE_LINES
    )
    return load_rating_archive(spark, *paths, f"{text_dir}/out"), spark.read.parquet(
        f"{text_dir}/out/quarantine"
    )


def test_zip_archives_are_accepted_for_ratings_and_movies(
    shuffling_spark, tmp_path, deliveries, from_text
):
    movies_zip = write_zip(tmp_path / "one.zip", {"movies.dat": MOVIE_LINES})
    assert_same_rows(
        load_rating_archive(shuffling_spark, deliveries, movies_zip), from_text[0]
    )
