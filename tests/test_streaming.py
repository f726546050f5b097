"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, event order and restarts."""

import os
import random
from pathlib import Path

import pytest

from starcast.sources.keyed_table import KeyedTable
from starcast.streaming import feed, feed_sql
from starcast.streaming.ingest import read_quarantined_lines, stream_load_ratings
from starcast.streaming.readers import read_feed
from starcast.streaming.sinks import start_upsert_stream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    write_lines,
    write_rows,
)
from tests.made_up import VALID_RATINGS, RATING_LINES, make_edge_case_dataset

# The two jobs with a stream-static join run twice: with a broadcast join and with a salted shuffle join.
FEED_JOBS = [
    (feed.stream_movie_averages, "spark"),
    (feed.stream_user_day_counts, "spark"),
    (feed.stream_latest_ratings, "spark"),
    (feed.stream_genre_months, "spark"),
    (feed.stream_genre_months, "shuffling_spark"),
    (feed.stream_prediction_error, "spark"),
    (feed.stream_prediction_error, "shuffling_spark"),
]


def list_batch_commits(output_dir: Path) -> list[Path]:
    return sorted(
        (output_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )


def simulate_crash_before_last_commit(output_dir: Path) -> None:
    """Delete the last commit log entry, as if the query crashed after writing the batch but before committing it."""
    last_commit = list_batch_commits(output_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def site(tmp_path):
    """Create a data directory with ratings, movies and an empty rating feed directory."""
    for table in ("ratings", "movies"):
        write_rows(
            tmp_path / "data" / f"{table}.parquet",
            table,
            make_edge_case_dataset()[table],
        )
    (tmp_path / "data" / "rating_feed.parquet").mkdir()
    return tmp_path / "data"


@pytest.mark.parametrize(("job", "session"), FEED_JOBS)
def test_feed_job_handles_out_of_order_events_and_crash_recovery(
    request, tmp_path, site, job, session
):
    spark = request.getfixturevalue(session)
    events = make_edge_case_dataset()["rating_feed"]
    output_dir = tmp_path / "output"
    random.Random(job.__name__).shuffle(events)
    sql = getattr(feed_sql, job.__name__.upper())

    write_rows(site / "rating_feed.parquet" / "a.parquet", "rating_feed", events[:60])
    write_rows(
        site / "rating_feed.parquet" / "b.parquet", "rating_feed", events[60:120]
    )
    assert_matches_sql(
        job(spark, str(site), str(output_dir), files_per_batch=1), str(site), sql
    )

    simulate_crash_before_last_commit(output_dir)
    write_rows(
        site / "rating_feed.parquet" / "c.parquet",
        "rating_feed",
        events[120:] + events[:20],
    )
    assert_matches_sql(
        job(spark, str(site), str(output_dir), files_per_batch=1), str(site), sql
    )
    assert len(list_batch_commits(output_dir)) == 3


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_movie_averages,
        feed.stream_latest_ratings,
        feed.stream_prediction_error,
    ],
)
def test_empty_feed_returns_empty_table(spark, site, job):
    assert job(spark, str(site)).isEmpty()


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path, site):
    table = KeyedTable(spark, str(tmp_path / "table"), ["kind"])
    counts = (
        read_feed(spark, str(site))
        .selectExpr("'events' AS kind")
        .groupBy("kind")
        .count()
    )
    query = start_upsert_stream(
        counts, table, str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            write_rows(
                tmp_path / f"{file_number}.parquet",
                "rating_feed",
                make_edge_case_dataset()["rating_feed"][:10],
            )
            os.link(
                tmp_path / f"{file_number}.parquet",
                site / "rating_feed.parquet" / f"{file_number}.parquet",
            )
            # The first call can return based on a directory listing taken just before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_tuples(table.read()) == [("events", 10 * file_number)]
    finally:
        query.stop()


def test_local_mode_uses_one_state_store_per_core_and_preserves_session_conf(
    spark, tmp_path, flat_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5_000)
    original_conf = session.conf.getAll
    feed.stream_movie_averages(session, flat_data, str(tmp_path))
    assert (
        len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_rating_files_are_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_lines(input_dir / "a.txt", RATING_LINES[0::3])
    write_lines(input_dir / "b.txt", RATING_LINES[1::3])
    stream_load_ratings(spark, str(input_dir), str(output_dir), files_per_batch=1)

    simulate_crash_before_last_commit(output_dir)
    old_mtime = 10**9
    os.utime(
        write_lines(input_dir / "late.txt", RATING_LINES[2::3]), (old_mtime, old_mtime)
    )
    assert_same_rows(
        stream_load_ratings(spark, str(input_dir), str(output_dir), files_per_batch=1),
        VALID_RATINGS,
    )
    assert_same_rows(
        read_quarantined_lines(spark, str(output_dir)).select("line"),
        [[line] for line in RATING_LINES[5:]],
    )
    assert len(list_batch_commits(output_dir)) == 3
