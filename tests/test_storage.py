"""Tests for scratch tables, versioned outputs (editions), keyed tables and CSV I/O."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcast.plans import genres, ingest, review
from starcast.sources.csv import read_csv, write_csv
from starcast.sources.editions import (
    get_latest_edition,
    iter_committed_editions,
    publish,
)
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.results import write_results
from starcast.sources.scratch import (
    IterationState,
    materialize,
    materialize_all,
    get_shared_folder,
)
from starcast.sources.tables import create_local_df
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.runs import parametrize_jobs

PRICE_SCHEMA = "item string, price int, as_of int"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_iteration_state_retains_only_latest_version(spark):
    state = IterationState()
    first = state.advance(spark.range(3))
    first_files = [Path(urlparse(path).path) for path in first.inputFiles()]
    assert all(path.exists() for path in first_files)
    assert_same_rows(
        state.advance(first.selectExpr("id * 2 AS id")), [(0,), (2,), (4,)]
    )
    assert not any(path.exists() for path in first_files)


def test_advance_by_deletes_only_scratch_tables_created_in_step(spark):
    existing_df = materialize(spark.range(2))
    step_files = []

    def step():
        first, second = materialize_all(existing_df, spark.range(2, 3))
        step_files.extend(
            Path(urlparse(path).path)
            for path in first.inputFiles() + second.inputFiles()
        )
        return first.union(second)

    assert_same_rows(IterationState().advance_by(spark, step), [(0,), (1,), (2,)])
    assert step_files and not any(path.exists() for path in step_files)
    assert existing_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_readers_see_latest_committed_edition(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_edition(spark, output_dir)
    with publish(spark, output_dir) as edition:
        edition.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), publish(spark, output_dir) as edition:
        edition.write("numbers", spark.range(2))
        raise InterruptedError
    assert get_latest_edition(spark, output_dir).read("numbers").count() == 1
    with publish(spark, output_dir) as edition:
        edition.write("numbers", spark.range(3))
    assert [
        edition.read("numbers").count()
        for edition in iter_committed_editions(spark, output_dir)
    ] == [3, 1]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_upserts_keep_latest_row_per_key_across_compaction(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    table = KeyedTable(spark, str(tmp_path), ["item"], newest_by=["as_of"], max_parts=2)
    table.replace(
        create_local_df(spark, [("a", 1, 5), ("b", 1, 5), (None, 1, 5)], PRICE_SCHEMA)
    )
    initial_snapshot = table.read()
    for changes in (
        [("a", 9, 4), ("c", 2, 1)],
        [("b", 0, 5)],
        [(None, 3, 6)],
        [(None, 3, 6)],
        [("a", 8, 3)],
    ):
        table.upsert(create_local_df(spark, changes, PRICE_SCHEMA))
    assert_same_rows(
        table.read(), [("a", 1, 5), ("b", 0, 5), ("c", 2, 1), (None, 3, 6)]
    )
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 2
    assert {price for _, price, _ in collect_tuples(initial_snapshot)} == {1}


def test_small_upserts_bound_part_count_without_rewriting_base_files(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).replace(
        spark.range(50_000).selectExpr("id", "xxhash64(id) AS value")
    )
    base_files = get_latest_edition(spark, str(tmp_path)).read("rows").inputFiles()
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=8, grace=3)
    for i in range(100):
        table.upsert(create_local_df(spark, [(i * 7, 0)], "id bigint, value bigint"))
        assert len(list(tmp_path.iterdir())) <= 8 + 3
    assert set(base_files) <= set(table.read().inputFiles())
    assert collect_tuples(
        table.read().selectExpr("count(*)", "count_if(value = 0)")
    ) == [(50_000, 100)]


def test_writer_does_not_delete_parts_from_previous_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).replace(spark.range(1))
    second_writer = KeyedTable(spark, str(tmp_path), ["id"], grace=0)
    second_writer.replace(spark.range(2))
    second_writer.replace(spark.range(3))
    assert [
        edition.read("rows").count()
        for edition in iter_committed_editions(spark, str(tmp_path))
    ] == [3, 1]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(4).selectExpr("id", "0L AS value"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).selectExpr(
                "id", "if(id < 3, 1L, raise_error('stopped')) AS value"
            )
        )
    assert_same_rows(table.read(), [(i, 0) for i in range(4)])


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_round_trips_special_character_combinations(spark, tmp_path, line_breaks):
    tokens = [
        "",
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "N",
        "\0",
        "\ufeff",
        "🎞",
        *(["\n"] if line_breaks else []),
    ]
    texts = [
        None,
        "NULL",
        "null",
        *{"".join(combination) for combination in product(tokens, repeat=3)},
    ]
    rows = [(i, text, texts[-i], i / 7) for i, text in enumerate(texts)]
    df = create_local_df(
        spark, rows, "id bigint, first string, second string, share double"
    )
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema, line_breaks),
        rows,
        tolerance=0,
    )


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    df = create_local_df(
        spark, [(1, ' "Tale", \\ II ')], "id int, title string"
    ).coalesce(1)
    assert_same_rows(write_results({"titles": df}, str(tmp_path), "csv")["titles"], df)
    (path,) = tmp_path.glob("titles/*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["id", "title"],
        ["1", ' "Tale", \\ II '],
    ]


@pytest.mark.parametrize(
    "job", [review.dataset_review_report, ingest.publish_movie_summary]
)
def test_rerun_overwrites_outputs_at_fixed_paths(
    spark, tmp_path, odd_data, flat_data, job
):
    job(spark, odd_data, f"{tmp_path}/twice")
    job(spark, flat_data, f"{tmp_path}/twice")
    job(spark, flat_data, f"{tmp_path}/once")
    names = {path.name for path in tmp_path.glob("once/*")}
    assert {path.name for path in tmp_path.glob("twice/*")} == names | {"_superseded"}
    for name in names:
        reader = spark.read.format("csv" if name == "csv" else "parquet").option(
            "header", True
        )
        assert_same_rows(
            reader.load(f"{tmp_path}/twice/{name}"),
            reader.load(f"{tmp_path}/once/{name}"),
        )


def test_rerun_replaces_published_genre_index(spark, tmp_path, odd_data, flat_data):
    genres.genre_index(spark, odd_data, str(tmp_path))
    rerun_df = genres.genre_index(spark, flat_data, str(tmp_path))
    assert_same_rows(
        get_latest_edition(spark, str(tmp_path)).read("genre_index"), rerun_df
    )


def test_failed_export_preserves_previous_output(spark, tmp_path):
    write_results({"numbers": spark.range(2)}, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(1).selectExpr(
            "if(id = 0, raise_error('stopped'), id) AS id"
        )
        write_results({"numbers": spark.range(5), "broken": failing_df}, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 2


@parametrize_jobs(review.dataset_review_report, on=["flat"])
def test_review_report_writes_one_table_per_section(run):
    sections = {path.name for path in Path(run.output).iterdir()}
    assert sections == {
        "distinct",
        "measure",
        "top_genres",
        "year",
        "month",
        "release_year",
    }
    top_genres = collect_dicts(run.spark.read.parquet(f"{run.output}/top_genres"))
    assert top_genres == [
        {"genres": "Caper|Farce", "n": 3, "avg_rating": 3.5, "n_tags": 2}
    ]


def test_merge_rating_feed_is_idempotent(spark, tmp_path, odd_data):
    first = ingest.merge_rating_feed(spark, odd_data, str(tmp_path)).toArrow()
    second = ingest.merge_rating_feed(spark, odd_data, str(tmp_path)).toArrow()
    assert set(first["action"].to_pylist()) == {"inserted", "updated", "kept"}
    assert set(second["action"].to_pylist()) == {"updated", "kept"}
    assert_same_rows(second.drop_columns("action"), first.drop_columns("action"))
    assert_same_rows(
        ingest.current_ratings_table(spark, str(tmp_path)).read(),
        first.drop_columns("action"),
    )
