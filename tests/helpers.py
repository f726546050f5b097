"""Helpers for building small test tables and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.sources import scratch

_RATING_FIELDS = [
    ("user_id", pa.int64()),
    ("movie_id", pa.int64()),
    ("rating", pa.float64()),
    ("ts", pa.int64()),
]
_LINE_FIELDS = [("line_no", pa.int64()), ("line", pa.string())]
TABLE_SCHEMAS = {
    "ratings": pa.schema(_RATING_FIELDS),
    "probe_ratings": pa.schema(_RATING_FIELDS),
    "movies": pa.schema(
        [("movie_id", pa.int64()), ("title", pa.string()), ("genres", pa.string())]
    ),
    "rating_feed": pa.schema(
        [
            ("event_id", pa.int64()),
            *_RATING_FIELDS,
            ("received_at", pa.timestamp("us", "UTC")),
        ]
    ),
    "rating_lines": pa.schema(_LINE_FIELDS),
    "movie_lines": pa.schema(_LINE_FIELDS),
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write tuples to a single Parquet file using the schema of an input table."""
    schema = TABLE_SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_data_dir(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to a data directory and return its path. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, converting timestamp columns to epoch microseconds to avoid time zone effects."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, pa.Table):
        return [tuple(row) for row in table]
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    """Sort by the non-float columns first, so that floating-point error cannot misalign the compared rows."""
    column_order = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )

    def sort_key(row: tuple) -> list:
        return [
            (
                (0,)
                if row[i] is None
                else (1, round(row[i], 7) if i in float_indices else row[i])
            )
            for i in column_order
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables contain the same rows, including duplicates, ignoring order."""
    actual, expected = collect_tuples(actual), collect_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_indices), _sort_rows(expected, float_indices)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
            )
            assert is_close or a == b, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that a job's result has the same columns and rows as the DuckDB reference query."""
    expected = run_sql(data_dir, sql)
    assert result.schema.names == expected.column_names
    assert_same_rows(result, expected)


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def get_physical_plan(table: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        table.explain("formatted")
    return buffer.getvalue()


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def count_bytes_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the compressed shuffle write size of its Spark jobs, in bytes."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs shuffle."""
    return sum(stage.shuffleWriteRecords() for stage in _collect_stages(spark, action))


def track_scratch_tables(monkeypatch) -> list[tuple[list[str], int]]:
    """Return a list that records the columns and row count of every scratch table written after this call."""
    original_write = scratch._write_and_read
    writes = []

    def write_and_record(*args):
        scratch_df = original_write(*args)
        writes.append((scratch_df.columns, scratch_df.count()))
        return scratch_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_record)
    return writes
