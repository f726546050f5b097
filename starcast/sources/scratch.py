"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a result that is needed more than once cuts its lineage, survives the loss of any executor, and replaces
Spark's guess of its size with the size of its files, on which the choice of a join rests.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starcast.sources.files import OwnedFolder, TemporaryFolder

Result = TypeVar("Result")

_application_folders: dict[str, TemporaryFolder] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active writes, and the config value to restore when the last one finishes.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may fall back to a temporary folder."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return spark_context.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_path := _scratch_scope.get():
        return scope_path
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            spark, get_shared_folder(spark), "starcast-scratch"
        )
    return _application_folders[app_id].path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Results must be written elsewhere before then."""
    folder = OwnedFolder(spark, _get_scratch_folder(spark), "scope")
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch folder, which is deleted when the application exits."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if given, or else a unique path for the job's results in the shared folder."""
    return (
        output or f"{get_shared_folder(spark)}/starcast-output/{job}-{uuid.uuid4().hex}"
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, rather than at the next driver garbage collection."""
    with _active_writes_lock:
        n_active, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        spark.conf.set(_SHUFFLE_CLEANUP, True)
        _active_writes[spark] = n_active + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            n_active, original_value = _active_writes.pop(spark)
            if n_active > 1:
                _active_writes[spark] = n_active - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def _write_and_read(
    table: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    writer = table.write.options(**(options or {}))
    with _eager_shuffle_cleanup(table.sparkSession):
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to scratch storage and read it back, so that it is computed only once."""
    return _write_and_read(table, new_scratch_path(table.sparkSession))


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, table) for table in tables]
    )


class IterationState:
    """A scratch table that an iterative job replaces on each iteration, keeping only the latest version."""

    def __init__(self):
        self._folder: OwnedFolder | None = None

    def advance(
        self, table: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize the next version, then delete the previous one, from which it may be derived."""
        with self._next_path(table.sparkSession) as path:
            return _write_and_read(table, path, options)

    def advance_by(
        self, spark: SparkSession, step: Callable[[], DataFrame]
    ) -> DataFrame:
        """Advance to the result of ``step``, and also delete any scratch tables that ``step`` creates."""
        with self._next_path(spark) as path, scratch_scope(spark):
            return _write_and_read(step(), path)

    @contextmanager
    def _next_path(self, spark: SparkSession) -> Iterator[str]:
        previous_folder, self._folder = self._folder, OwnedFolder(
            spark, _get_scratch_folder(spark), "state"
        )
        yield f"{self._folder.path}/rows"
        if previous_folder:
            previous_folder.remove()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
