"""List the contents of a folder of zip archives and verify their integrity.

Spark lists the archives, tasks read their central directories, and the members are then repartitioned across further
tasks that decompress them block by block. The driver never opens an archive, and neither many small archives nor one
archive with many large members becomes a bottleneck. Corruption is reported in the output, whereas a storage error
fails the task so that Spark retries it.
"""

import hashlib
import sys
import zipfile
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import PureWindowsPath

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.sources import files
from starcast.sources.observed import store_and_observe
from starcast.sources.scratch import materialize
from starcast.sources.zipped import (
    BLOCK_BYTES,
    MAX_SHARES,
    SHARE_BYTES,
    DamagedArchive,
    Member,
    archive_files,
    noting_damage,
    open_archive,
    opens_in_python,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBERS = pa.schema(
    {
        "archive": pa.string(),
        "number": pa.int32(),
        "member": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "crc32": pa.int64(),
        "n_lines": pa.int64(),
        "sha256": pa.string(),
        "problem": pa.string(),
    }
)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def entry_to_row(index: int, entry: zipfile.ZipInfo) -> dict:
        name = PureWindowsPath(entry.filename).name
        return {
            "number": index,
            "member": entry.filename,
            "name": name,
            "size": entry.file_size,
            "crc32": entry.CRC,
        }

    for path in (path for batch in batches for path in batch["archive"].to_pylist()):
        try:
            with open_archive(path) as archive:
                rows = [
                    entry_to_row(*entry)
                    for entry in enumerate(archive.infolist())
                    if not entry[1].is_dir()
                ]
        except DamagedArchive as error:
            rows = [{"problem": error.reason}]
        yield pa.RecordBatch.from_pylist(
            [row | {"archive": path} for row in rows or [{}]], _MEMBERS
        )


def _iter_open_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[zipfile.ZipFile, dict]]:
    """Yield each member row with its open archive, raising if the member has changed since it was listed."""
    for path, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("archive")
    ):
        with open_archive(path) as archive:
            entries = {
                (index, e.filename, e.file_size, e.CRC)
                for index, e in enumerate(archive.infolist())
            }
            for row in rows:
                if itemgetter("number", "member", "size", "crc32")(row) not in entries:
                    raise OSError(f"{path} was written anew while it was read")
                yield archive, row


def _compute_member_stats(archive: zipfile.ZipFile, row: dict) -> dict:
    digest = hashlib.sha256()
    n_line_breaks = 0
    last_byte = b"\n"
    try:
        with noting_damage(row["archive"]), archive.open(
            archive.infolist()[row["number"]]
        ) as stream:
            while block := stream.read(BLOCK_BYTES):
                digest.update(block)
                n_line_breaks += (
                    block.count(b"\n")
                    + block.count(b"\r")
                    - (last_byte + block).count(b"\r\n")
                )
                last_byte = block[-1:]
    except DamagedArchive as error:
        return {"problem": error.reason}
    return {
        "n_lines": n_line_breaks + (last_byte not in b"\r\n"),
        "sha256": digest.hexdigest(),
    }


def _verify_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, row in _iter_open_members(batches):
        yield pa.RecordBatch.from_pylist(
            [row | _compute_member_stats(archive, row)], _MEMBERS
        )


def _read_lines(
    carried: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive, row in _iter_open_members(batches):
        for lines in Member(
            *itemgetter("archive", "number", "size", "share", "n_shares")(row)
        ).lines(archive):
            passthrough_columns = [
                pa.repeat(pa.scalar(row[name], pa.string()), len(lines))
                for name in carried
            ]
            yield pa.record_batch(
                [*lines.columns, *passthrough_columns], [*lines.column_names, *carried]
            )


def _repartition_by_size(df: DataFrame, size_expr: str) -> DataFrame:
    """Repartition rows of ``size_expr`` bytes each into enough tasks to use the whole cluster and keep tasks short."""
    stored_df, (n_rows, total_bytes) = store_and_observe(
        df, ["count(*)", f"coalesce(sum(double({size_expr})), 0)"]
    )
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, int(total_bytes) // SHARE_BYTES
    )
    return stored_df.repartition(max(1, min(n_rows, n_tasks))).sortWithinPartitions(
        "archive"
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``archive, length, modified`` for a zip archive, or all archives under a folder, without opening them.

    Empty files are skipped, as are files and folders whose names start with ``_`` or ``.``.
    """
    location = files.qualify_path(spark, path)
    if not opens_in_python(location):
        raise ValueError(
            f"tasks cannot seek in archives at {location}; name the storage by a scheme that Arrow knows"
        )
    return archive_files(spark, location).selectExpr(
        "path AS archive", "length", "modificationTime AS modified"
    )


def build_inventory(archives_df: DataFrame) -> DataFrame:
    """Return ``archive, number, member, name, size, crc32, n_lines, sha256, problem`` for each archived file.

    ``member`` is the file's path within the archive and ``name`` is its base name. A member that fails decompression
    or its CRC check has a ``problem`` instead of a line count and digest. An archive that is empty or has a corrupt
    central directory produces a single row with a null ``member``.
    """
    schema = from_arrow_schema(_MEMBERS)
    members_df = materialize(
        _repartition_by_size(
            archives_df.select("archive"), str(BLOCK_BYTES)
        ).mapInArrow(_list_members, schema)
    )
    verified_df = _repartition_by_size(
        members_df.where("number IS NOT NULL"), "size"
    ).mapInArrow(_verify_members, schema)
    return verified_df.union(members_df.where("number IS NULL"))


def read_member_lines(
    members: DataFrame, carried: Sequence[str] = (), share_bytes: int = SHARE_BYTES
) -> DataFrame:
    """Read ``line, file`` and the ``carried`` string columns for inventory rows, splitting large members over tasks."""
    n_splits = expr(f"int(least({MAX_SHARES}, 1 + size div {share_bytes}))")
    splits_df = members.withColumn("n_shares", n_splits).withColumn(
        "share", expr("explode(sequence(0, n_shares - 1))")
    )
    schema = ", ".join(
        ["line binary", *(f"`{name}` string" for name in ("file", *carried))]
    )
    lines_df = _repartition_by_size(splits_df, "size / n_shares").mapInArrow(
        partial(_read_lines, carried), schema
    )
    return lines_df.withColumn("line", col("line").cast("string"))
