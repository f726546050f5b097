"""Atomic publishing of a group of tables.

Each job run writes a new *edition* (a versioned snapshot) to the job's output folder and commits it by writing a
manifest last::

    output/edition-000002-5f1c09ab.../{model/, results/, _manifest.json}

Readers use the latest edition that has a manifest. A rerun therefore replaces all tables atomically, an interrupted
run is never visible, and no files are deleted while they are being read. Cleanup of old editions is left to the
storage's retention policy.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.sources import files
from starcast.sources.buckets import (
    BucketSpec,
    read_bucketed_table,
    write_bucketed_table,
)
from starcast.sources.scratch import run_concurrently

_EDITION_NAME_PATTERN = re.compile(r"edition-([0-9]+)-[0-9a-f]+")
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Edition:
    """A group of Parquet tables published together, with a small amount of JSON metadata in ``notes``.

    Tables with a key and a bucket count in ``buckets`` are written and read as bucketed tables.
    """

    spark: SparkSession
    path: str
    number: int
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    subfolders: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, Sequence] = field(default_factory=dict)
    made_here: files.OwnedFolder | None = None

    def location(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.path}/{self.subfolders.get(name, name)}"

    def reserve(self, name: str) -> str:
        """Register and return the path for a non-table artifact, such as an MLlib model. ``link`` includes it."""
        self.subfolders[name] = name
        return self.location(name)

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        path = self.location(name)
        schema = StructType.fromJson(self.schemas[name])
        if name in self.buckets:
            return read_bucketed_table(
                self.spark, path, schema, BucketSpec(*self.buckets[name])
            )
        return self.spark.read.schema(schema).parquet(path)

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        if name in self.buckets:
            write_bucketed_table(
                table, self.location(name), BucketSpec(*self.buckets[name])
            )
        else:
            table.write.parquet(self.location(name))
        self.schemas[name] = table.schema.jsonValue()
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        written = run_concurrently(
            self.spark,
            [partial(self.write, name, table) for name, table in tables.items()],
        )
        return dict(zip(tables, written, strict=True))

    def write_parts(
        self, table: DataFrame, by: str, names: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Write ``table`` in one pass, partitioned by ``by``, and read back each partition in ``names`` as a table."""
        parent = "_".join(names)
        table.write.partitionBy(by).parquet(self.location(parent))
        for name in names:
            self.subfolders[name], self.schemas[name] = (
                f"{parent}/{by}={name}",
                table.drop(by).schema.jsonValue(),
            )
            files.make_folder(self.spark, self.location(name))
        return {name: self.read(name) for name in names}

    def link(self, other: "Edition", relative_path: str) -> None:
        """Reference the tables of another edition, located at ``relative_path``, and copy its notes into this one."""
        folders = {name: name for name in other.schemas} | other.subfolders
        self.subfolders.update(
            {name: f"{relative_path}/{folder}" for name, folder in folders.items()}
        )
        self.schemas.update(other.schemas)
        self.buckets.update(other.buckets)
        self.notes.update(other.notes)

    def size(self) -> int:
        """Return the size in bytes of the edition's own folder, excluding the manifest."""
        names = set(files.list_names(self.spark, self.path)) - {_MANIFEST_FILE}
        return sum(files.size(self.spark, f"{self.path}/{name}") for name in names)

    def retract(self) -> None:
        """Delete this edition. It must have been created by ``publish`` in the current run."""
        self.made_here.remove()


def _list_edition_paths(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return the number and path of every edition, committed or not, newest first."""
    matches = (
        _EDITION_NAME_PATTERN.fullmatch(name)
        for name in files.list_names(spark, folder)
    )
    return sorted(
        ((int(match[1]), f"{folder}/{match[0]}") for match in matches if match),
        reverse=True,
    )


@contextmanager
def publish(spark: SparkSession, folder: str) -> Iterator[Edition]:
    """Yield a new edition and commit it as the latest one if the block exits without an error."""
    number = 1 + max(
        (number for number, _ in _list_edition_paths(spark, folder)), default=0
    )
    edition_folder = files.OwnedFolder(spark, folder, f"edition-{number:06d}")
    edition = Edition(spark, edition_folder.path, number, made_here=edition_folder)
    yield edition
    manifest = {
        attr: getattr(edition, attr)
        for attr in ("schemas", "notes", "subfolders", "buckets")
    }
    files.write_text_atomic(
        spark, edition.location(_MANIFEST_FILE), json.dumps(manifest, indent=1)
    )


def iter_committed_editions(
    spark: SparkSession,
    folder: str,
    number_filter: Callable[[int], bool] = lambda _: True,
) -> Iterator[Edition]:
    """Yield a folder's committed editions, newest first. Those rejected by ``number_filter`` are not opened."""
    for number, path in _list_edition_paths(spark, folder):
        manifest = (
            files.read_text(spark, f"{path}/{_MANIFEST_FILE}")
            if number_filter(number)
            else None
        )
        if manifest is not None:
            yield Edition(spark, path, number, **json.loads(manifest))


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a committed edition."""
    return any(iter_committed_editions(spark, folder))


def get_latest_edition(spark: SparkSession, folder: str) -> Edition:
    """Return the latest committed edition."""
    edition = next(iter_committed_editions(spark, folder), None)
    if edition is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return edition
