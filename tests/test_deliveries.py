"""Tests for zip archive inventory and incremental loading, using synthetic valid and corrupt archives."""

import hashlib
import zipfile

import pyarrow as pa
import pytest

from starcast.plans.ingest import archive_inventory, load_new_deliveries
from starcast.sources import inventory
from tests.helpers import assert_same_rows, collect_tuples
from tests.test_zipped import write_zip

FILE_NAME_EXPR = "substring_index(archive, '/', -1)"


def corrupt_file(path, old, new):
    path.write_bytes(path.read_bytes().replace(old, new))


def list_archive_members(path):
    return pa.Table.from_batches(
        inventory._list_members([pa.record_batch({"archive": [str(path)]})])
    )


def verify_archive_members(listing):
    members = listing.filter(listing["number"].is_valid())
    return [
        row
        for batch in inventory._verify_members(members.to_batches())
        for row in batch.to_pylist()
    ]


def test_inventory_lists_all_members_and_reports_corruption(spark, tmp_path):
    landing_dir = tmp_path / "100% new"
    write_zip(
        landing_dir / "a.zip",
        {"x/": b"", "x/ratings.dat": b"1\r\n2\r3\n\n4", "w\\movies.dat": b""},
    )
    write_zip(
        landing_dir / "late" / "b.ZIP",
        {"good": b"fine\n", "bad": b"sound\n"},
        zipfile.ZIP_STORED,
    )
    corrupt_file(landing_dir / "late" / "b.ZIP", b"sound", b"wound")
    write_zip(landing_dir / "empty.zip", {})
    write_zip(landing_dir / "_incoming" / "c.zip", {"ratings.dat": b"unseen"})
    (landing_dir / "cut.zip").write_bytes((landing_dir / "a.zip").read_bytes()[:50])
    inventory_df = archive_inventory(spark, str(landing_dir)).selectExpr(
        FILE_NAME_EXPR, "name", "size", "n_lines", "sha256", "problem"
    )
    expected = [
        (
            "a.zip",
            "ratings.dat",
            9,
            5,
            hashlib.sha256(b"1\r\n2\r3\n\n4").hexdigest(),
            None,
        ),
        ("a.zip", "movies.dat", 0, 0, hashlib.sha256().hexdigest(), None),
        ("b.ZIP", "good", 5, 1, hashlib.sha256(b"fine\n").hexdigest(), None),
        ("b.ZIP", "bad", 6, None, None, "Bad CRC-32 for file 'bad'"),
        ("empty.zip", None, None, None, None, None),
        ("cut.zip", None, None, None, None, "File is not a zip file"),
    ]
    assert_same_rows(inventory_df, expected)


@pytest.mark.parametrize(
    "compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_bit_flip_is_reported_or_harmless_and_never_raises(tmp_path, compression):
    path = tmp_path / "a.zip"
    content = b"1::2::3.5::4\n" * 3
    write_zip(path, {"ratings.dat": content}, compression)
    original_bytes = path.read_bytes()
    for bit_index in range(8 * len(original_bytes)):
        path.write_bytes(
            (int.from_bytes(original_bytes) ^ 1 << bit_index).to_bytes(
                len(original_bytes)
            )
        )
        for row in verify_archive_members(list_archive_members(path)):
            assert (
                row["problem"] or row["sha256"] == hashlib.sha256(content).hexdigest()
            )


def test_crlf_across_block_boundary_counts_once(tmp_path, monkeypatch):
    monkeypatch.setattr(inventory, "BLOCK_BYTES", 2)
    assert (
        verify_archive_members(
            list_archive_members(write_zip(tmp_path / "a.zip", {"m": b"a\r\nb\r\r\n"}))
        )[0]["n_lines"]
        == 3
    )


def test_archive_modified_after_listing_raises(tmp_path):
    listing = list_archive_members(write_zip(tmp_path / "a.zip", {"m": b"old"}))
    write_zip(tmp_path / "a.zip", {"m": b"new"})
    with pytest.raises(OSError, match="a.zip was written anew"):
        verify_archive_members(listing)


def test_splits_of_large_member_read_each_line_once(spark, tmp_path):
    lines = [f"{i:099d}" for i in range(40_000)]
    members_df = spark.createDataFrame(
        list_archive_members(write_zip(tmp_path / "a.zip", {"m": lines}))
    )
    actual = collect_tuples(
        inventory.read_member_lines(members_df, ["name"], share_bytes=1_500_000).drop(
            "file"
        )
    )
    assert sorted(actual) == [(line, "m") for line in lines]


def test_empty_landing_dir_returns_empty_df(spark, tmp_path):
    loaded_df = load_new_deliveries(spark, str(tmp_path))
    assert (loaded_df.columns, loaded_df.count()) == (
        ["user_id", "movie_id", "rating", "ts", "title", "genres"],
        0,
    )
