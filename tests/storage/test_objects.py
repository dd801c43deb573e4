from pathlib import Path

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.errors import PySparkException

from quayside.errors import UnownedFolderError
from quayside.storage import file_tasks
from quayside.storage.objects import (
    clear_folder,
    list_files,
    read_objects,
    write_objects,
)
from tests.helpers import to_multiset, create_df

OBJECTS = [
    ("empty.txt", ""),
    ("_hidden/.x", "\u00e9"),
    ("a b/%20/[1]*.csv.gz", "a\r\n"),
    (".lone.crc", "no checksum"),
]
OBJECTS += [(f"deep/{i}/{i}/file", "x" * i) for i in range(5)]


@pytest.fixture
def stored(spark, folder):
    return write_objects(
        create_df(spark, "object_key string, file_text string", OBJECTS),
        folder / "a %41 b",
    )


def test_lists_all_files_regardless_of_requests_per_task(stored):
    expected = to_multiset([(key, len(text.encode())) for key, text in OBJECTS])
    assert (
        to_multiset(list_files(stored).select("object_key", "size_bytes")) == expected
    )
    assert (
        to_multiset(
            list_files(stored, requests_per_task=2).select("object_key", "size_bytes")
        )
        == expected
    )


@pytest.mark.parametrize("local", [True, False])
def test_flat_folder_listing_is_paginated(tmp_path, monkeypatch, local):
    keys = [f"flat/{i}" for i in range(25)]
    (tmp_path / "bucket" / "flat").mkdir(parents=True)
    for key in keys:
        (tmp_path / "bucket" / key).write_text(key)
    monkeypatch.setattr(file_tasks, "ENTRIES_PER_REQUEST", 10)
    if not local:
        store = pyarrow.fs.SubTreeFileSystem(
            str(tmp_path), pyarrow.fs.LocalFileSystem()
        )
        monkeypatch.setattr(file_tasks, "open_store", lambda uri: (store, "bucket"))

    prefixes = pa.record_batch({"object_key": ["", "missing"]})
    pages = list(file_tasks.walk(f"file:{tmp_path}/bucket", 5, iter([prefixes])))
    assert max(map(len, pages)) == 10
    listed_files = [
        (row["object_key"], row["size_bytes"])
        for page in pages
        for row in page.to_pylist()
    ]
    assert to_multiset(listed_files) == to_multiset([(key, len(key)) for key in keys])


def test_objects_read_back_unchanged(stored):
    assert to_multiset(
        read_objects(stored).select("object_key", "file_text")
    ) == to_multiset(OBJECTS)


def test_checksum_files_are_not_listed(folder):
    folder.write_text("data", "x")
    assert to_multiset(list_files(folder).select("object_key")) == to_multiset(
        [("data",)]
    )


def test_clear_folder_deletes_contents_without_following_symlinks(folder, stored):
    (folder / "outside").write_text("kept", "x")
    Path(stored.path, "link").symlink_to(Path(folder.path, "outside"))
    assert clear_folder(stored).count() == len(OBJECTS) + 1
    assert stored.exists() and not list(Path(stored.path).iterdir())
    assert (folder / "outside").holds("kept")
    assert clear_folder(stored).count() == 0


def test_clear_folder_rejects_unowned_folder(folder):
    folder.write_text("kept", "")
    with pytest.raises(UnownedFolderError):
        clear_folder(folder)
    assert folder.holds("kept")


@pytest.mark.parametrize("key", ["../escaped", "/absolute"])
def test_write_objects_rejects_path_traversal(spark, folder, key):
    with pytest.raises(PySparkException, match="inside its folder"):
        write_objects(
            create_df(spark, "object_key string, file_text string", [(key, "")]), folder
        )
