from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pytest

from quayside.errors import WriteConflictError
from quayside.storage.documents import DocumentLog, ResettableFolder
from quayside.storage.folders import escape_path_segment, read_text_file


def test_write_text_does_not_overwrite_existing_file(spark, folder):
    folder.write_text("note", "\u00e9")
    with pytest.raises(WriteConflictError):
        folder.write_text("note", "other")
    assert read_text_file(spark, f"{folder.path}/note") == "\u00e9"
    assert folder.names() == ["note"]


def test_deletes_only_folders_created_by_current_process(folder, restart_process):
    unowned_folder = folder.new_folder("a-")
    unowned_folder.write_text("kept", "")
    restart_process()
    owned_folder = folder.new_folder("b-")
    for candidate in (folder, unowned_folder, owned_folder):
        candidate.discard_contents()
        candidate.discard()
    assert folder.names() == [unowned_folder.name]
    assert unowned_folder.holds("kept")


def test_is_empty_only_for_empty_or_missing_folder(folder):
    assert folder.is_empty() and (folder / "missing").is_empty()
    folder.write_text("marker", "")
    assert not folder.is_empty()


@pytest.mark.parametrize(
    "name", ["..", ".hidden", "_task", "a/b", "a b", "x[1]*", "a:b", "%41", "k=v"]
)
def test_escaped_path_segment_is_safe_and_reversible(name):
    segment = escape_path_segment(name)
    assert unquote(segment) == name
    assert not segment.startswith((".", "_")) and not set(segment) & set("/:*[]= ")


def test_document_log_returns_latest_document(folder):
    assert DocumentLog(folder / "log").latest() is None
    assert DocumentLog(folder / "log").to_frame("n int").count() == 0
    for i in range(1, 12):
        DocumentLog(folder / "log").append({"n": i})
        assert DocumentLog(folder / "log").latest() == {"n": i}
    assert DocumentLog(folder / "log").to_frame("n int").count() == 11


def test_reset_leaves_only_stale_folders_from_other_processes(folder, restart_process):
    resettable_folder = ResettableFolder(folder)
    unowned_folder = resettable_folder.find_or_create()
    restart_process()
    owned_folder = resettable_folder.renew()
    assert resettable_folder.renew().is_empty()
    assert not owned_folder.exists()
    # Simulate another process that is still creating the next generation.
    folder.new_folder(f"{ResettableFolder.PREFIX}4-")
    assert [stale_folder.path for stale_folder in resettable_folder.leftovers()] == [
        unowned_folder.path
    ]


def test_exactly_one_concurrent_writer_creates_file(folder):
    for i in range(30):
        with ThreadPoolExecutor(6) as pool:
            futures = {
                text: pool.submit(folder.write_text, f"{i}.txt", text)
                for text in "abcdef"
            }
        assert [text for text, future in futures.items() if not future.exception()] == [
            folder.read_text(f"{i}.txt")
        ]
