"""Tests that task memory usage does not grow with the number of files in a folder or rows in a batch."""

import pyarrow as pa

from boxframe.operators.rowwise import _rows
from boxframe.storage import Folder
from tests.support import measure_peak_bytes, write_files


def test_large_folder_listing_is_paginated(tmp_path):
    def get_sorted_metadata(entries) -> list[tuple]:
        return sorted(
            (entry.base_name, entry.type, entry.size, entry.mtime_ns)
            for entry in entries
        )

    write_files(
        tmp_path,
        {"inner/a.jpg": b"", **{f"{n}.jpg": b"x" * (n % 3) for n in range(5000)}},
    )
    for name, target in {
        "linked.jpg": "2.jpg",
        "linked": "inner",
        "dangling": "nothing",
    }.items():
        (tmp_path / name).symlink_to(target)
    folder = Folder(f"file:{tmp_path}")
    assert get_sorted_metadata(folder.stream_entries()) == get_sorted_metadata(
        folder.entries()
    )
    assert list(folder.stream_entries("absent")) == []
    assert (
        measure_peak_bytes(lambda: sum(1 for _ in folder.stream_entries()))
        < measure_peak_bytes(folder.entries) / 2
    )


def test_row_iteration_does_not_copy_entire_batch_at_once():
    batch = pa.record_batch(
        [pa.array(range(5000)), pa.array([b"x" * 1000] * 5000)], ["n", "content"]
    )
    assert list(_rows([batch])) == [(n, b"x" * 1000) for n in range(5000)]
    assert measure_peak_bytes(lambda: sum(1 for _ in _rows([batch]))) < batch.nbytes / 5
