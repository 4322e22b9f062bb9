import base64
import gzip
from hashlib import sha1

import pytest

from boxframe.frames import materialize, create_local_dataframe
from boxframe.llm import queries
from boxframe.llm.warc import (
    RANGE_BYTES,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import (
    read_files_recursively,
    collect_sorted_rows,
    settings,
    write_files,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(content: bytes) -> bytes:
    headers = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n over\r\nContent-Length: %d"
        % len(content)
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (headers, content)


# Synthetic pages, including complete WARC records embedded in a payload and a URL that attempts header injection.
EDGE_CASE_PAGES = [
    (1, "https://example.org/a", "<p>same</p>"),
    (7, "https://example.org/b c\r\nContent-Length: 1", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "https://example.org/ü", None),
    (2, "", ""),
    (5, "https://example.org/nested", "\r\n\r\n" + resource(b"inner").decode() * 30),
    (6, "https://example.org/long", generate_text(1, 3000)),
]


@pytest.mark.parametrize("compressed", [False, True])
def test_payloads_round_trip_with_small_byte_ranges(spark, tmp_path, compressed):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[1],
        (None, "https://example.org/no-id", "<p>same</p>"),
    ]
    pages_df = with_extra_columns(
        create_local_dataframe(spark, rows, PAGE_SCHEMA), "payload", "sha1"
    ).repartition(2)
    files_df = write_archives(pages_df, str(tmp_path), compressed=compressed)
    assert sum(row.n_records for row in files_df.collect()) == len(rows)
    with settings(spark, {RANGE_BYTES.setting: 701}):
        records_df = materialize(read_archives(spark, str(tmp_path)))
    assert records_df.rdd.getNumPartitions() >= 8
    records_df = resolve_revisits(records_df)
    revisit_targets = {1: 7, 3: 7, None: 7, 2: 4}
    expected_df = create_local_dataframe(
        spark,
        [(i, (html or "").encode(), revisit_targets.get(i)) for i, _, html in rows],
        "a long, b binary, c long",
    )
    assert collect_sorted_rows(
        records_df, "page_id", "payload", "refers_to"
    ) == collect_sorted_rows(expected_df)
    archive_bytes = b"".join(
        gzip.decompress(data) if compressed else data
        for data in read_files_recursively(tmp_path).values()
    )
    assert (
        archive_bytes.count(b"<p>same</p>") == 2
        and b"https://example.org/b%20c%0D%0AContent-Length:%201\r\n" in archive_bytes
    )


def test_ignores_embedded_records_even_if_they_end_at_a_record_boundary(
    spark, tmp_path
):
    boundary_aligned_payload = resource(b"x" * 150) + resource(b"tail")[:-4]
    gzip_members = gzip.compress(resource(b"inner"), mtime=0) * 9
    files = {
        "plain.warc": resource(boundary_aligned_payload) + resource(b"last"),
        "deep/stored.warc.gz": gzip.compress(resource(gzip_members), 0)
        + gzip.compress(resource(b"last")),
        "empty.warc": b"",
        "notes.txt": resource(b"not an archive"),
    }
    with settings(spark, {RANGE_BYTES.setting: 97}):
        actual = collect_sorted_rows(
            read_archives(spark, str(write_files(tmp_path, files))), "payload"
        )
    assert actual == sorted(
        [(boundary_aligned_payload,), (gzip_members,), (b"last",), (b"last",)]
    )


def test_reports_corrupt_records(spark, tmp_path):
    # Archives that are deliberately corrupted for the test.
    valid_record = resource(b"whole")
    files = {
        "cut.warc": valid_record + valid_record[:-9],
        "junk.warc": b"junk" + valid_record,
        "unclosed.warc": valid_record[:-4] + b"????",
    }
    actual = collect_sorted_rows(
        read_archives(spark, str(write_files(tmp_path, files))),
        "file_path",
        "offset",
        "record_type",
    )
    assert actual == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", len(valid_record), "damaged"),
        ("junk.warc", 0, "damaged"),
        ("unclosed.warc", 0, "damaged"),
    ]


def test_write_skips_deduplication_of_small_payloads_and_rejects_existing_output(
    spark, tmp_path
):
    pages_df = create_local_dataframe(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=11)
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path)).where("record_type = 'revisit'"), "page_id"
    ) == [(1,), (3,)]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_PAGES, (8, "https://example.org/huge", generate_text(2, 900_000))],
        [],
    ],
)
def test_archive_round_trip_query_returns_metadata_for_every_page(
    spark, tmp_path, rows
):
    create_local_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (i, len(data), base64.b32encode(sha1(data).digest()).decode())
        + (
            ("response", None)
            if max_id_by_payload[data] == i
            else ("revisit", max_id_by_payload[data])
        )
        for i, data in sorted(payloads.items())
    ]
    assert (
        collect_sorted_rows(queries.archive_round_trip(spark, str(tmp_path)))
        == expected
    )
