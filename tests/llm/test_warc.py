"""Test the binary layout and write/read round trip of WARC archives. All pages are synthetic."""

import struct
from datetime import UTC, datetime

import pytest
import zstandard

from stowage.llm import queries
from stowage.llm.warc import (
    ArchiveFormat,
    read_archives,
    unpack_archive,
    write_archives,
)
from tests.llm.corpora import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_sql,
)
from tests.support.compare import assert_rows_equal, settings

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archives(spark, sample_dir, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    warc_date = datetime(2025, 3, 10, tzinfo=UTC)
    write_archives(
        pages_df, str(archive_dir), warc_date, ArchiveFormat(archive_bytes=50_000)
    )
    return archive_dir


def test_archive_pages_matches_reference_sql(spark, sample_dir):
    job = queries.archive_pages
    assert_rows_equal(job(spark, sample_dir), run_reference_sql(job, sample_dir))


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, archives
):
    files = {file.name: file.read_bytes() for file in archives.glob("*.warc.zst")}
    bytes_with_dict = bytes_without_dict = 0
    for row in read_archives(spark, str(archives)).collect():
        data = files[row.archive.rpartition("/")[2]]
        magic, dict_size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(data[row.offset :])
        assert magic == 0x184D2A5D and dictionary.dict_id()
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Date: 2025-03-10T00"
        )
        assert record.endswith(row.payload + b"\r\n\r\n")
        bytes_with_dict += len(data) - row.offset - len(decompressor.unused_data)
        bytes_without_dict += len(zstandard.compress(record, 6))
    assert len(files) > 2 and 0 < bytes_with_dict < 0.8 * bytes_without_dict


def test_truncated_or_corrupt_archive_raises(archives):
    data = max((file.read_bytes() for file in archives.glob("*.warc.zst")), key=len)
    with pytest.raises(ValueError, match="ends within"):
        list(unpack_archive(memoryview(data[:-20])))
    # Deliberately corrupt the last record's checksum.
    with pytest.raises(zstandard.ZstdError):
        list(unpack_archive(memoryview(data[:-9] + bytes([data[-9] ^ 1]) + data[-8:])))


def test_edge_case_pages_round_trip_and_only_large_duplicates_become_revisits(
    spark, frame, tmp_path
):
    large_html = "é" * 50
    small_html = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n" + generate_text(0, 300_000)
    pages = [
        (page_id, "u", html)
        for page_id, html in enumerate(
            [*EDGE_CASE_TEXTS, warc_like_html, small_html, small_html]
        )
    ]
    pages += [
        (20, None, large_html),
        (20, None, large_html),
        (30, "a b\r\nPage-ID: 7", small_html),
    ]
    duplicates = [
        (21, "u", large_html),
        (21, "u", large_html),
        (None, "u", large_html),
        (1, "u", small_html + "x"),
    ]
    with settings(spark, NO_BROADCAST):
        write_archives(frame(PAGES_SCHEMA, *pages, *duplicates), str(tmp_path / "out"))
    expected_urls = {
        "u": "u",
        None: "about:blank",
        "a b\r\nPage-ID: 7": "a%20b%0D%0APage-ID:%207",
    }
    payloads = [
        (page_id, expected_urls[url], (html or "").encode())
        for page_id, url, html in pages + duplicates[3:]
    ]
    expected = [
        ("response", page_id, url, None, len(data), data)
        for page_id, url, data in payloads
    ]
    expected += [
        ("revisit", page_id, "u", 20, 100, None) for page_id, *_ in duplicates[:3]
    ]
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert_rows_equal(records_df.drop("archive", "offset", "payload_digest"), expected)
