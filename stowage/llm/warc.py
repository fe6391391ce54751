"""Read and write WARC archives compressed with a Zstandard dictionary.

A `.warc.zst` file starts with a skippable frame containing the dictionary. Each record follows in
its own frame, which allows random access by offset, while the dictionary still compresses the
markup that records share.

File I/O goes through Spark's built-in reader and writer, so any file system Spark supports will
work, and failed or re-executed tasks leave no partial or duplicate archives.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import cycle, islice
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stowage.llm.batches import Batches, iter_slices, to_utf8_bytes
from stowage.llm.documents import join_annotations
from stowage.operators.joins import lookup_join
from stowage.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# A skippable frame header is a magic number (dictionary or plain) followed by the content length.
_SKIPPABLE_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D
_PLAIN_MAGIC = 0x184D2A50
# Spark's text writer appends a separator to each value, so use an empty skippable frame for it.
_END_OF_ARCHIVE = struct.pack(_SKIPPABLE_HEADER_FORMAT, _PLAIN_MAGIC, 0).decode("ascii")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"
# Minimum number of samples needed to train a dictionary reliably.
_MIN_DICTIONARY_SAMPLES = 32
_READ_CHUNK_BYTES = 1 << 14
_READ_BATCH_BYTES = 1 << 22
_MAX_CONCURRENT_RENAMES = 16


@dataclass(frozen=True)
class ArchiveFormat:
    """Size, compression and deduplication settings for writing archives.

    The writer rolls over to a new archive at `archive_bytes`; each task buffers one in memory. The
    dictionary is trained on up to `sample_records` hash-sampled records, using the first
    `sample_bytes` of each payload. Payloads of at least `min_revisit_bytes` are deduplicated.
    """

    archive_bytes: int = 64 << 20
    level: int = 6
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1_000
    sample_bytes: int = 16 << 10
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    config: ArchiveFormat = ArchiveFormat(),
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new directory.

    Among pages with identical payloads, the one with the smallest id becomes a response record and
    the rest become revisit records. Rows with the same id and payload as a response are also
    written as responses. A null html becomes an empty payload, a null url becomes 'about:blank',
    and a null id is omitted from the header and sorts last. Empty input produces no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("payload_hash", xxhash64("payload"))
    dictionary = _train_dictionary(pages, date, config)
    records = join_annotations(
        pages, _find_revisits(pages, config), ["page_id", "payload_hash"], "left"
    )

    def build_archives(batches: Batches) -> Batches:
        chunks = (
            batch[rows] for batch in batches for rows in iter_slices(batch["payload"])
        )
        serialized = (
            _serialize_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive in pack_archives(serialized, dictionary, config):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = records.mapInArrow(build_archives, "archive BINARY").select(
        col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        directory, "none", lineSep=_END_OF_ARCHIVE
    )
    _add_archive_suffix(pages.sparkSession, directory)


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the records of all archives in a directory into a DataFrame with `RECORD_SCHEMA`.

    A response's size and digest are computed from its payload. A revisit has a null payload and
    reports the size and digest of the payload it refers to. A corrupt archive fails the job.
    """

    def parse_archives(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record in unpack_archive(memoryview(content.as_buffer())):
                    rows.append(
                        {"archive": path, "offset": offset} | _parse_record(record)
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= _READ_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(directory)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def pack_archives(
    records: Iterable[bytes], dictionary: bytes, config: ArchiveFormat
) -> Iterator[bytes]:
    """Yield complete archives, each a dictionary frame followed by one frame per record."""
    compressor = zstandard.ZstdCompressor(
        config.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
        + dictionary
    )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= config.archive_bytes:
            yield dictionary_frame + frames
            frames = bytearray()
    if frames:
        yield dictionary_frame + frames


def unpack_archive(data: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the frame offset and decompressed bytes of each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    pos = 0
    while pos < len(data):
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, pos)
        if magic >> 4 == _PLAIN_MAGIC >> 4:
            pos += struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + length
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(data[pos - length : pos])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        offset = pos
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := data[pos : pos + _READ_CHUNK_BYTES]):
                raise ValueError(
                    f"The archive ends within the record at offset {offset}."
                )
            parts.append(frame_decoder.decompress(chunk))
            pos += len(chunk) - len(frame_decoder.unused_data)
        yield offset, b"".join(parts)


def _find_revisits(pages: DataFrame, config: ArchiveFormat) -> DataFrame:
    """Return pages with a duplicate payload, with the original page's id and url in `response`."""
    digests = materialize(
        pages.where(F.length("payload") >= config.min_revisit_bytes).select(
            "page_id",
            "payload_hash",
            "url",
            unhex(sha2("payload", 256)).alias("digest"),
        )
    )
    original = F.min(F.struct(isnull("page_id").alias("has_no_id"), "page_id", "url"))
    responses = digests.groupBy("digest").agg(
        original.alias("response"), count("*").alias("pages")
    )
    return materialize(
        lookup_join(digests, responses.where("pages > 1"), ["digest"])
        .where("NOT page_id <=> response.page_id")
        .select("page_id", "payload_hash", "response")
        .distinct()
    )


def _train_dictionary(pages: DataFrame, date: str, config: ArchiveFormat) -> bytes:
    stride = max(1, math.ceil(pages.count() / config.sample_records))
    sampled_pages = (
        pages.where(pmod(xxhash64("page_id", "url"), stride) == 0)
        .select(
            "page_id",
            "url",
            substring("payload", 1, config.sample_bytes).alias("payload"),
        )
        .limit(config.sample_records)
        .toArrow()
        .to_pylist()
    ) or [{"page_id": None, "url": None, "payload": b""}]
    records = [_serialize_record(page, date) for page in sampled_pages]
    samples = list(islice(cycle(records), max(len(records), _MIN_DICTIONARY_SAMPLES)))
    return zstandard.train_dictionary(
        config.dictionary_bytes, samples, k=200, d=8, level=config.level
    ).as_bytes()


def _serialize_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if its `response` is set."""
    payload = page["payload"]
    response = page.get("response")
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if response else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if response:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(response, digest),
            "WARC-Refers-To-Target-URI": _target_uri(response),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
        }
    return _serialize_header("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR


def _record_id(page: Mapping[str, Any], digest: str) -> str:
    return f"<urn:page:{page['page_id']}:{digest}>"


def _target_uri(page: Mapping[str, Any]) -> str:
    """Return the page's url, percent-encoded to prevent header injection."""
    return quote(page["url"] or _PLACEHOLDER_URL, safe=punctuation)


def _serialize_header(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict[str, Any]:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    warc_headers, body = _split_header(record)
    http_headers = {}
    payload = body[: int(warc_headers["content-length"])]
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)
    size = len(payload)
    digest = hashlib.sha256(payload).hexdigest()
    if warc_headers["warc-type"] == "revisit":
        size = parse_int(http_headers.get("content-length"))
        payload = None
        digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha256:")
    return {
        "record_type": warc_headers["warc-type"],
        "page_id": parse_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "refers_to": parse_int(warc_headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _add_archive_suffix(spark: SparkSession, directory: str) -> None:
    """Rename Spark's committed output files to the archive suffix, so readers pick them up."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(directory).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )

    def rename_file(status: Any) -> None:
        stem, _, extension = status.getPath().getName().rpartition(".")
        if extension == "txt" and status.getLen():
            if not fs.rename(
                status.getPath(), hadoop_path(directory, stem + ARCHIVE_SUFFIX)
            ):
                raise OSError(f"{status.getPath()} could not be renamed.")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, fs.listStatus(hadoop_path(directory))))
