"""Read and write Zstandard-compressed WARC 1.1 web archives (``.warc.zst``).

An archive may start with a skippable frame containing its compression dictionary. Each record is
compressed as a separate frame, so it can be decoded independently given its offset.
"""

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm import shards
from strongroom.llm.tasks import map_rows, deterministic_salt, text_or_empty
from strongroom.operators.lineage import materialize

MAX_ARCHIVE_BYTES = 256 << 20

# The dictionary is trained on the leading bytes of a page sample. It only affects archive size.
DICTIONARY_PAGES = 1000
DICTIONARY_PAGE_BYTES = 8 << 10
DICTIONARY_BYTES = 110 << 10

# Defined by the WARC and Zstandard specifications.
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 20
_FEED_BYTES = 16 << 10

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, page_id long, url string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, problem string"
)


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class WarcRecord(NamedTuple):
    """A record parsed from one frame. Revisits have a payload length and digest but no payload."""

    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    refers_to: int | None = None
    problem: str | None = None


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, including duplicates.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id``
    gets the response record and the others get revisit records. Null ids sort lowest. Null html is
    written as an empty payload, a null URL as 'about:blank', and other columns are ignored. Empty
    input produces a manifest with no archives.
    """
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    write = partial(
        _write_partition, _train_dictionary(captures, date), date, max_archive_bytes
    )
    records = _with_revisit_targets(captures, min_revisit_bytes)
    shards.write_shards(records, folder, ".warc.zst", write, "records long")


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all records from a folder written by ``write_archives``."""
    return read_archive_files(shards.list_shards(spark, folder), strict)


def read_archive_files(files: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archive at each ``path`` into rows of ``offset`` and ``WarcRecord`` fields.

    Archives are streamed, one per task. A malformed record fails the job if ``strict`` is true;
    otherwise it produces a row whose only non-null record field is ``problem``. A corrupt frame
    makes the rest of its archive unreadable.
    """
    paths = shards.repartition_by_shard(files.select("path"))
    return map_rows(paths, partial(_read_partition, strict), _RECORD_SCHEMA)


def read_records(file: pa.NativeFile) -> Iterator[tuple[int, WarcRecord]]:
    """Yield ``(offset, record)`` for each record frame in an archive."""
    reader = _FrameReader(file)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while header := reader.peek(_FRAME_HEADER.size):
            offset = reader.position
            magic, size = _FRAME_HEADER.unpack(header.ljust(_FRAME_HEADER.size))
            if magic not in _SKIPPABLE_FRAMES:
                yield offset, _try_parse_record(reader.decode_frame(decompressor))
                continue
            content = reader.take(_FRAME_HEADER.size + size)[_FRAME_HEADER.size :]
            if magic == _DICTIONARY_FRAME and not offset:
                if content.startswith(zstandard.FRAME_HEADER):
                    content = decompressor.decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
    except (ArchiveError, zstandard.ZstdError) as error:
        yield offset, WarcRecord(problem=str(error))


def _with_revisit_targets(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the response record's page id and URL to each page with a duplicate payload."""
    # SHA-1 collisions can be crafted, so payloads are compared by SHA-256.
    keyed = captures.withColumns(
        {"key": F.sha2("payload", 256), "salt": deterministic_salt("page_id", "url")}
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicates = materialize(
        keyed.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            original, F.collect_set("salt").alias("salts"), F.count("*").alias("copies")
        )
        .filter(F.col("copies") > 1)
        .select("key", F.explode("salts").alias("salt"), "original")
    )
    joined = keyed.join(duplicates, ["key", "salt"], "left")
    return joined.select(
        *captures.columns,
        F.col("original.page_id").alias("original_id"),
        F.col("original.url").alias("original_url"),
    )


def _train_dictionary(captures: DataFrame, date: str) -> bytes:
    payload_prefix = F.substring("payload", 1, DICTIONARY_PAGE_BYTES)
    sample = captures.select("page_id", "url", payload_prefix).take(DICTIONARY_PAGES)
    records = [
        _serialize_record(date, page_id, url, bytes(payload))
        for page_id, url, payload in sample
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few pages to train on. The dictionary is optional, so write archives without one.
        return b""


def _write_partition(
    dictionary: bytes,
    date: str,
    max_bytes: int,
    new_shard: shards.ShardFactory,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    frames = (compressor.compress(_serialize_record(date, *row)) for row in rows)
    for first_frame in frames:
        name, file = new_shard()
        size = n_records = 0
        with file:
            if dictionary:
                compressed = zstandard.compress(dictionary)
                file.write(
                    _FRAME_HEADER.pack(_DICTIONARY_FRAME, len(compressed)) + compressed
                )
            for frame in chain([first_frame], frames):
                size, n_records = size + file.write(frame), n_records + 1
                if size >= max_bytes:
                    break
        yield name, n_records


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None = None,
    original_url: str | None = None,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, original_id, original_url),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original_id,
        }
    return _serialize_headers(_VERSIONS[-1], fields) + block + _BLANK_LINE


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(date: str, page_id: int | None, url: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{date} {page_id} {url}').urn}>"


def _encode_target_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) or "about:blank"


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _read_partition(strict: bool, paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        with shards.open_shard(path) as file:
            for offset, record in read_records(file):
                if strict and record.problem:
                    raise ArchiveError(f"{path} at byte {offset}: {record.problem}")
                yield path, offset, *record


def _try_parse_record(frame: bytes) -> WarcRecord:
    try:
        return _parse_record(frame)
    except ArchiveError as error:
        return WarcRecord(problem=str(error))


def _parse_record(frame: bytes) -> WarcRecord:
    version, fields, body = _parse_headers(frame)
    if version not in _VERSIONS:
        raise ArchiveError("the frame does not start with a known WARC version")
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the record lacks {', '.join(missing)}")
    length = _get_int_field(fields, "content-length")
    if length != len(body) - len(_BLANK_LINE) or not body.endswith(_BLANK_LINE):
        raise ArchiveError(
            "the frame does not hold exactly one record of the stated length"
        )

    payload, http_headers = body[:length], {}
    if payload and fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_headers(payload)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest.upper() if algorithm.lower() == "sha1" else None
    metadata = (
        fields["warc-type"],
        _get_int_field(fields, "page-id"),
        fields.get("warc-target-uri"),
    )
    if fields["warc-type"] == "revisit":
        size = _get_int_field(http_headers, "content-length")
        original_id = _get_int_field(fields, "refers-to-page-id")
        return WarcRecord(*metadata, None, size, expected_digest, original_id)
    digest = _sha1(payload)
    if expected_digest not in (None, digest):
        raise ArchiveError("the payload does not have the stated digest")
    return WarcRecord(*metadata, payload, len(payload), digest)


def _parse_headers(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, header fields keyed by lowercase name, and body."""
    head, blank_line, body = content.partition(_BLANK_LINE)
    first_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = [line.split(":", 1) for line in lines]
    if not blank_line or any(len(pair) < 2 for pair in pairs):
        raise ArchiveError("the header is malformed")
    return first_line, {name.lower(): value.strip() for name, value in pairs}, body


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    if name in fields and not re.fullmatch("-?[0-9]{1,19}", fields[name]):
        raise ArchiveError(f"{name} is not a number")
    return int(fields[name]) if name in fields else None


class _FrameReader:
    """Buffered reader that consumes a file one Zstandard frame at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._buffer = b""
        self._buffer_start = 0
        self.position = 0

    def peek(self, size: int) -> bytes:
        """Return up to ``size`` bytes without advancing the position."""
        start = self.position - self._buffer_start
        if start + size > len(self._buffer):
            read_size = min(max(size, _READ_BYTES), self._file.size() - self.position)
            self._buffer = self._file.read_at(read_size, self.position)
            self._buffer_start, start = self.position, 0
        return self._buffer[start : start + size]

    def take(self, size: int) -> bytes:
        """Read exactly ``size`` bytes and advance the position."""
        if len(content := self.peek(size)) < size:
            raise ArchiveError("the archive ends inside a frame")
        self.position += size
        return content

    def decode_frame(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        """Decompress the frame at the current position and advance past it."""
        decoder, parts = decompressor.decompressobj(), []
        while not decoder.eof:
            if not (chunk := self.peek(_FEED_BYTES)):
                raise ArchiveError("the archive ends inside a frame")
            parts.append(decoder.decompress(chunk))
            self.position += len(chunk) - len(decoder.unused_data)
        return b"".join(parts)
