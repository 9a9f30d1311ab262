"""Tests for WARC round trips and parsing, using synthetic and deliberately corrupted records."""

import hashlib
import struct
from base64 import b32encode
from random import Random

import pyarrow as pa
import pytest
import zstandard
from pyarrow import parquet
from pyspark.errors import PythonException

from strongroom.llm import queries
from strongroom.llm.warc import (
    read_archive_files,
    read_archives,
    read_records,
    write_archives,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import generate_text
from tests.samples import make_df

PAGES = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def sha1(payload):
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(payload=b"hello"):
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:example:1>\r\n"
        f"WARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{sha1(payload)}\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def parse_archive(archive):
    return [parsed for _, parsed in read_records(pa.BufferReader(archive))]


def expected_summaries(pages, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    original_ids = {
        payload: n for n, payload in sorted(p for p in payloads if p[0] is not None)
    }
    for page_id, payload in payloads:
        original_id = original_ids.get(payload) if len(payload) >= min_bytes else None
        type_and_ref = (
            ("response", None)
            if original_id in (None, page_id)
            else ("revisit", original_id)
        )
        yield page_id, len(payload), sha1(payload), *type_and_ref


@pytest.mark.parametrize("wrap", [bytes, zstandard.compress])
def test_reads_dictionary_from_leading_frame(wrap):
    payloads = [generate_text(seed, 60).encode() for seed in range(200)] + [
        Random(1).randbytes(3 << 20)
    ]
    dictionary = zstandard.train_dictionary(4096, list(map(record, payloads[:200])))
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    frames = b"".join(compressor.compress(record(payload)) for payload in payloads)
    dictionary_frame = make_skippable_frame(0x184D2A5D, wrap(dictionary.as_bytes()))
    records = parse_archive(
        dictionary_frame + make_skippable_frame(0x184D2A50, b"ignored") + frames
    )
    assert [parsed.payload for parsed in records] == payloads
    assert "ictionary" in parse_archive(frames)[0].problem


@pytest.mark.parametrize(
    ("broken", "problem"),
    [
        (record().replace(b"WARC/1.0", b"WARC/9"), "version"),
        (record().replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (record().replace(b"warc-type:", b"warc-type"), "malformed"),
        (record().replace(b"Length: 5", b"Length: 4"), "stated length"),
        (record().replace(b"Length: 5", b"Length: five"), "not a number"),
        (record().replace(b"hello", b"jello"), "digest"),
        (record()[:-2], "stated length"),
        (record() * 2, "exactly one record"),
    ],
)
def test_reports_corrupt_record_and_reads_adjacent_records(broken, problem):
    archive = b"".join(map(zstandard.compress, [record(), broken, record()]))
    first, second, third = parse_archive(archive)
    assert problem in second.problem and first.payload == third.payload == b"hello"


def test_strict_read_fails_on_truncated_archive(spark, tmp_path):
    path = tmp_path / "cut.warc.zst"
    frame = zstandard.compress(record())
    path.write_bytes(frame + frame[:-5])
    files_df = make_df(spark, [(str(path),)], "path string")
    lenient_df = read_archive_files(files_df, strict=False).select("offset", "problem")
    assert_same_rows(
        lenient_df, [(0, None), (len(frame), "the archive ends inside a frame")]
    )
    with pytest.raises(PythonException, match=f"at byte {len(frame)}"):
        read_archive_files(files_df).collect()
    assert parse_archive(b"") == [] and parse_archive(frame + b"?")[1].problem


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, with_clashes, tmp_path, min_bytes
):
    special_text = "é\r\n\r\nWARC/1.1\r\n\x00🛸"
    long_text = generate_text(1, 300_000)
    pages = [
        *((n, f"https://example.org/{n}", special_text) for n in range(-2, 40)),
        *[
            (41, None, None),
            (42, "a\r\nWARC-Type: x", ""),
            (43, "u", long_text),
            (44, "u", long_text),
        ],
        *[
            (45, "u", "twice"),
            (45, "u", "twice"),
            (None, "u", special_text),
            (None, "u", "alone"),
        ],
    ]
    pages_df = with_clashes(make_df(spark, pages, PAGES))
    write_archives(pages_df, str(tmp_path), min_bytes, max_archive_bytes=1000)
    archived_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        archived_df.select(*SUMMARY_COLUMNS), expected_summaries(pages, min_bytes)
    )
    by_id = {row.page_id: row for row in archived_df.collect()}
    assert [by_id[n].payload for n in (38, 39, 44)] == [
        None,
        special_text.encode(),
        long_text.encode(),
    ]
    assert (by_id[41].url, by_id[42].url) == ("about:blank", "a%0D%0AWARC-Type:%20x")


@pytest.mark.parametrize("count", [0, 1, 300])
def test_archives_start_with_a_dictionary_if_one_can_be_trained(spark, tmp_path, count):
    pages = [(n, "https://example.org", generate_text(n, 80)) for n in range(count)]
    write_archives(make_df(spark, pages, PAGES), str(tmp_path))
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select(*SUMMARY_COLUMNS),
        expected_summaries(pages),
    )
    for path in tmp_path.glob("*.warc.zst"):
        assert path.read_bytes().startswith(struct.pack("<I", 0x184D2A5D)) == (
            count == 300
        )


def test_archived_pages_query_round_trips_sample_data(spark, sample_dir):
    pages = zip(*parquet.read_table(f"{sample_dir}/pages.parquet").to_pydict().values())
    assert_same_rows(
        queries.archived_pages(spark, sample_dir), expected_summaries(pages)
    )
