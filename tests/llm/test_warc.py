"""Tests that WARC archives round-trip and each record is read exactly once at any split size."""

import gzip
import random
from itertools import pairwise

import pyarrow as pa
import pytest

from footfall.llm.warc import read_warc, resolve_revisits, write_warc
from footfall.llm.warc_records import (
    WarcReader,
    CorruptArchiveError,
    compress_record,
    digest,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows


def _make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).coalesce(2)
    )


def _make_gzip_member(record_id, block, compression_level=6):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return compress_record(fields, block, compression_level)


def _read_record_ids(content, split_bytes, **options):
    bounds = pairwise([*range(0, len(content), split_bytes), len(content)])
    return [
        record.fields["warc-record-id"]
        for start, end in bounds
        for record in WarcReader(pa.BufferReader(content)).records(
            start, end, **options
        )
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 150, 10_000])
def test_nested_archives_and_magic_bytes_are_not_parsed_as_records(split_bytes):
    nested_archive = _make_gzip_member("inner1", b"a") + _make_gzip_member(
        "inner2", b"b"
    )
    blocks = [
        b"",
        nested_archive,
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"WARC/1.1\r\n\r\n"),
        nested_archive,
    ]
    content = b"".join(
        _make_gzip_member(str(i), block, 0) for i, block in enumerate(blocks)
    )
    assert _read_record_ids(content, split_bytes) == list("01234")


@pytest.mark.parametrize("split_bytes", [5_000, 70_000, 10**7])
def test_corrupt_records_raise_or_are_skipped(split_bytes):
    members = [
        _make_gzip_member(str(i), random.Random(i).randbytes(9000)) for i in range(40)
    ]
    # Deliberately corrupted for the test.
    members[20] = members[20][:500] + b"damage" + members[20][506:]
    with pytest.raises(CorruptArchiveError):
        _read_record_ids(b"".join(members), split_bytes)
    with pytest.raises(CorruptArchiveError):
        _read_record_ids(b"".join(members[:20])[:-3], split_bytes)
    recovered_ids = list(
        map(int, _read_record_ids(b"".join(members), split_bytes, skip_damaged=True))
    )
    assert recovered_ids[:12] == list(range(12)) and recovered_ids[-19:] == list(
        range(21, 40)
    )
    assert 20 not in recovered_ids


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    # A synthetic payload and URL that mimic WARC record boundaries and headers.
    forged_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    injected_url = "http://a/é b\r\nWARC-Type: x"
    long_text = generate_text(1, 400_000)
    cases = [
        ((3, None, None), None),
        ((4, "", ""), 3),
        ((5, injected_url, forged_payload), None),
        ((6, "http://a/long", long_text), None),
        ((7, "http://a/twice", "é😀"), None),
        ((7, "http://a/twice", "é😀"), 7),
        ((7, "http://a/tie", "other"), None),
        ((None, "http://a/none", "hot"), -1),
        ((-1, "http://a/hot", "hot"), None),
        *(((100 + i, f"http://b/{i}", "hot"), -1) for i in range(30)),
    ]
    output_dir = str(tmp_path / "web archive")
    manifest_df = write_warc(
        _make_pages_df(spark, [page for page, _ in cases]), output_dir, file_bytes=2000
    )
    records_df = resolve_revisits(read_warc(spark, output_dir, split_bytes=50_000))
    expected = [
        (page_id, payload, len(payload), digest(payload), record_type, refers_to)
        for (page_id, _, html), refers_to in cases
        for payload, record_type in [
            ((html or "").encode(), "revisit" if refers_to else "response")
        ]
    ]
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_rows(records_df.select(*columns), expected)
    metadata_rows = records_df.drop("payload").collect()
    assert len({row.record_id for row in metadata_rows}) == len(cases)
    assert all(
        row.fields["warc-payload-digest"] == f"sha1:{row.payload_digest}"
        for row in metadata_rows
    )
    assert "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x" in {
        row.url for row in metadata_rows
    }
    assert sum(row.n_records for row in manifest_df.collect()) == len(cases)


def test_writes_standard_gzip_without_deduplicating_small_payloads(spark, tmp_path):
    pages_df = _make_pages_df(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=4)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    assert b"WARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5" in content


def test_handles_empty_input(spark, tmp_path):
    write_warc(_make_pages_df(spark, []), str(tmp_path / "out"))
    assert collect_rows(resolve_revisits(read_warc(spark, str(tmp_path / "out")))) == []
