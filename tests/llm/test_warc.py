"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from gearlake.llm import warc
from gearlake.llm.warc_members import ArchiveReader, CorruptArchiveError, encode_member
from tests.llm.corpus import generate_text, records, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(record_id, block, level=6):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01",
    }
    return gzip.compress(gzip.decompress(encode_member(headers, block)), level)


def read_record_ids_by_split(data, split_bytes, **options):
    return [
        member.headers["warc-record-id"]
        for start in range(0, len(data), split_bytes)
        for member in ArchiveReader(pa.BufferReader(data)).members(
            start, min(start + split_bytes, len(data)), **options
        )
    ]


def make_nested_archive_member(num_records):
    """Build a gzip member that stores an entire archive as its payload, without compression."""
    rng = random.Random(num_records)
    inner_archive = b"".join(
        make_gzip_member("inner", rng.randbytes(300)) for _ in range(num_records)
    )
    return make_gzip_member(f"outer{num_records}", inner_archive, level=0)


@pytest.mark.parametrize("split", [1, 7, 100, 10**6])
def test_each_record_is_read_once_despite_gzip_magic_in_payload(split):
    false_headers = (
        b"\x1f\x8b\x08" * 5
        + gzip.compress(b"WARC/1.1\r\n\r\n")
        + gzip.compress(b"other")
    )
    data = (
        make_gzip_member(1, b"")
        + make_gzip_member(2, false_headers, level=0)
        + make_nested_archive_member(3)
        + make_gzip_member(3, b"\r\n\r\n")
    )
    assert read_record_ids_by_split(data, split) == ["1", "2", "outer3", "3"]


@pytest.mark.parametrize("split", [9_973, 65_535, 200_000])
def test_large_nested_archive_is_read_as_one_record(split):
    members = [make_gzip_member(n, random.Random(n).randbytes(900)) for n in range(300)]
    data = b"".join([*members[:150], make_nested_archive_member(600), *members[150:]])
    expected = [*map(str, range(150)), "outer600", *map(str, range(150, 300))]
    assert read_record_ids_by_split(data, split) == expected


@pytest.mark.parametrize("split", [13, 150, 10**6])
@pytest.mark.parametrize("place", range(3))
def test_reader_raises_or_skips_only_the_corrupt_record(split, place):
    members = [make_gzip_member(n, generate_text(n, 30).encode()) for n in range(3)]
    members[place] = members[place][:-9]
    with pytest.raises(CorruptArchiveError):
        read_record_ids_by_split(b"".join(members), split)
    valid_ids = [str(n) for n in range(3) if n != place]
    assert (
        read_record_ids_by_split(b"".join(members), split, skip_damage=True)
        == valid_ids
    )


def test_page_round_trip_resolves_revisit_records(spark, tmp_path):
    html_100_bytes = "é" * 50
    large_html = generate_text(0, 60_000)
    # Each case is (page, ID of the original page), with None if the page is not a revisit.
    cases = [
        *[((5, "http://a.example/é x\r\nWARC-Type: forged", html_100_bytes), None)] * 2,
        *[((n, None, html_100_bytes), 5) for n in (None, *range(10, 40))],
        *[((n, "", "x" * 99), None) for n in (1, 2)],
        *[
            ((3, None, None), None),
            ((4, None, ""), None),
            ((6, None, "\r\n\r\n\0"), None),
        ],
        *[
            ((-8, "http://b.example", large_html), None),
            ((7, "http://b.example", large_html), -8),
        ],
    ]
    output_dir = str(tmp_path / "crawl 100%")
    pages_df = with_conflicting_columns(
        create_df(spark, [page for page, _ in cases], PAGES_SCHEMA)
    )
    files_df = warc.write_archives(pages_df, output_dir, file_bytes=2000)
    records_df = warc.read_archives(files_df.union(files_df), split_bytes=1500)

    expected = []
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_rows_equal(warc.build_page_index(records_df).drop("url"), expected)
    paths = list((tmp_path / "crawl 100%").glob("*.warc.gz"))
    decompressed = b"".join(gzip.decompress(path.read_bytes()) for path in paths)
    assert len(paths) > 4 and decompressed.count(b"WARC/1.1\r\n") == len(cases)
    assert (
        decompressed.count(large_html.encode()) == 1
        and b"\nWARC-Type: forged" not in decompressed
    )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, output_dir)


def test_falls_back_to_directory_listing_only_without_manifest(spark, tmp_path):
    (tmp_path / "lost-attempt.warc.gz").write_bytes(make_gzip_member(1, b"block"))
    (tmp_path / "empty.warc.gz").touch()
    [record] = records(
        warc.read_archives(warc.list_archive_files(spark, str(tmp_path)))
    )
    assert (record["record_type"], record["offset"], record["payload"]) == (
        "resource",
        0,
        b"block",
    )

    files_df = warc.write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert records(warc.build_page_index(warc.read_archives(files_df))) == []
