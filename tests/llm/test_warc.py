"""Test that WARC files round-trip at any split size. All records and corruption are synthetic."""

import gzip
import random
from pathlib import Path

import duckdb
import pytest

from salesmart import plain_sql
from salesmart.llm import queries
from salesmart.llm.warc.pages import write_warc
from salesmart.llm.warc.reader import read_warc
from tests.llm.support import PAGES, prose
from tests.support import assert_same_rows, collect_sorted_rows, write_table

EDGE_CASE_PAGES = [
    (9, "http://a.example/", "é" * 50),
    (4, "http://b.example/x y\r\nWARC-Type: forged", "é" * 50),
    (4, None, "é" * 50),
    (None, "", "é" * 50),
    (5, "http://a.example/", "x" * 99),
    (6, "http://a.example/", "x" * 99),
    (7, "http://a.example/ü", None),
    (8, "http://a.example/", ""),
    (-1, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0\r\n"),
    (2**62, "http://a.example/", prose(0, 200_000)),
]


def make_gzip_member(payload, level=6):
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_archived_pages_match_reference_sql(spark, sample, tmp_path, rows):
    data_dir = sample if rows is None else str(tmp_path)
    write_table(tmp_path, PAGES, rows or [])
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    expected = connection.execute(plain_sql.statement("archive_pages")).fetchall()
    assert_same_rows(
        collect_sorted_rows(queries.archive_pages(spark, data_dir)), expected
    )


def test_payloads_round_trip_and_duplicates_are_stored_once(spark, pages, tmp_path):
    output_dir = str(tmp_path / "with space")
    assert write_warc(pages(EDGE_CASE_PAGES), output_dir) == len(EDGE_CASE_PAGES)
    stored_payloads = [
        bytes(row.payload) for row in read_warc(spark, output_dir, 100_000).collect()
    ]
    expected = [
        b"" if n in (9, None) else (html or "").encode()
        for n, _, html in EDGE_CASE_PAGES
    ]
    assert sorted(stored_payloads) == sorted(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 2
    with pytest.raises(FileExistsError):
        write_warc(pages([]), output_dir)


@pytest.mark.parametrize("split_bytes", [997, 2**16, 2**30])
def test_each_record_is_read_once_despite_embedded_gzip_headers_and_corruption(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(300)) for _ in range(400))
    payloads = [b"first", b"\x1f\x8b\x08" * 900, nested_archive, rng.randbytes(90_000)]
    payloads += [rng.randbytes(rng.randint(0, 900)) for _ in range(200)]
    segments = [(make_gzip_member(payload, level=0), payload) for payload in payloads]
    segments[150:150] = [
        (gzip.compress(b"no record") + make_gzip_member(b"cut off")[:-3], None)
    ]
    segments = [
        (b"junk", None),
        *segments,
        (make_gzip_member(rng.randbytes(5000))[:3000], None),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(raw_bytes for raw_bytes, _ in segments)
    )
    (tmp_path / "empty.warc.gz").touch()

    records = sorted(
        read_warc(spark, str(tmp_path), split_bytes).collect(), key=lambda r: r.offset
    )
    assert [(row.length, row.record_type, row.payload) for row in records] == [
        (len(raw_bytes), "damaged" if payload is None else "resource", payload)
        for raw_bytes, payload in segments
    ]


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        make_gzip_member(b"a") + make_gzip_member(b"") + make_gzip_member(b"a")
    )
    records = read_warc(spark, str(tmp_path / "crawl.warc.gz"), split_bytes=1).collect()
    assert sorted(row.payload for row in records) == [b"", b"a", b"a"]
