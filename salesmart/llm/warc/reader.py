"""A splittable reader for `.warc.gz` archives that does not require an index.

Archives are split into byte ranges. Each task scans its range for the gzip magic bytes, validates
each candidate by its WARC header and checksum, and reads every record that starts inside the range,
even if the record extends past the end of it.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm.warc.storage import resolve_filesystem

SPLIT_BYTES = 8 * 2**20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13
_BATCH_BYTES = 2**22
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 2**16 - 1

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class _GzipMember(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the archives at `location` (a file, folder or glob pattern), one row per record.

    The columns are `path`, `offset`, compressed `length`, `record_type`, `headers` (with lowercase
    names), `http_head` if the block is an HTTP message, and the raw `payload`. Each corrupt byte
    range, such as a truncated record, produces one row of type "damaged", and reading resumes after
    it. The result does not depend on `split_bytes`. An empty file or folder produces no rows. Each
    task holds one record in memory at a time, plus a batch of a few megabytes.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    ranges = archives.where("length > 0").select(
        "path", F.explode(starts).alias("start")
    )
    total_bytes = archives.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, SPLIT_BYTES),
    )

    def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_range(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                rows.append(row)
                buffered_bytes += row["length"] + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return ranges.repartition(num_partitions).mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_range(path: str, start: int, stop: int) -> Iterator[dict]:
    """Yield the records that start in the range, and report any corrupt bytes that follow them."""

    def build_damaged_rows(begin: int | None, end: int) -> list[dict]:
        if begin is None or begin == end:
            return []
        return [
            {
                "path": path,
                "offset": begin,
                "length": end - begin,
                "record_type": "damaged",
            }
        ]

    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as archive:
        expected_offset = 0 if start == 0 else None
        for member in _iter_members(
            archive, _find_record_boundary(archive, start, stop)
        ):
            if member.offset < start:
                continue
            yield from build_damaged_rows(expected_offset, member.offset)
            if member.offset >= stop:
                return
            yield {"path": path, **_member_to_row(member)}
            expected_offset = member.end
        yield from build_damaged_rows(expected_offset, archive.size())


def _find_record_boundary(archive: pa.NativeFile, start: int, stop: int) -> int:
    """Find a verified record boundary at or before the first record of the range.

    A payload may be a nested archive, stored verbatim, whose members also decode successfully. Such
    members cannot be contiguous for more than one stored block, so a chain of members is accepted
    only if it is longer than that or reaches the end of the file. Otherwise the search backtracks.
    """
    lookback = _STORED_BLOCK_BYTES
    while start > 0:
        first = last = next(_iter_members(archive, start, stop), None)
        if first is None:
            return archive.size()
        while (
            last
            and last.end - first.offset <= _STORED_BLOCK_BYTES
            and last.end < archive.size()
        ):
            last = _decode_member(archive, last.end)
        if last:
            return first.offset
        start, lookback = start - lookback, 2 * lookback
    return 0


def _iter_members(
    archive: pa.NativeFile, offset: int, stop: int | None = None
) -> Iterator[_GzipMember]:
    """Yield valid members starting at or after `offset`, without scanning inside them."""
    size = archive.size()
    stop = size if stop is None else min(stop, size)
    while offset < stop:
        if member := _decode_member(archive, offset):
            yield member
            offset = member.end
        else:
            magic_idx = archive.read_at(_READ_BYTES + len(_GZIP_MAGIC), offset).find(
                _GZIP_MAGIC, 1
            )
            offset += magic_idx if magic_idx > 0 else _READ_BYTES


def _decode_member(archive: pa.NativeFile, offset: int) -> _GzipMember | None:
    """Decode the member at `offset`; return None unless it is valid gzip with exactly one record."""
    decompressor = zlib.decompressobj(wbits=31)
    record = bytearray()
    position = offset
    while not decompressor.eof:
        compressed = archive.read_at(max(_READ_BYTES, position - offset), position)
        try:
            record += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not b"WARC/".startswith(record[:5]):
            return None
        position += len(compressed)

    head, _, body = bytes(record).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    fields = (line.partition(":") for line in lines[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        not length.isdecimal()
        or int(length) > len(body)
        or body[int(length) :].strip(b"\r\n")
    ):
        return None
    return _GzipMember(
        offset, position - len(decompressor.unused_data), headers, body[: int(length)]
    )


def _member_to_row(member: _GzipMember) -> dict:
    http_head, payload = None, member.block
    if member.headers.get("content-type", "").startswith("application/http"):
        head, _, payload = member.block.partition(_BLANK_LINE)
        http_head = head.decode("latin-1")
    return {
        "offset": member.offset,
        "length": member.end - member.offset,
        "record_type": member.headers.get("warc-type"),
        "headers": member.headers,
        "http_head": http_head,
        "payload": payload,
    }
