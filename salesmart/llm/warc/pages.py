"""Write pages to WARC archives with payload deduplication, and list the pages in archives."""

import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import sanitize_text
from salesmart.llm.warc.storage import resolve_filesystem
from salesmart.operators.files import HadoopFiles
from salesmart.operators.frames import evaluate_once
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import materialize

# Smaller payloads take less space than the revisit headers that would reference them.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> int:
    """Write one record per row of `pages` to a new `folder`, and return the record count.

    The payload is `html` in UTF-8, or empty if null. For duplicate payloads of at least
    `MIN_REVISIT_BYTES`, the row with the smallest `page_id` becomes a response record and the rest
    become revisit records. Rows tied for the smallest id are all responses, and null ids sort last.
    A null `url` is written as about:blank, other columns are ignored, and empty input leaves the
    folder empty.

    Each task writes one archive to a hidden temporary file and renames it on completion, so a
    retried task overwrites its earlier attempt.
    """
    files = HadoopFiles(pages.sparkSession, folder)
    if files.exists(folder):
        raise FileExistsError(folder)
    filesystem, directory = resolve_filesystem(files.qualified(folder))
    filesystem.create_dir(directory)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        task, count = TaskContext.get(), 0
        filename = f"part-{task.partitionId():05}.warc.gz"
        temp_path = f"{directory}/.{filename}.{task.taskAttemptId()}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(zlib.compress(record, compression_level, wbits=31))
                count += 1
        filesystem.move(temp_path, f"{directory}/{filename}")
        yield pa.record_batch([[count]], ["records"])

    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    records = _with_original_ids(pages).select(
        _serialize_record(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("record")
    )
    partition_counts = records.mapInArrow(write_partition, "records long")
    return partition_counts.agg(F.zeroifnull(F.sum("records"))).first()[0]


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record from `read_warc`: `page_id`, `payload_bytes`
    and `payload_digest` (SHA-256) of the full payload, `record_type`, `refers_to` (the original
    page's id), and `url`.

    Sizes and digests are computed from the stored payloads. Revisits take them from the referenced
    response, and get nulls if that response is missing from `records`.
    """
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    response_id = F.when(is_revisit, headers["warc-refers-to"]).otherwise(
        headers["warc-record-id"]
    )
    index = materialize(
        records.where(is_revisit | (F.col("record_type") == "response")).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            "record_type",
            headers["warc-target-uri"].alias("url"),
            response_id.alias("response"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    payload_metadata = F.min(
        F.struct("page_id", "payload_bytes", "payload_digest")
    ).alias("original")
    responses = index.where(~is_revisit)
    originals = responses.groupBy("response").agg(payload_metadata)
    revisits = join_lookups(
        index.where(is_revisit), {"response": originals}
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "refers_to": F.col("original.page_id"),
        }
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _with_original_ids(pages: DataFrame) -> DataFrame:
    """Add `payload`, its `digest` and, for deduplicated payloads, `original_id`."""
    payloads = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    hashed = evaluate_once(payloads, digest=F.sha2("payload", 256))
    originals = materialize(
        hashed.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_lookups(hashed, {"digest": originals})


def _serialize_record(warc_date: str) -> Column:
    """Serialize a page as a binary WARC record, omitting headers with null values."""

    def build_record_id(id_col: str) -> Column:
        id_hash = F.md5(F.concat_ws(":", "digest", F.col(id_col).cast("string")))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        return F.regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = F.isnotnull("original_id") & ~F.col("original_id").eqNullSafe(
        F.col("page_id")
    )
    blank_line = F.lit("\r\n\r\n")
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.octet_length("payload").cast("string"), blank_line
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original_id")),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + F.octet_length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    head = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), blank_line, http_head
    )
    return F.concat(head.cast("binary"), body, blank_line.cast("binary"))
