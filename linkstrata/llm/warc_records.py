"""Read, write and inspect WARC records (ISO 28500) as DataFrame rows.

A record has two binary columns. ``head`` holds the raw WARC header block and, for an HTTP record,
the raw HTTP header block. ``payload`` holds the rest of the record's content.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sha1,
    struct,
    substring_index,
    transform,
    translate,
)

from linkstrata.llm.batches import BATCH_BYTES
from linkstrata.llm.frames import salted_join, store

CRLF = "\r\n"
RECORD_END = CRLF * 2


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 digest in the base32 encoding used by WARC headers."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(
        array_join(digits, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(first_line), *lines, lit(CRLF))


def header_field(name: str, header_column: str = "head") -> Column:
    """Extract a field from the WARC header block, or null if it is missing or empty."""
    block = substring_index(col(header_column).cast("string"), RECORD_END, 1)
    value = regexp_extract(block, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def describe_records(records: DataFrame, **extra_fields: str) -> DataFrame:
    """Return one row per record with its type, ids, and the size and digest of its full payload.

    A revisit has no payload of its own and takes the size and digest from the referenced record;
    both are null if that record is missing. ``extra_fields`` maps output columns to additional
    header fields. The referenced record's values are returned as ``referred_<column>``.
    """
    metadata = store(
        records.select(
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("referred_record_id"),
            *(
                header_field(field).alias(column)
                for column, field in extra_fields.items()
            ),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1_base32("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        metadata.filter(~is_revisit)
        .groupBy(col("record_id").alias("referred_record_id"))
        .agg(
            F.max(struct("payload_bytes", "payload_digest", *extra_fields)).alias(
                "original"
            )
        )
        .select("referred_record_id", "original.*")
        .withColumnsRenamed({column: f"referred_{column}" for column in extra_fields})
    )
    revisits = metadata.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_join(
        revisits, originals, ["referred_record_id"], ["record_id"], "left"
    )
    return metadata.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition. Any compression is applied per file, not per record."""
    content = records.select(concat("head", "payload").cast("string"))
    content.write.text(path, compression=compression, lineSep=RECORD_END)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    crlf = CRLF.encode()
    while header := stream.readline():
        while (line := stream.readline()) not in (crlf, b""):
            header += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not header.startswith(b"WARC/")
            or not length_match
            or stream.read(4) != 2 * crlf
        ):
            raise ValueError(f"malformed or truncated WARC record: {header[:200]!r}")
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", header)
        payload_start = block.find(2 * crlf) + 4 if is_http and 2 * crlf in block else 0
        yield header + crlf + block[:payload_start], block[payload_start:]


def batch_records(
    records: Iterator[tuple[bytes, bytes]], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most ``limit`` bytes plus one record, for any decompressed file size."""
    headers, payloads, batch_bytes = [], [], 0
    for header, payload in records:
        headers.append(header)
        payloads.append(payload)
        batch_bytes += len(header) + len(payload)
        if batch_bytes >= limit:
            yield pa.record_batch({"head": headers, "payload": payloads})
            headers, payloads, batch_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"head": headers, "payload": payloads})


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(head, payload)`` records from uncompressed or gzipped WARC files.

    Each task holds one raw file in memory at a time and decompresses it as a stream. A malformed
    record fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            buffer = io.BytesIO(content)
            stream = gzip.open(buffer) if content.startswith(b"\x1f\x8b") else buffer
            yield from batch_records(_parse_records(stream))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "head binary, payload binary")
