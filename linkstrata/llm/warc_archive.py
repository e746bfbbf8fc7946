"""A content-addressed archive of WARC records, stored as two Parquet tables in one directory.

``payloads`` holds the deduplicated payloads, keyed by SHA-256 ``address``. ``heads`` holds the raw
headers of every record and the address of its payload. Joining them reconstructs the records.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from linkstrata.llm.frames import salted_join, releasing_shuffles, store, text_or_empty
from linkstrata.llm.warc_records import header_block, sha1_base32
from linkstrata.runtime.scratch import release_materialized

EMPTY_PAYLOAD_DIGEST = hashlib.sha256().digest()
PAGE_ID_FIELD = "Page-ID"
# The standard WARC profile for revisit records whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _content_address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables, deduplicating payloads by content (map-side first) before hashing them.

    Payloads are written first, so a complete ``heads`` table never references a missing payload.
    """
    distinct_payloads = payloads.filter(octet_length("payload") > 0).distinct()
    with releasing_shuffles(headers.sparkSession):
        hashed = distinct_payloads.select(
            _content_address("payload").alias("address"), "payload"
        )
        hashed.write.parquet(f"{path}/payloads", compression="zstd")
        headers.write.parquet(f"{path}/heads", compression="zstd")


def archive_records(records: DataFrame, path: str) -> None:
    """Write ``(head, payload)`` records to a new archive.

    Null payloads are stored as empty, and duplicate records are preserved.
    """
    records = records.select("head", coalesce("payload", lit(b"")).alias("payload"))
    _write_archive(
        records.select("head", _content_address("payload").alias("address")),
        records.select("payload"),
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``(head, payload)`` records of an archive, byte for byte as they were stored.

    Each payload is verified against its address once. A corrupt or missing payload fails the job.
    """

    def raise_payload_error(reason: str) -> Column:
        return raise_error(concat(lit(f"{reason} payload "), F.hex("address")))

    headers = spark.read.schema("head binary, address binary").parquet(f"{path}/heads")
    payloads = spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )
    verified = when(
        _content_address("payload") == col("address"), col("payload")
    ).otherwise(raise_payload_error("damaged"))
    is_empty = col("address") == lit(EMPTY_PAYLOAD_DIGEST)
    joined = salted_join(
        headers.filter(~is_empty),
        payloads.withColumn("payload", verified),
        ["address"],
        ["head"],
        "left",
    )
    non_empty = joined.select(
        "head", coalesce("payload", raise_payload_error("missing")).alias("payload")
    )
    return non_empty.union(headers.filter(is_empty).select("head", lit(b"")))


def _target_uri(url: str) -> Column:
    """Percent-encode the characters of the URL that would break a header line."""
    uri = coalesce(nullif(col(url), lit("")), lit("about:blank"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(*key_columns: Column | str) -> Column:
    """Build a name-based UUID, so record ids are stable across task retries and reruns."""
    hex_digest = sha2(to_json(struct(*key_columns)), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_page_headers(captures: DataFrame) -> DataFrame:
    responses = captures.groupBy("address").agg(
        F.max(struct("page_id", "record_id", "uri")).alias("response")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("response.page_id"))
    http_header = header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_header = header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
            "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("response.record_id")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("response.uri")),
            PAGE_ID_FIELD: col("page_id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    return salted_join(captures, responses, ["address"], ["record_id"]).select(
        concat(warc_header, http_header).cast("binary").alias("head"),
        when(is_revisit, lit(EMPTY_PAYLOAD_DIGEST))
        .otherwise(col("address"))
        .alias("address"),
    )


def archive_pages(
    pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among pages with identical
    payloads, the highest id gets a response record and the others get revisit records that refer
    to it. Rows tied for the highest id are all responses, and null ids sort lowest. A missing URL
    becomes ``about:blank``. Headers are built from digests alone, so each payload is shuffled once.
    """
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        _target_uri("url").alias("uri"),
        lit(captured_at).alias("date"),
        _content_address(payload).alias("address"),
        sha1_base32(payload).alias("sha1"),
        octet_length(payload).alias("size"),
    )
    captures = store(
        captures.withColumn(
            "record_id", _record_id("page_id", "uri", "date", "address")
        )
    )
    _write_archive(
        _build_page_headers(captures), pages.select(payload.alias("payload")), path
    )
    release_materialized(captures)
