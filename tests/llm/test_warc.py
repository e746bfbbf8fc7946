"""Test round trips through the archive and WARC files. All pages are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql.functions import lit

from linkstrata.llm.queries import archived_pages
from linkstrata.llm.warc_archive import archive_pages, archive_records, read_archive
from linkstrata.llm.warc_records import (
    header_field,
    batch_records,
    read_warc_files,
    write_warc_files,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_input_rows

FAKE_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *(
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, FAKE_RECORD] * 2)
    ),
    *((100 + n, None, "<p>hot</p>") for n in range(30)),
    (200, "https://example.org/é x\r\nWARC-Type: revisit\r\n\r\n", "injected"),
    (201, "", "tie"),
    (201, "", "tie"),
    (None, "https://example.org/no-id", "tie"),
    (None, None, "alone"),
]

# Synthetic third-party file with irregular spacing and casing, binary content and non-HTTP records.
THIRD_PARTY_WARC = b"".join(
    b"WARC/1.0\r\nwarc-type:  %s\r\ncontent-type: %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    % (record_type, content_type, len(block), block)
    for record_type, content_type, block in [
        (b"warcinfo", b"application/warc-fields", b"software: none\r\n"),
        (
            b"response",
            b"application/http",
            b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + bytes(range(256)),
        ),
        (
            b"response",
            b"application/http",
            b"HTTP/1.0 404 Gone\r\n\r\n" + bytes(range(256)),
        ),
        (b"metadata", b"text/plain", b""),
    ]
)


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages.withColumns(
        {name: lit(1) for name in ("address", "payload", "head", "size")}
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("archive"))
    archive_pages(make_pages_df(spark, PAGES), path)
    return path


def test_record_metadata_matches_source_pages(
    spark, supplied_dir, tmp_path, large_plans
):
    supplied_rows = read_input_rows(supplied_dir, "pages", ("page_id", "url", "html"))
    rows = PAGES + [(1000 + page_id, url, html) for page_id, url, html in supplied_rows]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        ]
        response_id = max(same_payload_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_payloads_are_deduplicated_by_digest(spark, archive):
    payloads = {html.encode() for _, _, html in PAGES if html}
    stored_df = spark.read.parquet(f"{archive}/payloads")
    assert_same_rows(
        stored_df, [(hashlib.sha256(payload).digest(), payload) for payload in payloads]
    )


def test_url_cannot_inject_headers(spark, archive):
    record = read_archive(spark, archive).filter(header_field("Page-ID") == "200")
    assert record.select(
        header_field("WARC-Target-URI"), header_field("warc-type")
    ).first() == (
        "https://example.org/é%20x%0D%0AWARC-Type:%20revisit%0D%0A%0D%0A",
        "response",
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, archive, tmp_path, compression):
    records = read_archive(spark, archive)
    write_warc_files(records, f"{tmp_path}/files", compression)
    assert_same_rows(read_warc_files(spark, f"{tmp_path}/files"), records)


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC[:100]) + gzip.compress(THIRD_PARTY_WARC[100:])
    )
    archive_records(
        read_warc_files(spark, f"{tmp_path}/a.warc.gz"), f"{tmp_path}/archive"
    )
    records = [
        bytes(header + payload) + b"\r\n\r\n"
        for header, payload in read_archive(spark, f"{tmp_path}/archive").collect()
    ]
    assert b"".join(sorted(records, key=THIRD_PARTY_WARC.index)) == THIRD_PARTY_WARC
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2


def test_records_are_batched_by_byte_size():
    records = [(b"h", bytes(size)) for size in (0, 3, 50, 9, 0)]
    batches = list(batch_records(iter(records), limit=10))
    assert list(map(len, batches)) == [3, 1, 1]
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == records


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_WARC[:300])
    with pytest.raises(Exception, match="truncated WARC record"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


@pytest.mark.parametrize("problem", ["damaged", "missing"])
def test_rejects_archive_with_corrupt_or_missing_payloads(
    spark, archive, tmp_path, problem
):
    payloads_df = spark.read.parquet(f"{archive}/payloads")
    # Deliberately corrupt a copy of the payloads.
    corrupted_df = payloads_df.withColumn("payload", lit(b"other"))
    invalid_df = corrupted_df if problem == "damaged" else payloads_df.limit(3)
    invalid_df.write.parquet(f"{tmp_path}/payloads")
    spark.read.parquet(f"{archive}/heads").write.parquet(f"{tmp_path}/heads")
    with pytest.raises(Exception, match=f"{problem} payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
