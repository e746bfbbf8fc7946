"""Lossless round trip between a flat revision table and XML history export files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    format_string,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkstrata.operators.history import explode_revisions
from linkstrata.runtime.files import Location, resolve_save_mode
from linkstrata.runtime.scratch import temporarily
from linkstrata.runtime.skew import skew_join, repartition_if_small
from linkstrata.sources.dump import parse_pages_in_full, read_export_files

REVISIONS_PER_ELEMENT = 1000
ROOT_TAG = "mediawiki"
HISTORY_KEY = ["id", "title"]
# Matches any character that is not allowed in XML 1.0.
INVALID_XML_CHARS = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def _sanitize_xml_text(column: str) -> Column:
    return regexp_replace(column, INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}")


def _revision_element() -> Column:
    is_deleted = col("text").isNull()
    text = struct(
        when(is_deleted, "deleted").alias("_deleted"),
        when(~is_deleted, "preserve").alias("_xml:space"),
        _sanitize_xml_text("text").alias("_VALUE"),
    )
    return struct(
        col("revision_id").alias("id"),
        _sanitize_xml_text("timestamp").alias("timestamp"),
        text.alias("text"),
    )


def _fill_empty_file(spark: SparkSession, path: str) -> None:
    """Write a root element to the first part file if it is empty.

    Spark's first task writes a file even with no rows, and a zero-byte file is not valid XML.
    """
    for name in Location(spark, path).children()[:1]:
        part_file = Location(spark, f"{path}/{name}")
        if part_file.size() == 0:
            part_file.overwrite_text(f"<{ROOT_TAG}/>\n")


def write_export(
    revisions: DataFrame,
    output: str,
    overwrite: bool = False,
    revisions_per_element: int = REVISIONS_PER_ELEMENT,
) -> str:
    """Write the revisions as XML documents to ``<output>/export``, and return that path.

    Each ``(id, title)`` becomes one ``<page>`` with its deduplicated revisions sorted by id.
    Histories longer than ``revisions_per_element`` are hash-bucketed into several elements of up to
    roughly that size, so no task has to collect a full history. Null timestamps are omitted, null
    text is marked as deleted, and invalid XML characters are replaced with U+FFFD.
    """
    spark = revisions.sparkSession
    path = f"{output}/export"
    mode = resolve_save_mode(spark, output, overwrite)
    num_buckets = ceil(count_distinct("revision_id") / revisions_per_element).alias(
        "elements"
    )
    bucket_id = pmod(xxhash64("revision_id"), coalesce("elements", lit(1)))
    with temporarily(
        revisions.groupBy(*HISTORY_KEY).agg(num_buckets).filter("elements > 1")
    ) as long_histories:
        edits = repartition_if_small(revisions, "revision_id")
        pages = (
            skew_join(
                edits,
                long_histories,
                HISTORY_KEY,
                ["revision_id"],
                "left",
                sample_from=revisions,
            )
            .groupBy(*HISTORY_KEY, bucket_id.alias("element"))
            .agg(sort_array(collect_set(_revision_element())).alias("revision"))
            .select(_sanitize_xml_text("title").alias("title"), "id", "revision")
        )
        # Disable name validation, which rejects the colon in xml:space.
        pages.write.xml(
            path, rootTag=ROOT_TAG, rowTag="page", mode=mode, validateName=False
        )
    _fill_empty_file(spark, path)
    return path


def read_exported_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read the revisions written by `write_export`. A malformed page fails the job."""
    pages = parse_pages_in_full(
        read_export_files(spark, path), accepted=("ok", "no_title")
    )
    parse_error = raise_error(format_string("%s page in %s", "status", "file_name"))
    histories = pages.select(
        *HISTORY_KEY, coalesce("revision", parse_error).alias("revision")
    )
    return explode_revisions(histories).select(
        "revision_id", *HISTORY_KEY, "timestamp", "text"
    )
