"""XML history exports: one ``<page>`` element per record, with all its revisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_xml,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

# Each record is parsed inside an envelope that ends with a sentinel element. The sentinel confirms
# that the parser read the whole record, and the array shows whether it held exactly one page. IDs
# are read as strings to distinguish an invalid ID from malformed XML.
ENVELOPE_SCHEMA = (
    "page array<struct<id: string, title: string, "
    "revision: array<struct<id: string, timestamp: string, text: string{more}>>>>, "
    "complete string, unreadable string"
)
CONTRIBUTOR_FIELD = ", contributor: struct<username: string, ip: string>"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}
XML_DECLARATION = r"\A﻿?(<\?xml\s[^>]*\?>)?"
SPACE_AND_COMMENTS = r"\s*+(?><!--(?s:.*?)-->\s*+)*+"
PAGE_START = rf"\A{SPACE_AND_COMMENTS}<page[\s/>]"
PAGE_END = rf"(</page\s*+>|<page(\s[^<>]*)?/>){SPACE_AND_COMMENTS}\z"
INTEGER = r"\A\s*[+-]?\d+\s*\z"
RECORD_BOUNDARY = r"(?<=</page>)|(?=<page[\s/])"
PAGE_CONTENT = r"</?(page|title|ns|id|revision)[\s/>]|\A\s*+<\w*+\z"
# Spark's parser matches tag names case-insensitively. A tag that differs from a known one only by
# case is masked by doubling its name. CDATA sections are matched first, so they stay unchanged.
CDATA = r"!\[CDATA\[(?s:.*?)\]\]>"
KNOWN_TAG = (
    r"(?:page|id|title|revision|timestamp|text|contributor|username|ip)(?=[\s/>])"
)
MISCASED_TAG = rf"<(?:({CDATA})|(/?)(?!{KNOWN_TAG})((?i){KNOWN_TAG}))"
# Text elements marked as deleted are masked the same way, to distinguish them from empty ones.
UNPARSED = rf"{CDATA}|!--(?s:.*?)-->"
ATTRIBUTE = r"""(?:\s++[^\s=<>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))"""
DELETED_TEXT = (
    rf"<(?:({UNPARSED})|(text)(?={ATTRIBUTE}*?\s++deleted\s*+=)({ATTRIBUTE}++\s*+)"
    rf"(?:(?=/>)|(>(?:[^<]++|<(?:{UNPARSED}))*+</)(text)))"
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Split export files into ``(record_id, file_name, page_xml)`` records.

    The opening page tag is the line separator, so a large file can be read in parallel. A record
    ends at its closing tag or at the next page, whichever comes first. Closing tags are never
    added, so an unclosed or truncated page is malformed without affecting other records. Record IDs
    are unique but not consecutive.
    """
    fragment = col("piece")
    opening_tag = when(col("place") == 0, "<page>").otherwise("")
    return (
        spark.read.text(path, lineSep="<page>")
        .select(
            "_metadata.file_name",
            posexplode(split("value", RECORD_BOUNDARY)).alias("place", "piece"),
        )
        .filter(fragment.rlike(PAGE_CONTENT))
        .select(
            monotonically_increasing_id().alias("record_id"),
            "file_name",
            concat(opening_tag, fragment).alias("page_xml"),
        )
    )


def _parse_id(raw: Column) -> Column:
    return when(raw.rlike(INTEGER), raw.try_cast("long"))


def _null_if_empty(raw: Column) -> Column:
    return when(raw != "", raw)


def _typed_revision(revision: Column) -> Column:
    return struct(
        _parse_id(revision["id"]).alias("id"),
        _null_if_empty(revision["timestamp"]).alias("timestamp"),
        struct(_null_if_empty(revision["text"]).alias("_value")).alias("text"),
    )


def _full_revision(revision: Column) -> Column:
    names = (
        _null_if_empty(revision["contributor"][field]) for field in ("username", "ip")
    )
    return struct(
        _parse_id(revision["id"]).alias("id"),
        revision["timestamp"].alias("timestamp"),
        struct(revision["text"].alias("_value")).alias("text"),
        coalesce(*names, lit("")).alias("contributor"),
    )


def _mask_miscased_tags(xml: Column) -> Column:
    return regexp_replace(xml, MISCASED_TAG, "<$1$2$3$3")


def _mask_deleted_texts(xml: Column) -> Column:
    return regexp_replace(_mask_miscased_tags(xml), DELETED_TEXT, "<$1$2$2$3$4$5$5")


def _status(xml: Column, envelope: Column, page: Column) -> Column:
    is_well_formed = (
        envelope["unreadable"].isNull()
        & envelope["complete"].isNotNull()
        & (size(envelope["page"]) == 1)
        & xml.rlike(PAGE_START)
        & xml.rlike(PAGE_END)
    )
    has_bad_rev_id = exists(
        page["revision"], lambda revision: _parse_id(revision["id"]).isNull()
    )
    return (
        when(~coalesce(is_well_formed, lit(False)), "malformed")
        .when(_parse_id(page["id"]).isNull() | has_bad_rev_id, "bad_id")
        .when(_null_if_empty(page["title"]).isNull(), "no_title")
        .otherwise("ok")
    )


def _parse(
    records: DataFrame,
    schema: str,
    mask: Callable[[Column], Column],
    parse_revision: Callable[[Column], Column],
    accepted: tuple[str, ...] = ("ok",),
) -> DataFrame:
    xml, envelope = col("xml"), col("envelope")
    wrapped = concat(
        lit("<record>"), mask(xml), lit("<complete>yes</complete></record>")
    )
    page = get(envelope["page"], 0)
    revisions = coalesce(transform(page["revision"], parse_revision), array())
    is_accepted = col("status").isin(*accepted)
    return (
        records.withColumn("xml", regexp_replace("page_xml", XML_DECLARATION, ""))
        # The explode blocks predicate pushdown, which would repeat the XML parse in later filters.
        .withColumn("envelope", explode(array(from_xml(wrapped, schema, XML_OPTIONS))))
        .withColumn("status", _status(xml, envelope, page))
        .select(
            "record_id",
            "file_name",
            "status",
            when(is_accepted, _parse_id(page["id"])).alias("id"),
            when(is_accepted, page["title"]).alias("title"),
            when(is_accepted, revisions).alias("revision"),
            when(~is_accepted, col("page_xml")).alias("page_xml"),
        )
    )


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse each record and assign a ``status``: ok, malformed, bad_id or no_title.

    Valid records get ``id``, ``title`` and a ``revision`` array; invalid ones keep ``page_xml``.
    """
    return _parse(
        records, ENVELOPE_SCHEMA.format(more=""), _mask_miscased_tags, _typed_revision
    )


def parse_pages_in_full(
    records: DataFrame, accepted: tuple[str, ...] = ("ok",)
) -> DataFrame:
    """Parse like `parse_pages`, adding each revision's ``contributor`` and preserving empty values.

    Text is null only if it is missing or marked as deleted. The contributor is the username,
    falling back to the IP address and then to an empty string. Records with any ``accepted`` status
    are treated as valid.
    """
    schema = ENVELOPE_SCHEMA.format(more=CONTRIBUTOR_FIELD)
    return _parse(records, schema, _mask_deleted_texts, _full_revision, accepted)


def accepted_pages(parsed: DataFrame) -> DataFrame:
    """Return the valid records as nested page histories."""
    return parsed.filter(col("status") == "ok").drop("status", "page_xml")


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the invalid records to quarantine, with their rejection reason and raw XML."""
    return parsed.filter(col("status") != "ok").drop("id", "title", "revision")
