"""Writing XML exports. The awkward and the corrupted texts are made up for the tests."""

from collections import Counter
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from linkstrata.plans.export_job import read_exported_revisions
from linkstrata.queries.exports import revisions_to_dump
from tests.compare import assert_same_rows
from tests.odd_wiki import EDGE_CASE_TITLES, page_xml, write_tables

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\r",
    " a\r\nb\tc\x85\u2028 \n",
    "\ufeff😀 &amp; &#13; ]]> <![CDATA[x]]> <!-- y -->",
    '</text></revision></page><page><text deleted="deleted" />',
    "007",
    "null",
    "<b>😀&\r\n" * 100_000,
]


def _round_trip_export(spark, tmp_path: Path, rows: list[tuple]):
    """Export the rows and return the re-read revisions and the pages parsed by ElementTree."""
    feed = [(*row, datetime(2020, 1, 1)) for row in rows]
    result = revisions_to_dump(
        spark, write_tables(tmp_path, page_revisions=feed), f"{tmp_path}/o"
    )
    files = sorted((tmp_path / "o/export").glob("[!._]*"))
    return result, [
        page for file in files for page in ElementTree.parse(file).getroot()
    ]


def test_edge_case_strings_round_trip(spark, tmp_path, shuffle_joins):
    rows = [
        (
            n,
            n % 3,
            EDGE_CASE_TITLES[n % len(EDGE_CASE_TITLES)],
            EDGE_CASE_STRINGS[n - 1],
            text,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    result, pages = _round_trip_export(spark, tmp_path, rows + rows[:4])
    assert_same_rows(result, rows)
    parsed_rows = [
        (
            int(revision.findtext("id")),
            int(page.findtext("id")),
            page.findtext("title"),
            revision.findtext("timestamp"),
            None if revision.find("text").get("deleted") else revision.findtext("text"),
        )
        for page in pages
        for revision in page.findall("revision")
    ]
    assert_same_rows(parsed_rows, rows)


def test_invalid_xml_characters_are_replaced(spark, tmp_path, shuffle_joins):
    result, _ = _round_trip_export(
        spark, tmp_path, [(1, 1, "a\x00", "\x0b", "\x1f\ufffe\uffff.")]
    )
    assert_same_rows(result, [(1, 1, "a\ufffd", "\ufffd", "\ufffd\ufffd\ufffd.")])


def test_empty_feed_writes_no_malformed_files(spark, tmp_path):
    result, pages = _round_trip_export(spark, tmp_path, [])
    assert result.collect() == pages == []


def test_only_long_histories_are_split_across_page_elements(spark, tmp_path):
    revision_counts = {"Whole": 1000, "whole": 1, "Long": 2500}
    titles = [title for title, count in revision_counts.items() for _ in range(count)]
    rows = [(-n, 1, title, None, "x") for n, title in enumerate(titles)]
    result, pages = _round_trip_export(spark, tmp_path, rows * 2)
    assert_same_rows(result, rows)
    assert Counter(page.findtext("title") for page in pages) == {
        "Whole": 1,
        "whole": 1,
        "Long": 3,
    }
    for page in pages:
        ids = [int(element.text) for element in page.findall("revision/id")]
        assert ids == sorted(ids)


def test_read_raises_on_malformed_page(spark, tmp_path):
    (tmp_path / "cut.xml").write_text(page_xml(1, "Cut", (1, None, "text"))[:-20])
    with pytest.raises(Exception, match="malformed page in cut.xml"):
        read_exported_revisions(spark, str(tmp_path)).collect()
