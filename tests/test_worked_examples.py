"""Query tests on small synthetic histories with hand-computed expected results."""

from datetime import datetime

from linkstrata.queries import graph, links, revisions
from tests.compare import assert_same_rows
from tests.odd_wiki import select_link_fields, snapshot_row, write_tables


def _write_page_revisions(data_dir, edits) -> str:
    """Write ``(page id, title, timestamp, text)`` edits, assigning revision IDs from 1."""
    rows = [
        (rev_id, *edit, datetime(2020, 1, 1))
        for rev_id, edit in enumerate(edits, start=1)
    ]
    return write_tables(data_dir, page_revisions=rows)


def _write_page_snapshots(data_dir, pages_by_year: dict[int, dict[int, str]]) -> str:
    """Write page and link snapshots from ``{year: {page id: "title link1 link2 ..."}}``."""
    rows = [
        snapshot_row(page_id, spec.split()[0], year, links=spec.split()[1:])
        for year, pages in pages_by_year.items()
        for page_id, spec in pages.items()
    ]
    return write_tables(
        data_dir, page_snapshots=rows, link_snapshots=select_link_fields(rows)
    )


def test_identity_reverts(spark, tmp_path):
    edits = [
        (1, "A", "2001-12-31T23:00:00Z", "good"),
        (1, "A", "2001-12-31T23:59:00Z", "bad"),
        (1, "A", "2001-12-31T23:59:30Z", None),
        (1, "A", "2002-01-01T00:00:00Z", ""),
        (1, "B", "2002-01-01T00:01:00Z", "good"),
        (1, "B", "2002-01-01T00:02:00Z", "good"),
        (1, "B", "2002-01-01T00:02:05Z", ""),
        (2, "C", "2002-01-01T00:03:00Z", "bad"),
    ]
    expected = [(5, 1, 1, 2, 120, True), (7, 1, 4, 2, 65, False)]
    assert_same_rows(
        revisions.identity_reverts(spark, _write_page_revisions(tmp_path, edits)),
        expected,
    )


def test_redirect_resolution(spark, tmp_path):
    pages = {
        "End": "An article.",
        "Near": "#REDIRECT [[ end#History|label]]",
        "Far": "#redirect[[NEAR]]",
        "Lost": "#REDIRECT [[Nowhere]]",
        "Self": "#REDIRECT [[Self]]",
        "Trap": "#REDIRECT [[Self]]",
    }
    edits = [
        (page_id, title, "2001-01-01T00:00:00Z", pages[title])
        for page_id, title in enumerate(pages)
    ]
    expected = [
        (1, "end", "resolved", 0, 1),
        (2, "near", "resolved", 0, 2),
        (3, "nowhere", "broken", None, None),
        (4, "self", "loop", None, None),
        (5, "self", "loop", None, None),
    ]
    assert_same_rows(
        revisions.redirect_resolution(spark, _write_page_revisions(tmp_path, edits)),
        expected,
    )


def test_revision_diffs(spark, tmp_path):
    edits = [
        (1, "A", "2001-01-02T00:00:00Z", "b  C, d a"),
        (1, "A", "2001-01-01T00:00:00Z", "a b c"),
        (1, "A", "2001-01-03T00:00:00Z", None),
        (1, "A", "never", "x"),
        (1, "B", "2001-01-04T00:00:00Z", ""),
        (2, "C", "2001-01-01T00:00:00Z", "a a"),
    ]
    expected = [
        (2, 1, None, 0, 3, 0),
        (1, 1, 2, 2, 2, 1),
        (5, 1, 1, 0, 0, 4),
        (6, 2, None, 0, 2, 0),
    ]
    assert_same_rows(
        revisions.revision_diffs(spark, _write_page_revisions(tmp_path, edits)),
        expected,
    )


def test_link_label_dictionary(spark, tmp_path, large_plans):
    pages = {
        "Rome": "[[rome|myself]] [[Milan|x| The City ]] [[|nameless]] [[Nowhere]]",
        "ROME": "[[ Rome #History]] [[Rome| ]]" + " [[Rome|the city]]" * 8,
        "Milan": "[[File:a|[[Rome|the city]]]]",
        "": None,
    }
    edits = [
        (page_id, title, "2001-01-01T00:00:00Z", pages[title])
        for page_id, title in enumerate(pages)
    ]
    edits += [(2, "Nowhere", "2000-01-01T00:00:00Z", "[[Rome|outdated]]")]
    expected = [
        ("the city", 2, 1, 1, 0.1),
        ("the city", 0, 9, 2, 0.9),
        ("rome", 0, 2, 1, 1.0),
    ]
    assert_same_rows(
        revisions.link_label_dictionary(spark, _write_page_revisions(tmp_path, edits)),
        expected,
    )


def test_unlinked_mentions(spark, tmp_path, large_plans):
    long_title = " ".join(f"w{n}" for n in range(300))
    rows = [
        snapshot_row(
            1,
            "Text",
            2001,
            ["text", "", "la", "la", "", "la", "land"],
            ["LA", " la la"],
        ),
        snapshot_row(2, "La", 2001, ["la", "la", "land of"]),
        snapshot_row(3, "The La!", 2001, ["Text", "x", *long_title.split()]),
        snapshot_row(4, "La La", 2001, long_title.split()[:-1]),
        snapshot_row(5, "La, the La Land", 2001, ["the"] + ["text"] * 40),
        snapshot_row(6, "The", 2001),
        snapshot_row(7, long_title, 2001),
        snapshot_row(8, "La La Land Of", 2001),
        snapshot_row(9, "Land", 2003, ["la"]),
    ]
    expected = [
        (1, 3, "The La!", 3, 2),
        (1, 4, "La La", 2, 2),
        (1, 5, "La, the La Land", 1, 3),
        (2, 3, "The La!", 2, 1),
        (2, 4, "La La", 1, 1),
        (3, 7, long_title, 1, 3),
        (5, 1, "Text", 40, 2),
    ]
    data_dir = write_tables(tmp_path, page_snapshots=rows, stop_words=[("the",)])
    assert_same_rows(
        links.unlinked_mentions(spark, data_dir), [(2001, *row) for row in expected]
    )


def test_link_lifespans(spark, tmp_path):
    pages_by_year = {
        2001: {1: "A B b", 2: "B"},
        2003: {1: "A B", 2: "B A"},
        2004: {1: "A B"},
        2005: {1: "A B", 2: "B"},
    }
    expected = [
        (1, 2, 2001, 2003, 2, False),
        (2, 1, 2003, 2003, 1, False),
        (1, 2, 2005, 2005, 1, True),
    ]
    assert_same_rows(
        links.link_lifespans(spark, _write_page_snapshots(tmp_path, pages_by_year)),
        expected,
    )


def test_cocited_pages(spark, tmp_path):
    pages = {
        1: "X Y",
        2: "Y",
        3: "Z",
        4: "P X Y Z",
        5: "Q X x Y Z",
        6: "R X Y",
        7: "S X Z",
    }
    expected = [(2001, 1, 2, 3, 3 / 5, True), (2001, 1, 3, 3, 3 / 4, False)]
    assert_same_rows(
        graph.cocited_pages(spark, _write_page_snapshots(tmp_path, {2001: pages})),
        expected,
    )


def test_broken_links(spark, tmp_path):
    pages_by_year = {
        2001: {1: "Index", 2: "Old", 3: "Gone", 4: "Reused"},
        2002: {1: "Index OLD Gone Reused Never", 2: "New", 4: "Moved", 5: "Reused"},
    }
    result_df = links.broken_links(
        spark, _write_page_snapshots(tmp_path, pages_by_year)
    )
    assert_same_rows(
        result_df.select(
            "revision_year", "id", "name", "former_id", "cause", "new_title"
        ),
        [(2002, 1, "old", 2, "renamed", "New"), (2002, 1, "gone", 3, "removed", None)],
    )


def test_captured_links_detects_retargeting(spark, tmp_path, large_plans):
    pages_by_year = {
        2001: {
            1: "Index reused Gone Case",
            2: "Reused",
            3: "Gone",
            4: "Case",
            7: "Mended Reused",
        },
        2003: {
            1: "Index REUSED Reused Gone Case",
            2: "Moved",
            4: "CASE",
            7: "Mended Moved",
        },
    }
    pages_by_year[2003] |= {5: "Reused", 6: "gone", 8: "Late Reused", 9: "REUSED"}
    expected = [("reused", 2003, 1, 2, 5, "Moved"), ("gone", 2003, 1, 3, 6, None)]
    assert_same_rows(
        links.captured_links(spark, _write_page_snapshots(tmp_path, pages_by_year)),
        expected,
    )
