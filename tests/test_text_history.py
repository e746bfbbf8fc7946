"""Check word diffs and authorship against pure Python. All usernames and IPs are fictitious."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from linkstrata.functions.diff import common_subsequence_length
from linkstrata.queries import exports, revisions
from tests.compare import assert_same_rows
from tests.odd_wiki import page_xml, write_tables

WORD_LISTS = st.lists(st.sampled_from("abcd"), max_size=40)


def _read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _words(text: str) -> list[str]:
    return re.sub(r"[^\w\s]", "", text.lower(), flags=re.ASCII).split()


def _parse_timestamp(raw: str | None) -> datetime | None:
    raw = (raw or "").strip(" ")
    try:
        return datetime.strptime(raw, "%Y-%m-%dT%H:%M:%SZ") if len(raw) == 20 else None
    except ValueError:
        return None


def _full_table_dp(old: list[str], new: list[str]) -> int:
    previous_row = [0] * (len(new) + 1)
    for word in old:
        row = [0]
        for j, other in enumerate(new):
            row.append(
                previous_row[j] + 1
                if word == other
                else max(previous_row[j + 1], row[j])
            )
        previous_row = row
    return previous_row[-1]


@given(WORD_LISTS, WORD_LISTS, st.integers(1, 50))
def test_lcs_length_is_exact_for_any_block_size(old, new, block_size):
    assert common_subsequence_length(old, new, block_size) == _full_table_dp(old, new)


def test_lcs_length_of_long_text_with_moved_section():
    words = [f"w{n}" for n in range(100_000)]
    assert common_subsequence_length(words, words[30_000:] + words[:30_000]) == 70_000


def test_revision_diffs_match_reference_lcs(spark, data_dir, shuffle_joins):
    histories = defaultdict(set)
    for row in _read_table_rows(data_dir, "page_revisions"):
        if (timestamp := _parse_timestamp(row["timestamp"])) and row[
            "text"
        ] is not None:
            histories[row["id"]].add((timestamp, row["revision_id"], row["text"]))
    expected = []
    for page, edits in histories.items():
        previous_id, old = None, []
        for _, revision_id, text in sorted(edits):
            new = _words(text)
            lcs = _full_table_dp(old, new)
            expected.append(
                (revision_id, page, previous_id, lcs, len(new) - lcs, len(old) - lcs)
            )
            previous_id, old = revision_id, new
    assert_same_rows(revisions.revision_diffs(spark, data_dir), expected)


def _expected_contributions(
    page: ElementTree.Element, stop_words: set[str]
) -> list[tuple]:
    edits = set()
    for revision in page.findall("revision"):
        timestamp, text = _parse_timestamp(
            revision.findtext("timestamp")
        ), revision.find("text")
        author = revision.findtext("contributor/username") or revision.findtext(
            "contributor/ip"
        )
        if timestamp and text is not None and "deleted" not in text.attrib:
            edits.add(
                (timestamp, int(revision.findtext("id")), author or "", text.text or "")
            )
    versions = [
        (author, Counter(word for word in _words(text) if word not in stop_words))
        for *_, author, text in sorted(edits)
    ]
    latest_counts = versions[-1][1] if versions else Counter()
    authored = Counter(
        next(author for author, counts in versions if counts[word] > k)
        for word in latest_counts
        for k in range(latest_counts[word])
    )
    page_id = int(page.findtext("id"))
    total = latest_counts.total()
    return [
        (
            author,
            page_id,
            edit_count,
            authored[author],
            authored[author] / total if total else None,
        )
        for author, edit_count in Counter(author for author, _ in versions).items()
    ]


def test_authorship_matches_reference_implementation(spark, data_dir):
    valid_df = exports.xml_page_scan(spark, data_dir).filter("status = 'ok'")
    valid_record_ids = {row.record_id for row in valid_df.collect()}
    stop_words = {row["word"] for row in _read_table_rows(data_dir, "stop_words")}
    expected = [
        (record["record_id"], *row)
        for record in _read_table_rows(data_dir, "dump_pages")
        if record["record_id"] in valid_record_ids
        for row in _expected_contributions(
            ElementTree.fromstring(record["page_xml"]), stop_words
        )
    ]
    assert_same_rows(exports.text_authorship(spark, data_dir), expected)


def test_restored_text_is_attributed_to_original_author(spark, tmp_path):
    edits = [
        ("<username> A&amp;B </username><id>5</id>", "<text>red the green</text>"),
        ("<username /><ip>192.0.2.1</ip>", '<text note=" deleted=no" bytes="0" />'),
        ("<username>Hidden</username>", '<text bytes="3" deleted="deleted" />'),
        ("<username>Hidden</username>", "<text deleted='deleted'>blue</text>"),
        ("<username>Absent</username>", ""),
        ("<USERNAME>Other tag</USERNAME>", "<text>Red green</text>"),
        (
            "<username>007</username>",
            '<text>red red blue<![CDATA[ <text deleted=""/>]]></text>',
        ),
    ]
    elements = [
        f"<revision><id>{n}</id><timestamp>2001-01-01T00:00:00Z</timestamp>"
        f"<contributor>{contributor}</contributor>{text}</revision>"
        for n, (contributor, text) in enumerate(edits)
    ]
    xml = f"<page><title>T</title><id>9</id>{''.join(elements[::-1] + elements[:2])}</page>"
    data_dir = write_tables(
        tmp_path, dump_pages=[(1, "a.xml", xml)], stop_words=[("the",)]
    )
    expected = [(" A&B ", 1, 0.2), ("192.0.2.1", 0, 0.0), ("", 0, 0.0), ("007", 4, 0.8)]
    assert_same_rows(
        exports.text_authorship(spark, data_dir),
        [
            (1, author, 9, 1, word_count, share)
            for author, word_count, share in expected
        ],
    )


def test_missing_or_malformed_contributors_default_to_empty_name(spark, tmp_path):
    elements = [
        "",
        "<contributor />",
        '<contributor deleted="deleted" />',
        "<contributor> </contributor>",
        "<contributor>bare text</contributor>",
        "<contributor><other><username>Nested</username></other></contributor>",
        "<Contributor><username>Other tag</username></Contributor>",
    ]
    page = page_xml(9, "T", (1, "2001-01-01T00:00:00Z", "one two"))
    records = [
        (n, "a.xml", page.replace("<contributor><id>77</id></contributor>", element))
        for n, element in enumerate(elements)
    ]
    report_df = exports.text_authorship(
        spark, write_tables(tmp_path, dump_pages=records)
    )
    assert_same_rows(report_df, [(n, "", 9, 1, 2, 1.0) for n in range(len(elements))])
