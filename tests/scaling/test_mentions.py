"""Test that page text unchanged across years is scanned for title mentions only once."""

from linkstrata.operators.link_text import find_unlinked_mentions
from linkstrata.sources.tables import read_page_snapshots
from tests.compare import assert_same_rows
from tests.odd_wiki import snapshot_row, write_tables


def test_unchanged_text_is_matched_against_titles_of_each_year(
    spark, tmp_path, shuffle_joins, writes
):
    title_by_year = {2001: "Red Sea", 2002: "Blue Sea", 2003: "Elsewhere"}
    rows = [
        snapshot_row(1, "Atlas", year, ["red", "sea", "blue", "sea"])
        for year in title_by_year
    ]
    rows += [snapshot_row(2, title, year) for year, title in title_by_year.items()]
    snapshots = read_page_snapshots(spark, write_tables(tmp_path, page_snapshots=rows))
    expected = [(2001, 1, 2, "Red Sea", 1, 1), (2002, 1, 2, "Blue Sea", 1, 3)]
    assert_same_rows(find_unlinked_mentions(snapshots, []), expected)
    offset_shuffles = [
        columns for write in writes for columns in write.shuffles if "offset" in columns
    ]
    assert offset_shuffles and not any(
        "revision_year" in columns for columns in offset_shuffles
    )
