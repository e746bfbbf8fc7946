"""CLI tests using a four-page revision history with known scores and ranks."""

import pytest

from linkstrata.__main__ import main
from tests.compare import assert_same_rows
from tests.odd_wiki import page_xml

PAGES = [
    page_xml(
        1,
        "Italy",
        (10, "2001-03-01T09:00:00Z", "Italy is a country"),
        (11, "2001-03-01T18:00:00Z", "Italy has [[Rome]] and [[Milan]]"),
        (
            12,
            "2003-07-01T00:00:00Z",
            "[[Italy]] has [[Rome]] [[rome]] [[Milan|Turin]] [[Category:Europe]]",
        ),
    ),
    page_xml(
        2,
        "Rome",
        (20, "1999-12-31T23:59:59Z", "Rome is in [[Italy]] near [[Milan]]"),
        (21, "2019-01-01T00:00:00Z", "[[Turin]]"),
    ),
    page_xml(3, "Milan", (30, "2003-05-05T00:00:00Z", None)),
    page_xml(
        4,
        "Turin",
        (40, "2003-01-01T00:00:00Z", "Turin is in [[Italy]] not [[Atlantis]]"),
    ),
]


def test_snapshots_and_graph_commands_end_to_end(spark, tmp_path):
    (tmp_path / "export.xml").write_text(f"<mediawiki>{''.join(PAGES)}</mediawiki>")
    snapshot_args = ["snapshots", f"{tmp_path}/export.xml", f"{tmp_path}/history"]
    assert main([*snapshot_args, "--years", "1999", "2019"]) == 0
    with pytest.raises(FileExistsError):
        main(snapshot_args)
    assert main([*snapshot_args, "--overwrite"]) == 0
    assert main(["graph", f"{tmp_path}/history/snapshots", f"{tmp_path}/graph"]) == 0

    def read_csv(name):
        return spark.read.csv(f"{tmp_path}/graph/{name}", header=True, inferSchema=True)

    assert_same_rows(read_csv("links_per_year"), [(2001, 2), (2003, 7)])
    assert_same_rows(
        read_csv("links_per_page"), [(1, "Italy", 5), (2, "Rome", 3), (4, "Turin", 1)]
    )
    scores = (
        read_csv("edge_similarity")
        .filter("id = 1")
        .select("revision_year", "linked_page", "similarity")
    )
    expected_scores = [
        (2001, "Rome", 0.523205),
        (2003, "Rome", 0.480056),
        (2003, "rome", 0.480056),
    ]
    assert_same_rows(
        scores,
        [*expected_scores, (2003, "Milan", 0.0), (2003, "Turin", 0.196977)],
        1e-6,
    )
    ranks = {
        2001: [1.739130, 1.739130, 0.260870, 0.260870],
        2003: [1.336782, 0.943460, 1.060364, 0.659394],
    }
    expected_ranks = [
        (page + 1, year, rank)
        for year in ranks
        for page, rank in enumerate(ranks[year])
    ]
    assert_same_rows(read_csv("named_ranks").drop("name"), expected_ranks, 1e-3)


def test_rankings_command_fails_on_duplicate_titles(spark, tmp_path):
    (tmp_path / "export.xml").write_text("".join([*PAGES, page_xml(5, "ROME")]))
    assert main(["rankings", f"{tmp_path}/export.xml", f"{tmp_path}/output"]) == 1


def test_authors_command_reads_export_built_from_revisions(spark, tmp_path):
    (tmp_path / "export.xml").write_text("".join(PAGES))
    assert main(["revisions", f"{tmp_path}/export.xml", f"{tmp_path}/flat"]) == 0
    assert main(["export", f"{tmp_path}/flat/revisions", f"{tmp_path}/again"]) == 0
    assert main(["authors", f"{tmp_path}/again/export", f"{tmp_path}/report"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report/authorship").select(
            "id", "edits", "words"
        ),
        [(1, 3, 5), (2, 2, 1), (4, 1, 3)],
    )


def test_query_command(spark, odd_dir, tmp_path):
    assert (
        main(["query", "exports.duplicate_titles", odd_dir, f"{tmp_path}/result"]) == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), [("texts renamed", 2), ("new", 2)]
    )
