"""Tests for reading XML exports and running the snapshot and graph jobs end to end."""

from collections import Counter, defaultdict
from statistics import fmean
from xml.etree import ElementTree

import pytest

from linkstrata.plans.graph_job import run_both_jobs, run_graph_job
from linkstrata.plans.snapshot_job import read_snapshots, run_snapshot_job
from linkstrata.queries import exports, graph_outputs, streams
from linkstrata.sources.dump import parse_pages, read_export_files
from linkstrata.sources.tables import (
    SCHEMAS,
    read_page_snapshots,
    read_stop_words,
    read_table,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_wiki import page_xml, write_tables

RANK_TOLERANCE = 2e-3
GRAPH_OUTPUTS = {
    "edge_similarity",
    "links_per_year",
    "links_per_page",
    "links_per_page_year",
    "graph_store",
    "graph_text",
    "ranks",
    "named_ranks",
}


def test_scan_assigns_status_and_quarantines_invalid_records(spark, data_dir, tmp_path):
    pages = brute_force.parsed_export(data_dir)
    assert_same_rows(
        exports.xml_page_scan(spark, data_dir, str(tmp_path)),
        [
            (
                p.record_id,
                p.status,
                p.id,
                p.title,
                len(p.revisions) if p.status == "ok" else None,
            )
            for p in pages
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            (p.record_id, p.file_name, p.status, p.page_xml)
            for p in pages
            if p.status != "ok"
        ],
    )


def test_flattened_revisions_preserve_text(spark, data_dir):
    expected = {
        (page.record_id, revision_id, page.id, page.title, timestamp, text)
        for page in brute_force.parsed_export(data_dir)
        for revision_id, timestamp, text in page.revisions or []
    }
    assert_same_rows(exports.dump_to_revisions(spark, data_dir), expected)


def test_title_uniqueness_is_checked_per_export(spark, data_dir):
    def build_expected_row(source, pages):
        counts = Counter(page.title.lower() for page in pages if page.title is not None)
        duplicates = [count for count in counts.values() if count > 1]
        return source, counts.total(), len(duplicates), sum(duplicates), not duplicates

    expected = [
        build_expected_row("dump_pages", brute_force.parsed_export(data_dir)),
        build_expected_row(
            "history_updates", brute_force.read(data_dir, "history_updates")
        ),
    ]
    assert_same_rows(exports.unique_title_gate(spark, data_dir), expected)


def test_streamed_export_counts_match_written_rows(spark, data_dir, tmp_path):
    counts_by_file = defaultdict(Counter)
    for page in brute_force.parsed_export(data_dir):
        counts_by_file[page.file_name].update(
            {page.status == "ok": 1, "revisions": len(page.revisions or [])}
        )
    assert_same_rows(
        streams.stream_dump_files(spark, data_dir, str(tmp_path)),
        [
            (name, counts[True], counts[False], counts["revisions"])
            for name, counts in counts_by_file.items()
        ],
    )
    totals = sum(counts_by_file.values(), Counter())
    assert spark.read.parquet(f"{tmp_path}/revisions").count() == totals["revisions"]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == totals[False]


def test_single_export_file_is_split_across_partitions(spark, tmp_path):
    pages = [
        page_xml(i, f"Page {i}", (i, "2001-01-01T00:00:00Z", "</page> " * 50))
        for i in range(200)
    ]
    (tmp_path / "export.xml").write_text(
        f"<mediawiki><siteinfo />\n{''.join(pages)}\n</mediawiki>"
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        records = read_export_files(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() > 10
        parsed = parse_pages(records).select("file_name", "status", "id")
        assert_same_rows(parsed, [("export.xml", "ok", i) for i in range(200)])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_malformed_page_does_not_affect_other_pages(spark, tmp_path):
    revisions = [(i, "2001-01-01T00:00:00Z", "text") for i in range(3)]
    pages = [page_xml(i, f"Page {i}", *revisions) for i in range(8)]
    # Simulate corruption: a missing closing tag, a missing opening tag, and a truncated file.
    pages[1] = pages[1].removesuffix("</page>")
    pages[3] = pages[3].removeprefix("<page>")
    pages[5] = pages[5].replace("<page>", '<page lang="en">')
    pages[7] = "".join(pages[7].partition("</revision>")[:2])
    (tmp_path / "export.xml").write_text("<mediawiki>\n" + "\n".join(pages))
    parsed = parse_pages(read_export_files(spark, str(tmp_path)))
    assert_same_rows(
        parsed.selectExpr("status", "id", "array_size(revision)"),
        [("ok", i, 3) for i in (0, 2, 4, 5, 6)] + [("malformed", None, None)] * 3,
    )


def test_xml_tags_are_case_sensitive(spark):
    cases = {
        "<page><title>A</title><id>1</id><ID>9</ID><Revision/></page>": (
            "ok",
            1,
            "A",
            [],
        ),
        "<page><title><![CDATA[<ID>]]></title><id>2</id></page>": ("ok", 2, "<ID>", []),
        "<page><TITLE>A</TITLE><ID>9</ID></page>": ("bad_id", None, None, None),
        "<page><Title>A</Title><id>3</id></page>": ("no_title", None, None, None),
        "<page><title>A</title><id>4</ID></page>": ("malformed", None, None, None),
    }
    records = spark.createDataFrame(
        [(0, "file", xml) for xml in cases], SCHEMAS["dump_pages"]
    )
    assert_same_rows(
        parse_pages(records).select("status", "id", "title", "revision"), cases.values()
    )


def test_failed_title_check_marks_earlier_snapshots_as_outdated(spark, tmp_path):
    def run_job(*titles: str) -> None:
        revision = (1, "2001-01-01T00:00:00Z", "text")
        rows = [
            (n, "file", page_xml(n, title, revision)) for n, title in enumerate(titles)
        ]
        run_snapshot_job(
            spark.createDataFrame(rows, SCHEMAS["dump_pages"]),
            ["a"],
            str(tmp_path),
            True,
        )

    run_job("Rome")
    run_job("Rome", "ROME")
    with pytest.raises(ValueError, match="outdated"):
        read_snapshots(spark, f"{tmp_path}/snapshots")
    run_job("Rome", "Paris")
    assert read_snapshots(spark, f"{tmp_path}/snapshots").count() == 2


def test_snapshot_job(spark, data_dir, tmp_path):
    rows = brute_force.build_snapshots_from_export(data_dir)
    expected = [
        (r.id, r.title, r.revision_year, r.revision_id, r.revision_date)
        + (
            len(r.tokens),
            len(r.token_clean),
            len(r.term_counts),
            "|".join(r.connected_pages),
        )
        for r in rows
    ]
    assert_same_rows(exports.build_snapshots(spark, data_dir, str(tmp_path)), expected)
    partition_dirs = {
        path.name for path in (tmp_path / "snapshots").iterdir() if path.is_dir()
    }
    assert partition_dirs == {f"revision_year={row.revision_year}" for row in rows}
    with pytest.raises(FileExistsError):
        exports.build_snapshots(spark, data_dir, str(tmp_path))


def test_duplicate_titles_abort_both_jobs_after_writing_report(spark, tmp_path):
    revision = (1, "2001-01-01T00:00:00Z", "[[Rome]]")
    records = [
        (i, "export.xml", page_xml(i, title, revision))
        for i, title in enumerate(["Rome", "ROME"])
    ]
    output = tmp_path / "output"
    data_dir = write_tables(tmp_path, dump_pages=records)
    assert exports.dump_to_rankings(spark, data_dir, str(output)).count() == 0
    assert (
        "".join(
            part.read_text() for part in output.glob("history/duplicate_titles/*.csv")
        )
        == "rome,2\n"
    )
    assert (
        not (output / "history/snapshots").exists() and not (output / "graph").exists()
    )


def _expected_rankings(rows: list) -> list[tuple]:
    graphs = brute_force.by_year(rows)
    names = {(row.id, row.title.lower()) for row in rows}
    expected = []
    for year, ranks in brute_force.yearly_ranks(graphs).items():
        outgoing_scores = defaultdict(list)
        for src, dst in graphs[year].edges:
            outgoing_scores[src].append(graphs[year].scores(src, dst)[3])
        for page, name in names:
            non_null_scores = [
                score for score in outgoing_scores[page] if score is not None
            ]
            expected.append(
                (
                    page,
                    name,
                    year,
                    ranks[page],
                    len(outgoing_scores[page]),
                    fmean(non_null_scores) if non_null_scores else None,
                )
            )
    return expected


def test_both_jobs_end_to_end(spark, supplied_dir, tmp_path):
    expected = _expected_rankings(brute_force.build_snapshots_from_export(supplied_dir))
    assert_same_rows(
        exports.dump_to_rankings(spark, supplied_dir, str(tmp_path)),
        expected,
        RANK_TOLERANCE,
    )
    assert {path.name for path in (tmp_path / "graph").iterdir()} == GRAPH_OUTPUTS


def test_vocabulary_size_only_affects_cosine_similarity(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "dump_pages")
    stop_words = read_stop_words(spark, odd_dir)
    _, graph = run_both_jobs(records, stop_words, str(tmp_path), vocabulary_size=2)
    expected = _expected_rankings(
        brute_force.build_snapshots_from_export(odd_dir, vocabulary_size=2)
    )
    assert_same_rows(graph.rankings(), expected, RANK_TOLERANCE)


def test_graph_job_ranks_every_page_under_each_of_its_names(spark, data_dir, tmp_path):
    graphs = brute_force.graphs(data_dir)
    names = {
        (row.id, row.title.lower())
        for graph in graphs.values()
        for row in graph.pages.values()
    }
    expected = [
        (page, name, year, ranks[page])
        for year, ranks in brute_force.yearly_ranks(graphs).items()
        for page, name in names
    ]
    assert_same_rows(
        graph_outputs.build_link_graph(spark, data_dir, str(tmp_path)),
        expected,
        RANK_TOLERANCE,
    )
    assert len(list(tmp_path.glob("ranks/revision_year=*"))) == sum(
        bool(graph.edges) for graph in graphs.values()
    )
    with pytest.raises(FileExistsError):
        run_graph_job(read_page_snapshots(spark, data_dir), str(tmp_path))


def test_rank_text_export_round_trips(spark, odd_dir):
    ranks = brute_force.yearly_ranks(brute_force.graphs(odd_dir))
    expected = [
        (page, year, rank) for year in ranks for page, rank in ranks[year].items()
    ]
    assert_same_rows(
        graph_outputs.rank_text_export(spark, odd_dir), expected, RANK_TOLERANCE
    )


def test_gexf_part_files_concatenate_into_one_document(spark, odd_dir, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        graph_outputs.gexf_export(spark, odd_dir, f"{tmp_path}/gexf")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(tmp_path.glob("gexf/part-*"))
    assert len(parts) > 1
    ((nodes, edges),) = ElementTree.fromstring(
        b"".join(part.read_bytes() for part in parts)
    )
    graphs = brute_force.graphs(odd_dir).values()
    names = {
        row.id: row.title.lower() for graph in graphs for row in graph.pages.values()
    }
    assert {int(node.get("id")): node.get("label") for node in nodes} == names
    assert len(edges) == sum(len(graph.edges) for graph in graphs)
