"""Check that jobs that update stored tables are idempotent and preserve committed output."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error

from linkstrata.operators.history import YearRange
from linkstrata.plans import history_updates
from linkstrata.plans.graph_updates import StoredGraph
from linkstrata.plans.resumable_build import ResumableBuild
from linkstrata.queries import (
    graph_outputs,
    graph_outputs_sql,
    links_sql,
    revisions,
    revisions_sql,
    streams_sql,
)
from linkstrata.sources import keyed_table
from linkstrata.sources.reports import write_by_year
from linkstrata.sources.tables import SCHEMAS, read_page_revisions, read_page_snapshots
from linkstrata.streaming.activity import DailyEdits, EditBursts
from linkstrata.streaming.ingest import RevisionIngest
from linkstrata.streaming.page_state import BacklinkCounts
from tests.compare import assert_matches_sql, assert_same_rows, to_row_tuples, run_sql


def _list_parquet_files(directory: Path, pattern: str = "**") -> set[Path]:
    return set(directory.glob(f"{pattern}/*.parquet"))


def test_resumed_build_skips_complete_years_and_overwrites_partial_years(
    spark, odd_dir, tmp_path
):
    build = ResumableBuild(spark, str(tmp_path))
    revisions_df = read_page_revisions(spark, odd_dir)
    build.run(revisions_df, YearRange(last=2009))
    committed_files = _list_parquet_files(tmp_path)
    # Simulate uncommitted rows left by a crash.
    write_by_year(
        build.read().withColumn("revision_year", lit(2010)), build.path, "append"
    )
    assert build.read().filter("revision_year = 2010").count() == 0

    assert min(build.run(revisions_df)) == 2010
    assert_matches_sql(
        build.read().drop("run_number"), streams_sql.STREAM_YEARLY_SNAPSHOTS, odd_dir
    )
    runs_df = build.read().select(col("revision_year") > 2009, "run_number").distinct()
    assert_same_rows(runs_df, [(False, 1), (True, 2)])
    all_files = _list_parquet_files(tmp_path)
    assert committed_files < all_files
    assert build.run(revisions_df) == [] and _list_parquet_files(tmp_path) == all_files


def test_revision_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = to_row_tuples(
        revisions.revision_upsert(spark, odd_dir, str(tmp_path))
    )
    files = _list_parquet_files(tmp_path)
    second_run_df = revisions.revision_upsert(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        second_run_df, [(*row[:-1], "unchanged") for row in first_run_rows]
    )
    assert _list_parquet_files(tmp_path) == files


def test_failed_build_preserves_completed_years(spark, odd_dir, tmp_path):
    class FailingBuild(ResumableBuild):
        def write_year(self, year, df):
            error_expr = raise_error(lit("failure made up for the test")).cast("string")
            super().write_year(
                year, df.withColumn("title", error_expr) if year == 2010 else df
            )

    build = FailingBuild(spark, str(tmp_path))
    with pytest.raises(Exception, match="made up for the test"):
        build.run(read_page_revisions(spark, odd_dir))
    sql = f"SELECT * FROM ({streams_sql.STREAM_YEARLY_SNAPSHOTS}) WHERE revision_year < 2010"
    assert_matches_sql(build.read().drop("run_number"), sql, odd_dir)


def test_snapshot_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = revisions.snapshot_refresh(spark, odd_dir, str(tmp_path))
    assert_matches_sql(first_run_df, revisions_sql.SNAPSHOT_REFRESH, odd_dir)
    files = _list_parquet_files(tmp_path)
    expected = [(*row[:-1], "unchanged") for row in to_row_tuples(first_run_df)]
    assert_same_rows(
        revisions.snapshot_refresh(spark, odd_dir, str(tmp_path)), expected
    )
    assert _list_parquet_files(tmp_path) == files


def test_successive_exports_merge_incrementally(spark, tmp_path):
    def make_export(*entries):
        structs = [
            (rev_id, f"{year}-05-05T00:00:00Z", (text,))
            for rev_id, year, text in entries
        ]
        return spark.createDataFrame([(1, "Rome", structs)], SCHEMAS["history_updates"])

    path = f"{tmp_path}/states"
    table = history_updates.revision_table(spark, f"{tmp_path}/table")
    history_updates.merge_export(table, make_export((1, 2001, "a"), (2, 2003, "bb")))
    history_updates.write_page_states(table.read(), path)
    history_updates.refresh_page_states(path, table, make_export((3, 2001, "ccc")))
    history_updates.refresh_page_states(
        path, table, make_export((4, 2005, "dddd"), (2, 2003, None))
    )
    states_df = history_updates.read_page_states(spark, path)
    assert_same_rows(
        states_df.select("revision_year", "revision_id", "text_chars"),
        [(2001, 3, 3), (2003, 2, None), (2005, 4, 4)],
    )


def test_graph_append_year_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        result_df = graph_outputs.graph_append_year(spark, odd_dir, str(tmp_path))
        assert_matches_sql(result_df, graph_outputs_sql.GRAPH_APPEND_YEAR, odd_dir)


def test_add_years_preserves_existing_years_and_does_not_double_count(
    spark, odd_dir, tmp_path
):
    graph = StoredGraph(spark, str(tmp_path))
    snapshots_df = read_page_snapshots(spark, odd_dir)
    graph.add_years(snapshots_df.filter("revision_year < 2018"))
    existing_files = _list_parquet_files(tmp_path)
    assert graph.add_years(snapshots_df) == [2018]
    # Delete the completion marker to simulate a crash just before the commit.
    (tmp_path / "added_years/2018").unlink()
    assert graph.add_years(snapshots_df) == [2018]
    assert graph.add_years(snapshots_df) == []
    assert existing_files < _list_parquet_files(tmp_path)
    assert_same_rows(graph.totals(), run_sql(links_sql.LINKS_PER_PAGE, odd_dir))


def test_graph_store_loads_are_idempotent(spark, odd_dir, tmp_path):
    edges = to_row_tuples(
        graph_outputs.graph_store_edge_load(spark, odd_dir, str(tmp_path))
    )
    assert_same_rows(
        graph_outputs.graph_store_edge_load(spark, odd_dir, str(tmp_path)), edges
    )
    nodes = to_row_tuples(
        graph_outputs.graph_store_node_upsert(spark, odd_dir, str(tmp_path))
    )
    assert "created" in {node[-1] for node in nodes}
    assert_same_rows(
        graph_outputs.graph_store_node_upsert(spark, odd_dir, str(tmp_path)),
        [(*node[:-1], node[-1].replace("created", "matched")) for node in nodes],
    )


@pytest.mark.parametrize(
    ("job_type", "arguments", "sql"),
    [
        pytest.param(
            BacklinkCounts, (), streams_sql.STREAM_BACKLINK_COUNTS, id="backlinks"
        ),
        pytest.param(EditBursts, (), streams_sql.STREAM_EDIT_BURSTS, id="bursts"),
        pytest.param(DailyEdits, (), streams_sql.STREAM_DAILY_EDITS, id="days"),
        pytest.param(
            RevisionIngest,
            (["the", "a"],),
            streams_sql.STREAM_REVISION_INGEST,
            id="ingest",
        ),
    ],
)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, odd_dir, tmp_path, monkeypatch, job_type, arguments, sql
):
    monkeypatch.setattr(keyed_table, "IDS_PER_PART", 16)

    class CrashingJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("crash made up for the test")

    revisions_df = read_page_revisions(spark, odd_dir)
    revisions_df.repartition(3).write.parquet(f"{tmp_path}/landing")
    stream_df = (
        spark.readStream.schema(revisions_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/landing")
    )
    with pytest.raises(StreamingQueryException):
        CrashingJob(spark, f"{tmp_path}/job", *arguments).catch_up(stream_df)
    job = job_type(spark, f"{tmp_path}/job", *arguments)
    job.catch_up(stream_df)
    assert_matches_sql(job.result(), sql, odd_dir)
