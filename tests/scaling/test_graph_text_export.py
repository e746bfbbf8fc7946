"""Test that graph_text_export keeps shuffle bytes per edge low."""

from linkstrata.operators import large_pages, scoring
from linkstrata.queries.graph_outputs import graph_text_export
from linkstrata.queries.graph_outputs_sql import GRAPH_TEXT_EXPORT
from linkstrata.runtime.scratch import materialize
from tests.compare import assert_matches_sql
from tests.odd_wiki import snapshot_row, write_tables
from tests.scaling.test_packing import BYTES_PER_EDGE
from tests.scaling.wiki import EDGES, write_edited_wiki


def test_packed_profiles_stay_within_shuffle_budget(
    spark, tmp_path, shuffle_joins, shuffled_bytes
):
    data_dir = write_edited_wiki(tmp_path)
    assert_matches_sql(graph_text_export(spark, data_dir), GRAPH_TEXT_EXPORT, data_dir)
    assert shuffled_bytes() < BYTES_PER_EDGE * EDGES


def test_profiles_are_shuffled_once_despite_hub_skew(
    spark, tmp_path, shuffle_joins, monkeypatch
):
    plan_lines = []

    def record_plan_and_materialize(df):
        if "cosine_similarity" in df.columns:
            df.collect()
            plan_lines.extend(
                df._jdf.queryExecution().executedPlan().toString().splitlines()
            )
        return materialize(df)

    monkeypatch.setattr(scoring, "materialize", record_plan_and_materialize)
    monkeypatch.setattr(large_pages, "PAIRS_PER_SALT", 10)
    hub = snapshot_row(0, "Hub", 2001, ["x", "y", "z"], links=[])
    linking_pages = [
        snapshot_row(page, f"P{page}", 2001, ["x"], links=["Hub"])
        for page in range(1, 40)
    ]
    data_dir = write_tables(tmp_path, page_snapshots=[hub, *linking_pages])
    assert_matches_sql(graph_text_export(spark, data_dir), GRAPH_TEXT_EXPORT, data_dir)
    assert any(
        "ReusedExchange" in line and "term_counts" in line for line in plan_lines
    )
