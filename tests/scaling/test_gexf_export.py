"""Test that gexf_export keeps shuffle bytes per edge low."""

from linkstrata.queries.graph_outputs import gexf_export
from linkstrata.queries.graph_outputs_sql import GEXF_EXPORT
from tests.compare import assert_matches_sql
from tests.scaling.test_packing import BYTES_PER_EDGE
from tests.scaling.wiki import EDGES, write_edited_wiki


def test_packed_profiles_stay_within_shuffle_budget(
    spark, tmp_path, shuffle_joins, shuffled_bytes
):
    data_dir = write_edited_wiki(tmp_path)
    assert_matches_sql(gexf_export(spark, data_dir), GEXF_EXPORT, data_dir)
    assert shuffled_bytes() < BYTES_PER_EDGE * EDGES


def test_edges_are_scored_without_title_columns(spark, tmp_path, writes):
    data_dir = write_edited_wiki(tmp_path)
    assert_matches_sql(gexf_export(spark, data_dir), GEXF_EXPORT, data_dir)
    edge_columns = [write.columns for write in writes if "id_linked" in write.columns]
    assert edge_columns and not set.union(*edge_columns) & {
        "linked_page",
        "title",
        "title_linked",
    }
