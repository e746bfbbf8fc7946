"""Test that graph_append_year keeps shuffle bytes per edge low."""

from linkstrata.queries.graph_outputs import graph_append_year
from linkstrata.queries.graph_outputs_sql import GRAPH_APPEND_YEAR
from tests.compare import assert_matches_sql
from tests.scaling.test_packing import BYTES_PER_EDGE
from tests.scaling.wiki import EDGES, LINKS_PER_PAGE, PAGES, write_edited_wiki


def test_packed_profiles_stay_within_shuffle_budget(
    spark, tmp_path, shuffle_joins, shuffled_bytes
):
    data_dir = write_edited_wiki(tmp_path)
    assert_matches_sql(graph_append_year(spark, data_dir), GRAPH_APPEND_YEAR, data_dir)
    assert shuffled_bytes() < BYTES_PER_EDGE * EDGES


def test_links_are_resolved_once_across_page_revisions(spark, tmp_path, writes):
    data_dir = write_edited_wiki(tmp_path)
    assert_matches_sql(graph_append_year(spark, data_dir), GRAPH_APPEND_YEAR, data_dir)
    edge_writes = [write for write in writes if "id_linked" in write.columns]
    unscored_row_counts = [
        write.rows for write in edge_writes if "cosine_similarity" not in write.columns
    ]
    assert unscored_row_counts == [PAGES * LINKS_PER_PAGE] * 2
