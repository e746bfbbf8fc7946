"""The rank export does not materialize per-page rows during PageRank iterations."""

from linkstrata.graph.ranking import compute_yearly_ranks
from linkstrata.queries.graph_outputs import rank_text_export
from linkstrata.runtime.scratch import materialize
from linkstrata.sources.tables import read_page_snapshots
from tests import brute_force
from tests.compare import assert_same_rows
from tests.scaling.wiki import PAGES, YEARS, write_edited_wiki


def test_edges_are_the_only_large_write(spark, tmp_path, writes):
    data_dir = write_edited_wiki(tmp_path)
    by_year = brute_force.yearly_ranks(brute_force.graphs(data_dir))
    expected = [
        (page, year, rank) for year in by_year for page, rank in by_year[year].items()
    ]
    assert_same_rows(rank_text_export(spark, data_dir), expected, 1e-3)
    assert sum(write.rows >= PAGES for write in writes) == 1


def test_pages_are_not_shuffled_once_per_year(spark, tmp_path, shuffle_joins, writes):
    materialize(
        compute_yearly_ranks(read_page_snapshots(spark, write_edited_wiki(tmp_path)))
    )
    assert writes[-1].rows == PAGES * len(YEARS)
    assert {"id"} in writes[-1].shuffles and {"id", "revision_year"} not in writes[
        -1
    ].shuffles
