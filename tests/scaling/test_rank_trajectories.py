"""The rank trajectories query does not materialize per-page rows during PageRank iterations."""

from collections import Counter

from pyspark.sql.functions import array, explode

from linkstrata.operators.links import resolve_multi_year_edges, resolve_edges
from linkstrata.queries.graph import rank_trajectories
from tests import brute_force
from tests.compare import assert_same_rows
from tests.scaling.wiki import (
    LINKS_PER_PAGE,
    PAGES,
    YEARS,
    make_dirty_snapshots,
    write_edited_wiki,
)


def test_edges_are_the_only_large_write(spark, tmp_path, writes):
    data_dir = write_edited_wiki(tmp_path)
    ranks = brute_force.yearly_ranks(brute_force.graphs(data_dir))[YEARS[-1]]
    actual = rank_trajectories(spark, data_dir).select(
        "id", "ranked_years", "last_rank"
    )
    assert_same_rows(
        actual, [(page, len(YEARS), rank) for page, rank in ranks.items()], 1e-3
    )
    assert sum(write.rows >= PAGES for write in writes) == 1


def test_links_are_resolved_once_across_years(spark, tmp_path, writes):
    assert rank_trajectories(spark, write_edited_wiki(tmp_path)).count() == PAGES
    assert max(write.rows for write in writes) == PAGES * LINKS_PER_PAGE


def test_exploded_multi_year_edges_match_yearly_edges(spark):
    snapshots = make_dirty_snapshots(spark)
    yearly = resolve_edges(snapshots)
    multi_year = resolve_multi_year_edges(
        snapshots.withColumn("years", array("revision_year"))
    )
    actual = multi_year.withColumn("revision_year", explode("years")).select(
        *yearly.columns
    )
    assert Counter(actual.collect()) == Counter(yearly.collect()) != Counter()
