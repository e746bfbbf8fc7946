"""Edges are scored and materialized once for all years in which their pages are unchanged."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_compact, col

from linkstrata.operators.links import resolve_edges
from linkstrata.operators.scoring import PROFILE, score_edges, with_profile, with_scores
from linkstrata.queries.similarity_sql import EDGE_SIMILARITY
from linkstrata.sources.tables import read_page_snapshots
from tests.compare import assert_matches_sql
from tests.odd_wiki import snapshot_row, write_tables
from tests.scaling.wiki import make_dirty_snapshots


def test_unchanged_years_add_no_materialized_rows(spark, tmp_path, writes):
    rows = []
    for year in range(2001, 2019):
        rows.append(
            snapshot_row(
                1, "A", year, ["x", "y" if year % 2 else "z"], links=["B", "b"]
            )
        )
        rows.append(
            snapshot_row(2, "B" if year < 2010 else "C", year, ["x", "y"], links=["A"])
        )
    data_dir = write_tables(tmp_path, page_snapshots=rows)
    assert_matches_sql(
        score_edges(read_page_snapshots(spark, data_dir)), EDGE_SIMILARITY, data_dir
    )
    assert max(write.rows for write in writes) <= 8


# The large-page code path joins on array elements, so it never counts a null link as shared.
@pytest.mark.parametrize(("large_above", "links"), [(6, array_compact), (100, col)])
def test_dirty_snapshot_scores_match_per_year_scoring(spark, large_above, links):
    snapshots = make_dirty_snapshots(spark).withColumn(
        "connected_pages", links("connected_pages")
    )
    actual = score_edges(snapshots, large_above=large_above)
    expected = with_scores(resolve_edges(with_profile(snapshots), *PROFILE)).select(
        *actual.columns
    )
    assert Counter(actual.collect()) == Counter(expected.collect()) != Counter()
