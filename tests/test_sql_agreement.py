"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

import importlib

import pytest

from linkstrata.operators.scoring import score_edges
from linkstrata.queries.similarity_sql import EDGE_SIMILARITY
from linkstrata.sources.tables import read_page_snapshots
from tests.compare import assert_matches_sql

MODULES = (
    "exports",
    "revisions",
    "text",
    "links",
    "similarity",
    "graph_outputs",
    "graph",
    "streams",
)


def _generate_cases():
    for module in MODULES:
        statements = vars(importlib.import_module(f"linkstrata.queries.{module}_sql"))
        for name, query in vars(
            importlib.import_module(f"linkstrata.queries.{module}")
        ).items():
            if callable(query) and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


CASES = list(_generate_cases())
SKEW_PRONE = {
    "broken_links",
    "cocited_pages",
    "edge_similarity",
    "link_lifespans",
    "link_resolve",
    "link_suggestions",
    "page_degrees",
    "page_keywords",
    "page_triangles",
    "redirect_resolution",
    "revisions_to_dump",
    "snapshot_refresh",
    "sql_similarity_functions",
    "term_vectors",
}


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_large_page_threshold_does_not_change_scores(spark, odd_dir):
    scored_df = score_edges(read_page_snapshots(spark, odd_dir), large_above=6)
    assert_matches_sql(scored_df, EDGE_SIMILARITY, odd_dir)


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in CASES if case.id in SKEW_PRONE]
)
def test_salting_does_not_change_results(spark, odd_dir, large_plans, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
