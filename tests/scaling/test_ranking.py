"""PageRank processes each link once, regardless of how many years it spans."""

import numpy as np
from pyspark.sql.functions import col, explode, lit

from linkstrata.graph import link_blocks
from linkstrata.graph.messages import Adjacency
from linkstrata.graph.ranking import pagerank
from linkstrata.runtime.scratch import materialize
from tests.compare import assert_same_rows
from tests.test_runtime import get_shuffled_columns


def test_pagerank_uses_one_row_per_multi_year_link(spark, writes):
    years = list(range(2001, 2011))
    pages = spark.range(20).withColumn("revision_year", explode(lit(years)))
    star_edges = pages.filter("id > 0").selectExpr(
        "id AS src", "0L AS dst", "revision_year"
    )
    values = [0.15 + 0.85 * 19 * 0.15] + [0.15] * 19
    expected = [
        (page, year, 20 * value / sum(values))
        for page, value in enumerate(values)
        for year in years
    ]
    assert_same_rows(pagerank(pages, star_edges), expected)
    assert max(write.rows for write in writes) <= 20


def test_small_adjacency_is_not_shuffled_when_broadcast_is_disabled(
    spark, shuffle_joins
):
    with Adjacency(
        spark.range(200).selectExpr("id % 7 AS src", "id AS dst"), scope=()
    ) as graph:
        messages = graph.send(materialize(spark.range(7).withColumn("value", lit(1))))
        assert "dst" not in get_shuffled_columns(messages)


def test_weighted_pagerank_exchanges_arrays_between_blocks(spark, writes, monkeypatch):
    monkeypatch.setattr(link_blocks, "MAX_BLOCK_LINKS", 500)
    size, rng = 300, np.random.default_rng(1)
    src, dst, weight = rng.integers(0, [[size - 20], [size - 10], [4]], (3, 3000))
    transition_matrix = np.zeros((size, size))
    np.add.at(transition_matrix, (dst, src), weight)
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    values = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15)
    )
    edges = spark.createDataFrame(
        np.array([src, dst, weight]).T.tolist(), ["src", "dst", "score"]
    )
    year = {"revision_year": lit(2001)}
    ranks = pagerank(
        spark.range(size).withColumns(year), edges.withColumns(year), col("score")
    )
    expected = [
        (page, 2001, rank)
        for page, rank in enumerate((values / values.mean()).tolist())
    ]
    assert_same_rows(ranks, expected, 1e-4)
    assert max(write.rows for write in writes) <= 25
