"""Test that core numbers converge within each block before the next superstep."""

from pyspark.sql.functions import lit

from linkstrata.graph import link_blocks
from linkstrata.graph.cohesion import core_numbers
from tests.compare import assert_same_rows


def _compute_cores(spark, size: int, pairs: list[tuple[int, int]]):
    year_column = {"revision_year": lit(2001)}
    links = spark.createDataFrame(pairs, "src long, dst long")
    result = core_numbers(
        spark.range(size).withColumns(year_column), links.withColumns(year_column)
    )
    return result.drop("revision_year")


def test_chain_converges_in_few_supersteps(spark, writes):
    result = _compute_cores(spark, 24, [(page, page + 1) for page in range(23)])
    assert_same_rows(
        result, [(page, 1 if page in (0, 23) else 2, 1) for page in range(24)]
    )
    assert len(writes) <= 4


def test_hubs_are_split_across_blocks(spark, large_plans, monkeypatch):
    """Check an 8-hub clique with 30 pages linking to three hubs, a pendant path and an isolated page."""
    monkeypatch.setattr(link_blocks, "MAX_BLOCK_LINKS", 40)
    pairs = [(a, b) for a in range(8) for b in range(a)]
    pairs += [(page, hub) for page in range(8, 38) for hub in range(3)] + [
        (7, 38),
        (38, 39),
    ]
    cores = [7] * 8 + [3] * 30 + [1, 1, 0]
    expected = [
        (page, sum(page in pair for pair in pairs), core)
        for page, core in enumerate(cores)
    ]
    assert_same_rows(_compute_cores(spark, 41, pairs), expected)
