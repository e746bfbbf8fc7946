"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from linkstrata.llm.frames import salted_join, store
from linkstrata.runtime.scratch import release_materialized


def _find_min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    return links.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's low endpoint with that endpoint's minimum neighbour."""
    joined = salted_join(
        links, _find_min_neighbours(links, "low"), ["low"], ["high"], "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the minimum of those neighbours."""
    joined = salted_join(links, _find_min_neighbours(links, "high"), ["high"], ["low"])
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0


def find_component_roots(links: DataFrame) -> DataFrame:
    """Reduce ``(high, low)`` links to one link from each node to its component's minimum node.

    That root node has no row. No step increases the link count, and there is no iteration limit.
    """
    links = store(links.filter("high > low").distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous_links, links = links, store(step(links))
            release_materialized(previous_links)
    return links
