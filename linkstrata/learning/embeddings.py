"""Page embeddings from yearly link graphs, by iterated random projection (Chen et al., 2019)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    lag,
    lit,
    sequence,
    signum,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linkstrata.graph.messages import Adjacency
from linkstrata.operators.links import PAGE_KEY, count_links, neighbours
from linkstrata.runtime.scratch import materialize


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _sum_to_unit_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Sum each page's vectors element-wise and L2-normalise the result."""
    sums = array(*(F.sum(col("vector")[axis]) for axis in range(dimensions)))
    return (
        vectors.groupBy(*PAGE_KEY)
        .agg(sums.alias("vector"))
        .withColumn("lengths", array_repeat(sqrt(_dot("vector", "vector")), dimensions))
        .select(
            *PAGE_KEY,
            zip_with(
                "vector",
                "lengths",
                lambda x, norm: when(norm > 0, x / norm).otherwise(0.0),
            ).alias("vector"),
        )
    )


def compute_graph_embeddings(
    links: DataFrame, dimensions: int = 32, hops: int = 2
) -> DataFrame:
    """Compute a unit-length ``embedding`` and its ``shift`` for every linked page and year.

    Each page has a fixed pseudo-random vector, and its embedding aggregates those of the pages up
    to ``hops`` hops away, down-weighting hubs. The random vectors depend only on the page id, so
    all years share one embedding space without alignment. ``shift`` is the cosine distance to the
    page's embedding in ``previous_year``.
    """
    with Adjacency(neighbours(links)) as graph:
        degrees = materialize(count_links(graph.links, "src", "degree"))
        axes = sequence(lit(1), lit(dimensions))
        vectors = degrees.select(
            *PAGE_KEY,
            transform(axes, lambda axis: signum(xxhash64("id", axis))).alias("vector"),
        )
        all_hop_vectors = None
        for _ in range(hops):
            scaled_vector = transform("vector", lambda x: x / sqrt("degree")).alias(
                "vector"
            )
            messages = graph.send(
                vectors.join(degrees, PAGE_KEY).select(*PAGE_KEY, scaled_vector)
            )
            vectors = materialize(_sum_to_unit_vectors(messages, dimensions))
            all_hop_vectors = (
                vectors if all_hop_vectors is None else all_hop_vectors.union(vectors)
            )
    history_window = Window.partitionBy("id").orderBy("revision_year")
    return (
        _sum_to_unit_vectors(all_hop_vectors, dimensions)
        .join(degrees, PAGE_KEY)
        .withColumns(
            {
                "before": lag("vector").over(history_window),
                "previous_year": lag("revision_year").over(history_window),
            }
        )
        .select(
            "id",
            "revision_year",
            "degree",
            col("vector").alias("embedding"),
            "previous_year",
            F.round(1 - _dot("vector", "before"), 9).alias("shift"),
        )
    )
