"""K-means over unit-length term vectors.

Centroids are stored as a table with one row per term, so terms are compared exactly and the
vocabulary can have any size. Identical vectors are deduplicated and weighted by page count. Vectors
stay in large blocks, and each iteration shuffles a term's partial sums and centroid values once per
block that contains it.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    broadcast,
    col,
    collect_list,
    explode,
    first,
    get,
    greatest,
    lit,
    map_keys,
    map_values,
    size,
    sqrt,
    to_json,
    transform,
    transform_values,
    when,
)

from linkstrata.functions.similarity import squared_norm
from linkstrata.functions.text import count_terms, digest
from linkstrata.operators.similarity_reports import TIE_DECIMALS
from linkstrata.runtime.blocks import Blocks
from linkstrata.runtime.ragged import flat, dictionary_encode
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import skew_join

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_page_vectors(pages: DataFrame) -> DataFrame:
    """Compute each page's relative term frequencies (``shares``) and their ``digest``.

    Pages with proportional term counts have the same digest.
    """
    term_freqs = transform_values(
        count_terms("terms"), lambda _, count: count / size("terms")
    )
    return (
        pages.select("id", array_remove("token_clean", "").alias("terms"))
        .filter(size("terms") > 0)
        .select("id", term_freqs.alias("shares"))
        .withColumn("digest", digest(to_json("shares")))
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_terms_by_cluster(
    vectors: pa.Table, assigned: pa.Table, clusters: range
) -> pa.Table:
    """Sum each term's weights per cluster within one block, weighted by page count."""
    vectors = vectors.sort_by("vector")
    assigned = assigned.sort_by("vector")
    vocabulary, row_indices, term_indices = dictionary_encode(vectors["terms"])
    weights = flat(vectors["weights"]) * assigned["pages"].to_numpy()[row_indices]
    cluster = assigned["cluster"].to_numpy()[row_indices]
    sums = np.column_stack(
        [np.bincount(term_indices, weights * (cluster == k)) for k in clusters]
    )
    block = pa.repeat(vectors["block"][0], len(vocabulary))
    return pa.table(
        {"block": block, "term": vocabulary, "sums": _matrix_to_list_array(sums)}
    )


def _compute_centroid_dot_products(vectors: pa.Table, means: pa.Table) -> pa.Table:
    """Compute the dot product of each vector in one block with each centroid.

    ``means`` holds the centroid values for the block's terms only.
    """
    _, row_indices, term_indices = dictionary_encode(vectors["terms"])
    weights = flat(vectors["weights"])
    centroids = flat(means.sort_by("term")["mean"]).reshape(means.num_rows, -1).T
    dot_products = np.column_stack(
        [
            np.bincount(row_indices, weights * centroid[term_indices])
            for centroid in centroids
        ]
    )
    return pa.table(
        {"vector": vectors["vector"], "dots": _matrix_to_list_array(dot_products)}
    )


class _KMeansStep:
    """The update and assignment steps of k-means over blocks of ``(vector, terms, weights)``."""

    def __init__(self, blocks: Blocks, clusters: int):
        self._blocks = blocks
        self._clusters = range(clusters)

    def measure(self, assigned: DataFrame, sizes: list[int]) -> DataFrame:
        """Add the squared distance to each centroid (``squares``) and the ``nearest`` cluster."""
        partial_sums = self._blocks.meet(
            assigned.select(self._blocks.block, "*"),
            partial(_sum_terms_by_cluster, clusters=self._clusters),
            "block int, term string, sums array<double>",
        )
        coordinates = array(*(F.sum(col("sums")[k]) / sizes[k] for k in self._clusters))
        mean = col("mean")
        block_ids = collect_list("block").alias("blocks")
        centroids, squared_norms = materialize_measuring(
            partial_sums.repartition("term")
            .groupBy("term")
            .agg(coordinates.alias("mean"), block_ids),
            array(*(F.sum(mean[k] * mean[k]) for k in self._clusters)),
        )
        dot_products = self._blocks.meet(
            centroids.select(explode("blocks").alias("block"), "term", "mean"),
            _compute_centroid_dot_products,
            "vector long, dots array<double>",
        )
        squared_distances = array(
            *(1 + squared_norms[k] - 2 * col("dots")[k] for k in self._clusters)
        )
        rounded = transform("squares", lambda x: F.round(x, TIE_DECIMALS))
        min_distance = array_min(rounded)
        argmin = array_position(rounded, min_distance).cast("int") - 1
        nearest = when(
            get(rounded, "cluster") == min_distance, col("cluster")
        ).otherwise(argmin)
        distances = dot_products.select("vector", squared_distances.alias("squares"))
        with_distances = materialize(
            assigned.join(distances, "vector").withColumn("nearest", nearest)
        )
        release_materialized(centroids)
        return with_distances

    def reassign(self, distances: DataFrame) -> tuple[Column, list[int], float]:
        """Return each vector's new cluster, the new sizes and the fraction of pages reassigned.

        If a cluster would become empty, its members keep their current assignment.
        """
        transitions = (
            distances.groupBy("cluster", "nearest").agg(F.sum("pages")).collect()
        )
        frozen_clusters: set[int] = set()
        while True:
            sizes = [0 for _ in self._clusters]
            for cluster, nearest, num_pages in transitions:
                sizes[cluster if cluster in frozen_clusters else nearest] += num_pages
            if all(sizes):
                break
            frozen_clusters.update(k for k in self._clusters if not sizes[k])
        num_reassigned = sum(
            num_pages
            for cluster, nearest, num_pages in transitions
            if cluster not in {nearest, *frozen_clusters}
        )
        is_frozen = col("cluster").isin(*frozen_clusters)
        cluster = when(is_frozen, col("cluster")).otherwise(col("nearest"))
        return cluster, sizes, num_reassigned / sum(sizes)


def cluster_pages(
    pages: DataFrame, clusters: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size, distance)`` for each page with at least one term.

    The initial centroids are the vectors with the lowest digests, so the result is deterministic.
    Iteration stops once the fraction of pages that would change cluster is at most ``tolerance``.
    """
    page_vectors = materialize(_build_page_vectors(pages))
    vectors, num_postings = materialize_measuring(
        page_vectors.groupBy("digest")
        .agg(
            F.min("id").cast("long").alias("vector"),
            F.count("*").alias("pages"),
            first("shares").alias("shares"),
        )
        .withColumn("length", sqrt(squared_norm("shares"))),
        F.sum(size("shares")),
    )
    seeds = vectors.orderBy("digest").select("vector", "pages").take(clusters)
    if not seeds:
        return pages.sparkSession.createDataFrame(
            [], "id long, cluster_id long, cluster_size long, distance double"
        )
    weights = transform(map_values("shares"), lambda freq: freq / col("length"))
    unit_vectors = vectors.select(
        "vector", map_keys("shares").alias("terms"), weights.alias("weights")
    )
    seed_position = array_position(
        lit([seed.vector for seed in seeds]).cast("array<long>"), col("vector")
    )
    assigned = vectors.select(
        "vector", "pages", (seed_position - 1).cast("int").alias("cluster")
    )
    with Blocks(unit_vectors, "vector", num_postings) as blocks:
        kmeans = _KMeansStep(blocks, len(seeds))
        distances = kmeans.measure(assigned, [seed.pages for seed in seeds])
        cluster, sizes, _ = kmeans.reassign(distances)
        reassigned_fraction = 1.0
        while reassigned_fraction > tolerance:
            prev_distances = distances
            distances = kmeans.measure(
                prev_distances.select("vector", "pages", cluster.alias("cluster")),
                sizes,
            )
            release_materialized(prev_distances)
            cluster, sizes, reassigned_fraction = kmeans.reassign(distances)

    cluster_summary = distances.groupBy("cluster").agg(
        F.min("vector").alias("cluster_id"), F.sum("pages").alias("cluster_size")
    )
    distance = sqrt(greatest(F.round(get("squares", "cluster"), 14), lit(0.0)))
    assignments = (
        distances.join(broadcast(cluster_summary), "cluster")
        .join(vectors.select("vector", "digest"), "vector")
        .select("digest", "cluster_id", "cluster_size", distance.alias("distance"))
    )
    return skew_join(
        page_vectors.select("digest", "id"), assignments, ["digest"], ["id"]
    ).drop("digest")
