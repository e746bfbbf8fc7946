"""Page similarity metrics. Undefined scores are null, as NaN would pass any minimum threshold."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    least,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)


class SimilarityWeights(NamedTuple):
    """Weight of each score in the combined similarity."""

    tokens: float = 0.2
    cosine: float = 0.2
    links: float = 0.6


DEFAULT_WEIGHTS = SimilarityWeights()
MAX_LOOKUP_TERMS = 24


def intersect_arrays(left: Column | str, right: Column | str) -> Column:
    """Intersect two arrays, passing the shorter one second because Spark hashes that argument."""
    left_is_longer = size(left) > size(right)
    left_first = array_intersect(left, right)
    right_first = array_intersect(right, left)
    return when(left_is_longer, left_first).otherwise(right_first)


def jaccard_from_sizes(
    intersection_size: Column, left_size: Column, right_size: Column
) -> Column:
    return try_divide(intersection_size, left_size + right_size - intersection_size)


def set_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or null if both are empty."""
    return jaccard_from_sizes(
        size(intersect_arrays(left, right)), size(left), size(right)
    )


def jaccard_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard distance between two duplicate-free arrays."""
    intersection_size = size(intersect_arrays(left, right))
    union_size = size(left) + size(right) - intersection_size
    return try_divide(union_size - intersection_size, union_size)


def squared_norm(counts: Column | str) -> Column:
    """Return the squared L2 norm of a term-count map."""
    return aggregate(
        map_values(counts), lit(0.0), lambda acc, n: acc + n.cast("double") * n
    )


def shared_terms(left: Column | str, right: Column | str) -> Column:
    """Return the terms present in both term-count maps."""
    return intersect_arrays(map_keys(left), map_keys(right))


def dot_product(left: Column, right: Column, common_terms: Column) -> Column:
    """Compute the dot product of two term-count maps in linear time, given their `shared_terms`.

    Each lookup scans the map, so lookups are only used when few terms are shared. Otherwise the
    maps are combined with the hash-based ``map_zip_with``.
    """
    via_lookup = transform(
        common_terms, lambda term: left[term].cast("double") * right[term]
    )
    via_zip = array_compact(
        map_values(map_zip_with(left, right, lambda _, a, b: a.cast("double") * b))
    )
    products = when(size(common_terms) <= MAX_LOOKUP_TERMS, via_lookup).otherwise(
        via_zip
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def cosine(
    dot: Column, left_squared_norm: Column, right_squared_norm: Column
) -> Column:
    """Compute cosine similarity from a dot product and squared norms; null if either norm is 0."""
    norm_product = sqrt(left_squared_norm * right_squared_norm)
    return when(norm_product > 0, least(dot / norm_product, lit(1.0)))


def weighted_similarity(
    token_sim: Column,
    link_sim: Column,
    cosine_sim: Column,
    weights: SimilarityWeights = DEFAULT_WEIGHTS,
) -> Column:
    """Return the weighted sum of token Jaccard, link Jaccard and term-count cosine similarity.

    The result is null if any of the scores is null.
    """
    return (
        weights.tokens * token_sim
        + weights.cosine * cosine_sim
        + weights.links * link_sim
    )
