"""Similarity scores for pairs involving a very large page, such as a list of thousands of links.

Joining whole profiles would copy and scan the large one once per pair. Instead, it is exploded
once, and each pair looks up only the entries of its smaller page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    transform,
    when,
)

from linkstrata.functions.similarity import cosine, jaccard_from_sizes
from linkstrata.runtime.scratch import materialize
from linkstrata.runtime.skew import SaltedTable, skew_join

PAIR_KEY = ["smaller", "larger"]
VERSION_KEY = ["page", "variant", "years"]
# Scoring a pair costs far more than joining a row, so use a low hot-key threshold.
PAIRS_PER_SALT = 20_000


def join_page_profiles(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per edge and pair of page versions, with the ``years`` common to all three.

    Adds the columns that ``profiles`` holds per `VERSION_KEY`. The smaller page's columns get the
    ``_linked`` suffix; only these are shuffled with the edge, once for all versions of the larger
    page. Rows are partitioned by page so near-identical versions are co-located and compress well.
    """
    versions = profiles.withColumnRenamed("years", "held")
    shared_years = F.filter("years", lambda year: array_contains("held", year))

    def join_versions(salted_edges: SaltedTable, variant_col: str) -> DataFrame:
        # A plain equality would become a join key and partition the rows by variant too.
        is_match = (col(variant_col) - col("variant") == 0) & arrays_overlap(
            "years", "held"
        )
        joined = salted_edges.join(versions).filter(is_match)
        return joined.withColumn("years", shared_years).drop(
            variant_col, "variant", "held"
        )

    # Both joins use the same salts so that they reuse one shuffle of the profiles.
    endpoints = edges.select(
        explode(array("page", "other_page")).alias("page"), "years"
    )
    page_years = endpoints.select("page", explode("years"))
    salted = SaltedTable(
        edges, ["page"], ["other_page"], page_years, hot_above=PAIRS_PER_SALT
    )
    rename_map = {
        name: f"{name}_linked" for name in profiles.columns if name not in VERSION_KEY
    }
    smaller_joined = join_versions(salted, "page_variant").withColumnsRenamed(
        rename_map
    )
    swapped = smaller_joined.withColumns(
        {"page": col("other_page"), "other_page": col("page")}
    )
    return join_versions(salted.with_rows(swapped, ["other_page"]), "other_variant")


def _tokens() -> Column:
    return coalesce("token_set", map_keys("term_counts"))


def _profile_entries() -> Column:
    """Flatten a profile into one array of ``(entry, kind, weight)`` structs."""

    def to_entry(value: Column, kind: str, weight: Column) -> Column:
        return struct(
            value.alias("entry"),
            lit(kind).alias("kind"),
            weight.cast("double").alias("weight"),
        )

    return concat(
        transform(_tokens(), lambda token: to_entry(token, "token", lit(1))),
        transform("link_set", lambda link: to_entry(link, "link", lit(1))),
        transform(
            map_entries("term_counts"),
            lambda term: to_entry(term.key, "term", term.value),
        ),
    )


def _compute_dot_products(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the token, link and term dot products for each pair."""
    smaller, larger = (profiles.withColumnRenamed("content", side) for side in PAIR_KEY)
    large_profiles = larger.join(
        pairs.select("larger").distinct(), "larger", "left_semi"
    )
    large_entries = large_profiles.select(
        "larger", inline(_profile_entries())
    ).withColumnRenamed("weight", "held")
    small_entries = skew_join(pairs, smaller, ["smaller"], ["larger"]).select(
        *PAIR_KEY, inline(_profile_entries())
    )
    dot_products = (
        F.sum(when(col("kind") == kind, col("weight") * col("held"))).alias(kind)
        for kind in ("token", "link", "term")
    )
    matched = skew_join(
        small_entries, large_entries, ["entry", "kind", "larger"], ["smaller"]
    )
    return matched.groupBy(*PAIR_KEY).agg(*dot_products)


def score_large_pairs(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute token, link and cosine similarity for each edge and pair of page versions."""
    sizes = profiles.select(
        *VERSION_KEY,
        "content",
        "square",
        size(_tokens()).alias("tokens"),
        size("link_set").alias("links"),
    )

    def get_overlap_and_sizes(
        kind: str, size_col: str
    ) -> tuple[Column, Column, Column]:
        return coalesce(kind, lit(0.0)), col(size_col), col(f"{size_col}_linked")

    rename_map = {"content_linked": "smaller", "content": "larger"}
    with_sizes = materialize(
        join_page_profiles(edges, sizes).withColumnsRenamed(rename_map)
    )
    pairs = materialize(with_sizes.select(*PAIR_KEY).distinct())
    with_dot_products = with_sizes.join(
        _compute_dot_products(pairs, profiles), PAIR_KEY, "left"
    )
    return with_dot_products.withColumns(
        {
            "jaccard_similarity": jaccard_from_sizes(
                *get_overlap_and_sizes("token", "tokens")
            ),
            "link_similarity": jaccard_from_sizes(
                *get_overlap_and_sizes("link", "links")
            ),
            "cosine_similarity": cosine(*get_overlap_and_sizes("term", "square")),
        }
    )
