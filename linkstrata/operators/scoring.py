"""Text and link similarity scores for pairs of pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lower,
    map_keys,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from linkstrata.functions import similarity
from linkstrata.functions.similarity import DEFAULT_WEIGHTS, SimilarityWeights
from linkstrata.functions.text import count_terms, distinct_lowercase
from linkstrata.operators.large_pages import (
    VERSION_KEY,
    score_large_pairs,
    join_page_profiles,
)
from linkstrata.operators.links import resolve_multi_year_edges
from linkstrata.operators.years import page_versions
from linkstrata.runtime.packing import pack, unpack
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import repartition_if_small

PROFILE_LISTS = ("token_set", "link_set", "term_counts")
PROFILE = (*PROFILE_LISTS, "square")
FEATURES = ("jaccard_similarity", "link_similarity", "cosine_similarity")
SCORES = (*FEATURES, "similarity")
EDGE_COLUMNS = (
    "id",
    "revision_year",
    "linked_page",
    "id_linked",
    "title",
    "title_linked",
)
EDGE_NAME_COLUMNS = ("linked_page", "title", "title_linked")
LARGE_PROFILE_THRESHOLD = 8192


def with_profile(snapshots: DataFrame) -> DataFrame:
    """Add the profile columns used for scoring, computed once per page rather than per edge.

    Reuses an existing ``term_counts`` column, which may be restricted to a vocabulary. To save
    space, ``token_set`` is null in the common case where it equals the keys of ``term_counts``.
    """
    text = array_join("token_clean", "")
    tokens_match_terms = lower(text) == text
    if "term_counts" in snapshots.columns:
        tokens_match_terms &= size("term_counts") == size(array_distinct("token_clean"))
    else:
        snapshots = snapshots.withColumn("term_counts", count_terms("token_clean"))
    return snapshots.withColumns(
        {
            "token_set": when(~tokens_match_terms, distinct_lowercase("token_clean")),
            "link_set": distinct_lowercase("connected_pages"),
            "square": similarity.squared_norm("term_counts"),
        }
    )


def _blend(weights: SimilarityWeights) -> Column:
    return similarity.weighted_similarity(*map(col, FEATURES), weights)


def with_scores(
    pairs: DataFrame, weights: SimilarityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the `SCORES` columns to profile pairs. The second profile uses the suffix ``_linked``."""
    counts = col("term_counts")
    linked_counts = col("term_counts_linked")
    shared_terms = col("shared_terms")
    token_jaccard = when(
        col("token_set").isNull() & col("token_set_linked").isNull(),
        similarity.jaccard_from_sizes(
            size(shared_terms), size(counts), size(linked_counts)
        ),
    ).otherwise(
        similarity.set_jaccard(
            coalesce("token_set", map_keys(counts)),
            coalesce("token_set_linked", map_keys(linked_counts)),
        )
    )
    dot = similarity.dot_product(counts, linked_counts, shared_terms)
    scores = {
        "jaccard_similarity": token_jaccard,
        "link_similarity": similarity.set_jaccard("link_set", "link_set_linked"),
        "cosine_similarity": similarity.cosine(
            dot, col("square"), col("square_linked")
        ),
    }
    return (
        pairs.withColumn("shared_terms", similarity.shared_terms(counts, linked_counts))
        .withColumns(scores)
        .withColumn("similarity", _blend(weights))
        .drop("shared_terms")
    )


def _materialize_profiles(snapshots: DataFrame) -> DataFrame:
    """Materialize one profile per page version, with ``content`` as a surrogate key.

    ``entries`` is the size of the page's largest version. ``variant`` is 0 unless the page has
    conflicting rows within a year. In that case the year does not identify a version, so each
    version gets its own ``variant``.
    """
    input_cols = [
        name
        for name in ("token_clean", "connected_pages", "term_counts")
        if name in snapshots.columns
    ]
    entry_count = size("token_clean") + size("connected_pages")
    packed = pack(
        snapshots.dropna(subset="id").withColumn("entries", entry_count), *input_cols
    )
    page_window = Window.partitionBy("id")
    year_count = size(array_distinct(flatten(collect_set("years").over(page_window))))
    has_conflict = F.sum(size(array_distinct("years"))).over(page_window) > year_count
    versions = (
        page_versions(packed, "title", "entries", *input_cols)
        .withColumns(
            {"entries": F.max("entries").over(page_window), "conflicting": has_conflict}
        )
        .withColumn("content", monotonically_increasing_id())
        .withColumn("variant", when(col("conflicting"), col("content")).otherwise(0))
        .drop("conflicting")
    )
    return materialize(with_profile(unpack(versions, *input_cols)).drop("token_clean"))


def content_edges(snapshots: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Return one row per edge, covering all ``years`` in which both page titles are unchanged.

    ``page`` is the smaller endpoint and ``other_page`` the larger. Each row also has both variants
    and the larger page's ``entries``. Pass ``versions`` to reuse already materialized profiles.
    """
    if versions is None:
        versions = _materialize_profiles(snapshots)
    endpoints = [
        struct(
            *(col(name + suffix).alias(name) for name in ("entries", "id", "variant"))
        )
        for suffix in ("", "_linked")
    ]
    smaller = least(*endpoints)
    larger = greatest(*endpoints)
    return resolve_multi_year_edges(versions, "entries", "variant").select(
        *("years" if name == "revision_year" else name for name in EDGE_COLUMNS),
        smaller["id"].alias("page"),
        larger["id"].alias("other_page"),
        smaller["variant"].alias("page_variant"),
        larger["variant"].alias("other_variant"),
        larger["entries"].alias("entries"),
    )


def score_edges(
    snapshots: DataFrame,
    weights: SimilarityWeights = DEFAULT_WEIGHTS,
    large_above: int = LARGE_PROFILE_THRESHOLD,
    with_names: bool = True,
) -> DataFrame:
    """Compute similarity scores for every edge.

    Most links and pages are unchanged for years, so each link is resolved once, scored per pair of
    page versions, and exploded by year only at the end. Pages with more than ``large_above`` tokens
    and links in any version go through `score_large_pairs`, which produces the same scores.

    The scores are materialized, so downstream column pruning saves nothing. Callers that need only
    ids can pass ``with_names=False`` to drop `EDGE_NAME_COLUMNS` up front.
    """
    versions = _materialize_profiles(snapshots)
    excluded_cols = () if with_names else EDGE_NAME_COLUMNS
    output_cols = [name for name in EDGE_COLUMNS if name not in excluded_cols]
    resolved = content_edges(snapshots, versions).drop(*excluded_cols)
    edges, max_entries = materialize_measuring(resolved, F.max("entries"))
    profiles = versions.withColumnRenamed("id", "page").select(
        *VERSION_KEY, "content", *PROFILE
    )
    multi_year_cols = [
        "years" if name == "revision_year" else name for name in output_cols
    ]
    is_large = col("entries") > large_above
    small_pairs = join_page_profiles(
        edges.filter(~is_large), pack(profiles, *PROFILE_LISTS)
    )
    small_pairs = unpack(
        small_pairs, *PROFILE_LISTS, *(f"{name}_linked" for name in PROFILE_LISTS)
    )
    scored = with_scores(small_pairs, weights).select(*multi_year_cols, *FEATURES)
    if max_entries > large_above:
        large_pairs = score_large_pairs(edges.filter(is_large), profiles)
        scored = scored.union(large_pairs.select(*multi_year_cols, *FEATURES))
    scored = materialize(scored)
    release_materialized(versions, edges)
    yearly_scores = scored.withColumn("revision_year", explode("years"))
    return yearly_scores.select(
        *output_cols, *FEATURES, _blend(weights).alias("similarity")
    )


def score_links(
    snapshots: DataFrame, weights: SimilarityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Deduplicate parallel edges, then score them with `score_edges`."""
    deduped = snapshots.withColumn(
        "connected_pages", distinct_lowercase("connected_pages")
    )
    return score_edges(deduped, weights).drop("linked_page")


def content_drift(
    snapshots: DataFrame, weights: SimilarityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each page against its previous snapshot. Assumes at most one row per page and year."""
    page_window = Window.partitionBy("id").orderBy("revision_year")
    lag_cols = {f"{column}_linked": lag(column).over(page_window) for column in PROFILE}
    lag_cols["previous_year"] = lag("revision_year").over(page_window)
    lag_cols["edited"] = lag("revision_id").over(page_window) != col("revision_id")
    pairs = (
        with_profile(repartition_if_small(snapshots, "id"))
        .withColumns(lag_cols)
        .dropna(subset="previous_year")
    )
    return with_scores(pairs, weights).select(
        "id", "revision_year", "previous_year", "edited", *SCORES
    )
