"""Two-hop relationships between pages: link suggestions and co-citations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
)

from linkstrata.functions.similarity import set_jaccard
from linkstrata.functions.text import distinct_lowercase
from linkstrata.operators.links import (
    LINK_KEY,
    PAGE_KEY,
    join_endpoints,
    join_both_endpoints,
    count_links,
    neighbours,
)
from linkstrata.runtime.ordering import first_per_group, top_per_group
from linkstrata.runtime.scratch import materialize
from linkstrata.runtime.skew import tiled_join


def _join_two_hop_paths(
    first_hop: DataFrame, second_hop: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join two sets of links into ``src -> via -> dst`` paths, excluding those back to ``src``."""
    incoming = first_hop.withColumnRenamed("dst", "via")
    outgoing = second_hop.withColumnRenamed("src", "via")
    paths = tiled_join(
        incoming, outgoing, ["via", "revision_year", *extra_keys], ["src"], ["dst"]
    )
    return paths.filter(col("src") != col("dst"))


def find_unlinked_two_hop_pairs(links: DataFrame) -> DataFrame:
    """Return all pairs that are two hops apart and have no direct link.

    ``paths`` counts the intermediate pages, and ``flow`` sums their inverse out-degrees.
    """
    return (
        _join_two_hop_paths(
            links,
            materialize(
                join_endpoints(links, src=count_links(links, "src", "choices"))
            ),
        )
        .groupBy(*LINK_KEY)
        .agg(count("*").alias("paths"), F.sum(1 / col("choices")).alias("flow"))
        .join(links, LINK_KEY, "left_anti")
    )


def _find_top_candidates(links: DataFrame, top_n: int) -> DataFrame:
    """Return a superset of each page's ``top_n`` unlinked two-hop pairs, with exact ``paths``.

    A page's target with the highest out-degree, usually a hub, is not fully expanded. Candidates
    reached only through it tie at one path, so only its lowest target ids can make the top N.
    Enough are taken to leave ``top_n`` after excluding the page and its direct targets. All other
    candidates are joined to the hub's links to complete their path counts.
    """
    source_key = ["src", "revision_year"]
    links_with_degrees = materialize(
        join_both_endpoints(links, count_links(links, "src", "choices"), "choices")
    )
    links_to_hubs = materialize(
        first_per_group(links_with_degrees, source_key, desc("dst_choices"), "dst")
    )
    non_hub_paths = _join_two_hop_paths(
        links_with_degrees.join(links_to_hubs, LINK_KEY, "left_anti"), links
    )

    candidate_ranks = sequence(
        lit(1), least("dst_choices", col("src_choices") + top_n + 1).cast("int")
    )
    target_rank = row_number().over(Window.partitionBy(*source_key).orderBy("dst"))
    top_hub_paths = _join_two_hop_paths(
        links_to_hubs.withColumn("place", explode(candidate_ranks)),
        links.withColumn("place", target_rank),
        "place",
    )

    hub_links = links.withColumnRenamed("src", "hub").withColumn("through_hub", lit(1))
    return (
        non_hub_paths.select(*LINK_KEY, lit(1).alias("paths"))
        .union(top_hub_paths.select(*LINK_KEY, lit(0)))
        .groupBy(*LINK_KEY)
        .agg(F.sum("paths").alias("paths"))
        .join(links, LINK_KEY, "left_anti")
        .join(links_to_hubs.select(*source_key, col("dst").alias("hub")), source_key)
        .join(hub_links, ["dst", "hub", "revision_year"], "left")
        .select(
            *LINK_KEY, (col("paths") + coalesce("through_hub", lit(0))).alias("paths")
        )
    )


def suggest_links(pages: DataFrame, links: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each page's top missing links by two-hop path count, with token Jaccard similarity."""
    candidates = _find_top_candidates(materialize(links), top_n)
    top_candidates = top_per_group(
        candidates, ["src", "revision_year"], [desc("paths"), "dst"], top_n
    )
    page_words = pages.withColumn("words", distinct_lowercase("token_clean"))
    return join_both_endpoints(materialize(top_candidates), page_words, "words").select(
        col("src").alias("id"),
        "position",
        col("dst").alias("candidate_id"),
        "paths",
        set_jaccard("src_words", "dst_words").alias("jaccard_similarity"),
    )


def _count_cocitations(citations: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(revision_year, src, dst, shared_citers)`` for pairs that meet ``min_shared``.

    Uses prefix filtering: each page defers its ``min_shared - 1`` citers with the highest
    out-degree. A qualifying pair still shares a citer that neither page deferred, so candidate
    pairs come from the remaining citations alone, and an index page that links to everything
    generates none. Deferred citers are then checked for just those pairs, making the count exact.
    """
    citation_key = ["citer", *PAGE_KEY]
    top_citers = top_per_group(
        citations, PAGE_KEY, [desc("breadth"), "citer"], min_shared - 1
    )
    deferred = materialize(top_citers.select(*citation_key))
    remaining = materialize(
        citations.join(deferred, citation_key, "left_anti").select(*citation_key)
    )
    left, right = (
        remaining.withColumnRenamed("id", endpoint) for endpoint in ("src", "dst")
    )
    pairs = materialize(
        tiled_join(left, right, ["citer", "revision_year"], ["src"], ["dst"])
        .filter(col("src") < col("dst"))
        .groupBy(*LINK_KEY)
        .agg(count("*").alias("counted"))
    )
    deferred_by_page = deferred.groupBy(*PAGE_KEY).agg(
        collect_list("citer").alias("aside")
    )
    deferred_citer = explode(array_union("src_aside", "dst_aside"))
    deferred_matches = join_both_endpoints(pairs, deferred_by_page, "aside").select(
        *LINK_KEY, deferred_citer.alias("citer")
    )
    for endpoint in ("src", "dst"):
        join_keys = [endpoint, "citer", "revision_year"]
        deferred_matches = deferred_matches.join(
            citations.withColumnRenamed("id", endpoint), join_keys, "left_semi"
        )
    shared_count = col("counted") + coalesce("count", lit(0))
    return (
        pairs.join(deferred_matches.groupBy(*LINK_KEY).count(), LINK_KEY, "left")
        .select(*LINK_KEY, shared_count.alias("shared_citers"))
        .filter(col("shared_citers") >= min_shared)
    )


def cocited_pages(links: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return pairs of pages co-cited by at least ``min_shared`` pages in the same year."""
    links = materialize(links)
    in_degrees = materialize(
        count_links(links, "dst", "citers").filter(col("citers") >= min_shared)
    )
    citations = materialize(
        join_endpoints(
            links, src=count_links(links, "src", "breadth"), dst=in_degrees
        ).select(
            "revision_year",
            col("dst").alias("id"),
            col("src").alias("citer"),
            "breadth",
        )
    )
    pairs = join_both_endpoints(
        materialize(_count_cocitations(citations, min_shared)), in_degrees, "citers"
    )
    shared_count = col("shared_citers")
    return pairs.join(
        neighbours(links).withColumn("linked", lit(True)), LINK_KEY, "left"
    ).select(
        "revision_year",
        col("src").alias("id_a"),
        col("dst").alias("id_b"),
        shared_count,
        (shared_count / (col("src_citers") + col("dst_citers") - shared_count)).alias(
            "citer_jaccard"
        ),
        col("linked").isNotNull().alias("is_linked"),
    )
