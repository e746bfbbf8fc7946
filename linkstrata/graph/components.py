"""Weakly and strongly connected components, exact for paths of any length."""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    shiftright,
    struct,
    when,
    xxhash64,
)

from linkstrata.graph.messages import Adjacency, propagate_minimum, add_self_loops
from linkstrata.operators.links import (
    LINK_KEY,
    PAGE_KEY,
    join_endpoints,
    join_both_endpoints,
    reverse_links,
)
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import skew_join

LABEL_KEYS = ["label", "revision_year"]
DIRECTION_SCOPE = ("revision_year", "forward")
HOPS_PER_WRITE = 6


def relabel_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every link with their ``label``."""
    endpoints = {"src": col("src_label"), "dst": col("dst_label")}
    return (
        join_both_endpoints(links, labels, "label")
        .withColumns(endpoints)
        .select(*links.columns)
    )


def compose_labels(fine: DataFrame, coarse: DataFrame) -> DataFrame:
    """Map each label in ``fine`` to its parent in ``coarse``, keeping unmatched labels."""
    parents = coarse.select(
        "revision_year", col("id").alias("label"), col("label").alias("parent")
    )
    joined = skew_join(fine, parents, LABEL_KEYS, ["id"], "left")
    return joined.select(*PAGE_KEY, coalesce("parent", "label").alias("label"))


def assign_group_ids(pages: DataFrame, labels: DataFrame, kind: str) -> DataFrame:
    """Assign each page ``<kind>_id`` (the minimum id sharing its label) and ``<kind>_size``.

    Unlabelled pages form singleton groups.
    """
    groups = labels.groupBy(*LABEL_KEYS).agg(
        F.min("id").alias("least"), F.count("*").alias("size")
    )
    members = skew_join(labels, groups, LABEL_KEYS, ["id"])
    return (
        pages.select(*PAGE_KEY)
        .join(members, PAGE_KEY, "left")
        .select(
            "id",
            "revision_year",
            coalesce("least", "id").alias(f"{kind}_id"),
            coalesce("size", lit(1)).alias(f"{kind}_size"),
        )
    )


def _find_largest_components(components: DataFrame) -> DataFrame:
    """Return each year's largest component as ``(revision_year, largest)``; lowest id wins ties."""
    largest = F.min(struct(-col("component_size"), "component_id"))
    return components.groupBy("revision_year").agg(
        largest["component_id"].alias("largest")
    )


def _contract_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        relabel_links(links, labels)
        .filter(col("src") != col("dst"))
        .select(*LINK_KEY)
        .distinct()
    )


def _label_by_min_hash(links: DataFrame, seed: int, hops: int) -> DataFrame:
    """Label each linked vertex with the minimum hash within ``hops`` steps of it.

    The hash is a permutation of the 64-bit ids, so a label identifies exactly one vertex.
    """
    with Adjacency(add_self_loops(links.unionByName(reverse_links(links)))) as graph:
        labels = graph.senders().withColumn("label", xxhash64(lit(seed), "id"))
        for _ in range(hops):
            labels = (
                graph.send(labels).groupBy(*PAGE_KEY).agg(F.min("label").alias("label"))
            )
        return materialize(labels)


def weak_components(pages: DataFrame, links: DataFrame, hops: int = 3) -> DataFrame:
    """Return each page's weakly connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): vertices with the same minimum
    hash within ``hops`` steps are merged. The graph shrinks by at least a constant factor per
    iteration, so the number of iterations is logarithmic in its size.
    """
    remaining, label_maps = materialize(links), []
    for seed in count():
        label_maps.append(_label_by_min_hash(remaining, seed, hops))
        prev_links = remaining
        remaining, link_count = materialize_measuring(
            _contract_links(prev_links, label_maps[-1]), F.count("*")
        )
        release_materialized(prev_links)
        if not link_count:
            break
    labels = label_maps.pop()
    for fine_labels in reversed(label_maps):
        labels = materialize(compose_labels(fine_labels, labels))
    components = materialize(assign_group_ids(pages, labels, "component"))
    return components.join(
        broadcast(_find_largest_components(components)), "revision_year"
    ).select(
        *components.columns, (col("component_id") == col("largest")).alias("is_largest")
    )


def _add_reversed_links(links: DataFrame) -> DataFrame:
    """Union the links with their reverses, flagging the originals as ``forward``."""
    return links.withColumn("forward", lit(True)).unionByName(
        reverse_links(links).withColumn("forward", lit(False))
    )


def _propagate_bidirectional(
    seeds: DataFrame, links: DataFrame, values_are_ids: bool
) -> DataFrame:
    """Return the minimum seed value among each page's ``ancestor`` and ``descendant`` pages."""
    forward = col("forward")
    bidirectional_links = _add_reversed_links(links)
    bidirectional_seeds = seeds.withColumn("forward", explode(lit([True, False])))
    reached = propagate_minimum(
        bidirectional_seeds,
        bidirectional_links,
        DIRECTION_SCOPE,
        values_are_ids=values_are_ids,
    )
    return reached.groupBy(*PAGE_KEY).agg(
        F.min(when(forward, col("value"))).alias("ancestor"),
        F.min(when(~forward, col("value"))).alias("descendant"),
    )


def _trim_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Trim links of source and sink vertices until an iteration removes at most 10% of links."""
    links, link_count = materialize_measuring(links, F.count("*"))
    prev_count = math.inf
    while 0 < link_count < 0.9 * prev_count:
        with_inlinks, with_outlinks = (
            links.select("revision_year", col(endpoint).alias("id")).distinct()
            for endpoint in ("dst", "src")
        )
        trimmed = join_endpoints(
            links, src=with_inlinks, dst=with_outlinks, how="left_semi"
        )
        prev_links, prev_count = links, link_count
        links, link_count = materialize_measuring(
            trimmed.select(*LINK_KEY), F.count("*")
        )
        release_materialized(prev_links)
    return links, link_count


def _compute_scc_labels(links: DataFrame) -> DataFrame:
    """Label every page on a cycle with its strongly connected component (SCC).

    A page whose minimum ancestor is also its minimum descendant shares an SCC with that page. Among
    the rest, a link whose endpoints differ in either value cannot be on a cycle and is dropped.
    """
    resolved = [links.selectExpr("src AS id", "revision_year", "dst AS label").limit(0)]
    remaining, link_count = _trim_links(links)
    while link_count:
        endpoints = remaining.select(
            "revision_year", explode(array("src", "dst")).alias("id")
        )
        seeds = endpoints.distinct().withColumn("value", col("id"))
        min_ids = materialize(
            _propagate_bidirectional(seeds, remaining, values_are_ids=True)
        )
        is_resolved = col("ancestor") == col("descendant")
        resolved.append(
            min_ids.filter(is_resolved).select(
                *PAGE_KEY, col("ancestor").alias("label")
            )
        )
        unresolved = min_ids.filter(~is_resolved).select(
            *PAGE_KEY, struct("ancestor", "descendant").alias("cell")
        )
        candidate_links = join_both_endpoints(remaining, unresolved, "cell").filter(
            "src_cell = dst_cell"
        )
        prev_links = remaining
        remaining, link_count = _trim_links(candidate_links.select(*LINK_KEY))
        release_materialized(prev_links)
    return reduce(DataFrame.union, resolved)


def _aggregate_year_bitmasks(df: DataFrame, mask_column: str, *keys: str) -> DataFrame:
    """Group by ``keys`` and 64-year ``era``, setting a bit in ``mask_column`` per year present."""
    bitmask = bit_or(expr("shiftleft(1L, revision_year & 63)")).alias(mask_column)
    return df.groupBy(*keys, shiftright("revision_year", 6).alias("era")).agg(bitmask)


def _find_pivot_scc_members(pivots: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(id, era, years)``, with a bitmask of the years a page is found in the pivot's SCC.

    All years are searched at once, while each iteration more than doubles the number of pages
    reached. Pages at the far ends of long chains may therefore be missed.
    """
    scope = ("era", "forward")
    bidirectional_links = _add_reversed_links(
        materialize(_aggregate_year_bitmasks(links, "link_years", "src", "dst"))
    )
    reached = _aggregate_year_bitmasks(pivots, "years", "id")
    reached = reached.withColumn("forward", explode(lit([True, False])))
    min_direction_count = expr(
        "least(sum(if(forward, bit_count(years), 0)), sum(if(forward, 0, bit_count(years))))"
    )
    prev_count, reached_count = 0, 1
    with Adjacency(add_self_loops(bidirectional_links, scope), scope) as graph:
        while reached_count > 2 * prev_count:
            prev_reached, prev_count = reached, reached_count
            for _ in range(HOPS_PER_WRITE):
                messages = graph.send(reached).withColumn(
                    "years", expr("years & nvl(link_years, -1)")
                )
                received = messages.filter("years != 0").groupBy("id", *scope)
                reached = received.agg(bit_or("years").alias("years"))
            reached, reached_count = materialize_measuring(reached, min_direction_count)
            release_materialized(prev_reached)
    common_years = when(F.count("*") == 2, bit_and("years")).alias("years")
    return reached.groupBy("id", "era").agg(common_years)


def _label_pivot_sccs(links: DataFrame) -> DataFrame:
    """Label each linked page with its year's pivot if found in that SCC, otherwise with its own id.

    The pivot is the page with the highest product of in-degree and out-degree. It usually belongs
    to a giant component, whose internal links the exact search can then skip.
    """
    endpoints = links.selectExpr(
        "revision_year", "stack(2, src, true, dst, false) AS (id, leaves)"
    )
    degree_product = (count_if("leaves") * count_if(~col("leaves"))).alias("through")
    linked_pages = materialize(endpoints.groupBy(*PAGE_KEY).agg(degree_product))
    pivot_id = max_by("id", struct("through", "id")).alias("id")
    pivots = materialize(linked_pages.groupBy("revision_year").agg(pivot_id))
    label = expr("if(getbit(years, revision_year & 63) = 1, pivot_id, id)").alias(
        "label"
    )
    return (
        linked_pages.withColumn("era", shiftright("revision_year", 6))
        .join(_find_pivot_scc_members(pivots, links), ["id", "era"], "left")
        .join(broadcast(pivots.withColumnRenamed("id", "pivot_id")), "revision_year")
        .select(*PAGE_KEY, label)
    )


def strong_components(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each page's SCC and its bow-tie ``region`` relative to the year's largest SCC."""
    links = materialize(links)
    # The hash is a permutation of the 64-bit ids. It breaks up chains of increasing ids, which
    # would otherwise shrink by only one page per iteration.
    pivot_labels = materialize(
        _label_pivot_sccs(links).withColumn("label", xxhash64("label"))
    )
    contracted_links = materialize(_contract_links(links, pivot_labels))
    release_materialized(links)
    labels = pages.select(*PAGE_KEY).join(
        compose_labels(pivot_labels, _compute_scc_labels(contracted_links)), PAGE_KEY
    )
    components = materialize(assign_group_ids(pages, materialize(labels), "component"))

    labels_by_hash = components.selectExpr(
        "xxhash64(id) AS id", "revision_year", "component_id AS label"
    )
    condensed = _contract_links(contracted_links, labels_by_hash)
    core_seeds = _find_largest_components(components).select(
        "revision_year", col("largest").alias("id"), lit(0).alias("value")
    )
    reached = _propagate_bidirectional(
        core_seeds, materialize(condensed), values_are_ids=False
    )
    reached = reached.withColumnRenamed("id", "component_id")
    from_core = col("ancestor").isNotNull()
    to_core = col("descendant").isNotNull()
    region = (
        when(from_core & to_core, "core")
        .when(to_core, "upstream")
        .when(from_core, "downstream")
    )
    joined = skew_join(
        components, reached, ["component_id", "revision_year"], ["id"], "left"
    )
    return joined.select(*components.columns, region.otherwise("other").alias("region"))
