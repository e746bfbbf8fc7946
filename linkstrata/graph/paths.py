"""Shortest-path metrics: distances to target pages, reachable pairs and betweenness centrality."""

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_multiply,
    when,
    xxhash64,
)

from linkstrata.graph import reach
from linkstrata.graph.link_blocks import SOURCE_SENTINEL, LinkBlocks
from linkstrata.graph.messages import Adjacency, own, propagate_minimum, add_self_loops
from linkstrata.operators.links import PAGE_KEY, join_endpoints, reverse_links
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
    temporarily,
)

VISIT_KEYS = ["origin", "id"]
# An error bound is satisfied when it covers at least this many standard errors.
CONFIDENCE = 4
MESSAGES_PER_TASK = 2_000_000


def compute_distances_to(
    targets: DataFrame, pages: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each page's ``hops`` to its year's nearest target and the next page on that path."""
    links = materialize(links)
    distances = propagate_minimum(
        targets.withColumn("value", lit(0)), reverse_links(links), cost=1
    )
    next_hops = (
        join_endpoints(links, dst=distances)
        .groupBy("revision_year", col("src").alias("id"))
        .agg(F.min(struct("value", "dst")).alias("nearest"))
    )
    return (
        pages.select(*PAGE_KEY)
        .join(distances, PAGE_KEY, "left")
        .join(next_hops, PAGE_KEY, "left")
        .select(
            "id",
            "revision_year",
            col("value").alias("hops"),
            when(col("value") > 0, col("nearest.dst")).alias("next_id"),
        )
    )


def reachable_pairs(
    pages: DataFrame, links: DataFrame, max_hops: int = 6, precision: int = 11
) -> DataFrame:
    """Estimate the number of ordered page pairs within 1 to ``max_hops`` hops, per year.

    Each page keeps a HyperLogLog sketch of the pages it reaches and merges its targets' sketches
    once per hop (Boldi, Rosa and Vigna, 2011). The standard error is about 2.3% at the default
    precision.

    Each sketch is sent compressed, once per block that links to its page, and never materialized.
    """
    if not 4 <= precision <= 21:
        raise ValueError("precision must be between 4 and 21")
    with (
        temporarily(links) as materialized,
        LinkBlocks(materialized, reach.BLOCK_LINKS) as graph,
    ):
        messages = graph.rows.selectExpr(
            "block",
            f"{SOURCE_SENTINEL} AS sender",
            "int(NULL) AS band",
            "array()::array<double> AS others",
        )
        for hops in range(max_hops + 1):
            compute_hop = partial(
                reach.take_hop, precision=precision, last=hops == max_hops
            )
            messages = graph.meet(graph.deal(messages), compute_hop, reach.HOP_SCHEMA)
        totals = materialize(
            messages.select(
                "revision_year", posexplode("others").alias("hops", "others")
            )
            .groupBy("revision_year", "hops")
            .agg(F.round(F.sum("others")).cast("long").alias("others"))
        )
    page_counts = (
        pages.select(*PAGE_KEY).dropna().distinct().groupBy("revision_year").count()
    )
    estimates = page_counts.withColumn(
        "hops", explode(lit(list(range(1, max_hops + 1))))
    ).join(totals, ["revision_year", "hops"], "left")
    page_count = col("count")
    cumulative_window = Window.partitionBy("revision_year").orderBy("hops")
    monotonic_pairs = page_count + F.max("others").over(cumulative_window)
    clamped_pairs = least(
        greatest(monotonic_pairs, page_count), try_multiply(page_count, page_count)
    )
    return estimates.select(
        "revision_year",
        "hops",
        page_count.alias("pages"),
        clamped_pairs.alias("reachable_pairs"),
    )


def _send_repartitioned(
    graph: Adjacency,
    visits: DataFrame,
    max_messages: int,
    along_with: DataFrame | None = None,
) -> DataFrame:
    """Run `Adjacency.send` and repartition to about `MESSAGES_PER_TASK` rows per task.

    Visits compress so well that their byte size is a poor estimate of the memory needed to
    aggregate them. Messages are counted unless the upper bound ``max_messages`` is small enough.
    """
    cores = visits.sparkSession.sparkContext.defaultParallelism
    if max_messages > cores * MESSAGES_PER_TASK:
        max_messages = (
            graph.send(visits.groupBy("id").count()).agg(F.sum("count")).first()[0] or 0
        )
        max_messages += 0 if along_with is None else along_with.count()
    messages = graph.send(visits)
    if along_with is not None:
        messages = messages.unionByName(along_with, allowMissingColumns=True)
    num_partitions = max(cores, math.ceil(max_messages / MESSAGES_PER_TASK))
    return messages.withColumn("word", expr("origin div 64")).repartition(
        num_partitions, "id", "word"
    )


def _compute_shortest_path_levels(
    graph: Adjacency, origins: DataFrame, max_messages: int
) -> list[DataFrame]:
    """Return the BFS levels from distance 1, counting shortest ``paths`` per ``(origin, id)``.

    Origins are numbered from 0 so that visits can be tracked with one bit per page and origin.
    """
    word_index = expr("origin div 64")
    bitmask = expr("shiftleft(1L, origin % 64)")

    def encode_visits(level: DataFrame) -> DataFrame:
        return level.select("id", word_index.alias("word"), bitmask.alias("seen"))

    levels = [origins.withColumn("paths", lit(1.0))]
    visited = encode_visits(origins)
    while True:
        frontier = (
            _send_repartitioned(graph, levels[-1], max_messages)
            .groupBy(*VISIT_KEYS, "word")
            .agg(F.sum("paths").alias("paths"))
            .join(visited, ["id", "word"], "left")
            .filter(coalesce("seen", lit(0)).bitwiseAND(bitmask) == 0)
        )
        level, level_size = materialize_measuring(
            frontier.select(*VISIT_KEYS, "paths"), F.count("*")
        )
        if not level_size:
            release_materialized(level, visited)
            return levels[1:]
        levels.append(level)
        prev_visited = visited
        visited = materialize(
            visited.union(encode_visits(level))
            .groupBy("id", "word")
            .agg(bit_or("seen").alias("seen"))
        )
        release_materialized(prev_visited)


def _accumulate_dependencies(
    reverse_graph: Adjacency, levels: list[DataFrame], max_messages: int
) -> list[DataFrame]:
    """Compute each origin's Brandes dependency on each page, per BFS level, deepest first."""
    dependencies = []
    coefficients = None
    for level in reversed(levels):
        if coefficients is None:
            coefficients = level.select(*VISIT_KEYS, (1 / col("paths")).alias("owed"))
            continue
        received = (
            _send_repartitioned(
                reverse_graph, coefficients, max_messages, along_with=level
            )
            .groupBy(*VISIT_KEYS, "word")
            .agg(F.max("paths").alias("paths"), F.sum("owed").alias("owed"))
            .dropna(subset="paths")
        )
        dependency = col("paths") * coalesce("owed", lit(0.0))
        materialized = materialize(
            received.select(*VISIT_KEYS, "paths", dependency.alias("dependency"))
        )
        coefficients = materialized.select(
            *VISIT_KEYS, ((1 + col("dependency")) / col("paths")).alias("owed")
        )
        dependencies.append(materialized.select(*VISIT_KEYS, "dependency"))
    return dependencies


def _estimate_intermediate_counts(links: DataFrame, precision: int = 7) -> DataFrame:
    """Estimate the total number of intermediate pages on the shortest paths from each page.

    Reachability sketches are merged hop by hop until no estimate grows. A page first reached at
    hop ``h`` contributes ``h - 1`` intermediate pages. Returns ``(id, stopovers)``.
    """
    with Adjacency(add_self_loops(reverse_links(links), ()), ()) as graph:
        state = (
            graph.senders()
            .groupBy("id")
            .agg(hll_sketch_agg("id", precision).alias("sketch"))
        )
        state = state.withColumns({"reach": lit(1), "stopovers": lit(0.0)})
        for intermediate_count in count():
            merged = (
                graph.send(state)
                .groupBy("id")
                .agg(
                    hll_union_agg("sketch").alias("sketch"),
                    own("reach").alias("before"),
                    own("stopovers").alias("stopovers"),
                )
            )
            reach_delta = col("reach") - col("before")
            merged = merged.withColumn(
                "reach", greatest("before", hll_sketch_estimate("sketch"))
            )
            merged = merged.withColumn(
                "stopovers", col("stopovers") + intermediate_count * reach_delta
            )
            prev_state = state
            state, max_delta = materialize_measuring(merged, F.max(reach_delta))
            release_materialized(prev_state)
            if not max_delta:
                return state.select("id", "stopovers")


def _compute_sampling_rates(graph: Adjacency, num_origins: int) -> DataFrame:
    """Return ``(id, rate)`` per source page: a uniform share plus its share of all ``stopovers``."""
    sources, source_count = materialize_measuring(graph.senders(), F.count("*"))
    uniform_rate = lit(1 / max(source_count, 1))
    if source_count <= num_origins:
        return sources.withColumn("rate", uniform_rate)
    weights, total_weight = materialize_measuring(
        sources.join(_estimate_intermediate_counts(graph.links), "id"),
        F.sum("stopovers"),
    )
    return weights.select(
        "id", (uniform_rate + col("stopovers") / (total_weight or 1)).alias("rate")
    )


def _estimate_totals(dependencies: DataFrame, *keys: str) -> DataFrame:
    """Return the Horvitz-Thompson ``total`` of sampled dependencies and its standard ``error``."""
    weighted = col("dependency") / col("chance")
    variance = F.sum((1 - col("chance")) * weighted * weighted)
    return dependencies.groupBy(*keys).agg(
        F.sum(weighted).alias("total"), sqrt(variance).alias("error")
    )


def betweenness(
    pages: DataFrame,
    links: DataFrame,
    num_origins: int = 512,
    page_error: float = 0.03,
    sum_error: float = 0.15,
) -> DataFrame:
    """Estimate the ``betweenness`` centrality of one year's pages (Brandes and Pich, 2007).

    Shortest paths are counted exactly from a sample of the pages with outgoing links. About
    ``num_origins`` are sampled uniformly, and as many again in proportion to how much their paths
    contribute; each is weighted by its inverse inclusion probability. The sample grows until the
    estimated absolute error per page is within ``page_error`` and the relative error of the sum is
    within ``sum_error``. The result is exact when all pages are sampled.
    """
    page_count = pages.count()
    scale = 1 / ((page_count - 1) * (page_count - 2)) if page_count > 2 else 0.0
    with (
        Adjacency(links.select("src", "dst"), ()) as graph,
        Adjacency(reverse_links(graph.links), ()) as reverse_graph,
    ):
        rates = _compute_sampling_rates(graph, num_origins)
        while True:
            sample = materialize(
                rates.select(
                    "id", least(num_origins * col("rate"), lit(1.0)).alias("chance")
                )
                .filter(pmod(xxhash64("id"), lit(1 << 52)) / (1 << 52) < col("chance"))
                .withColumn("origin", row_number().over(Window.orderBy("id")) - 1)
            )
            max_messages = sample.count() * graph.links.count()
            levels = _compute_shortest_path_levels(
                graph, sample.select(*VISIT_KEYS), max_messages
            )
            zero_dependencies = sample.select(*VISIT_KEYS, lit(0.0).alias("dependency"))
            dependencies = reduce(
                DataFrame.union,
                _accumulate_dependencies(reverse_graph, levels, max_messages),
                zero_dependencies,
            )
            dependencies = dependencies.join(sample.drop("id"), "origin")
            release_materialized(*levels)
            page_totals, max_error = materialize_measuring(
                _estimate_totals(dependencies, "id"), F.max("error")
            )
            origin_totals = dependencies.groupBy("origin", "chance").agg(
                F.sum("dependency").alias("dependency")
            )
            total, error = _estimate_totals(origin_totals).fillna(0).first()
            if (
                CONFIDENCE * scale * max_error <= page_error
                and CONFIDENCE * error <= sum_error * total
            ):
                break
            num_origins *= 4
    estimates = page_totals.select("id", (scale * col("total")).alias("betweenness"))
    return pages.join(estimates, "id", "left").fillna({"betweenness": 0.0})
