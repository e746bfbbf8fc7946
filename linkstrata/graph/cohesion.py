"""Per-page core numbers, triangle counts and clustering coefficients in the undirected graph."""

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from linkstrata.graph.link_blocks import (
    SOURCE_SENTINEL,
    Block,
    LinkBlocks,
    kept,
    concat_messages,
)
from linkstrata.operators.links import (
    PAGE_KEY,
    join_endpoints,
    join_both_endpoints,
    count_links,
    neighbours,
)
from linkstrata.runtime.ragged import find_runs
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNBOUNDED = 2**31 - 1
STEPS_PER_WRITE = 4
BOUNDS_SCHEMA = (
    "block int, sender int, revision_year int, falling boolean, "
    "bounds array<int>, hubs array<long>, votes array<long>"
)


def _count_neighbour_bounds(
    pages: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (page, neighbour bound) pairs and their counts as parallel arrays."""
    packed_pairs, counts = np.unique(
        pages.astype(np.int64) << 31 | bounds, return_counts=True
    )
    return packed_pairs >> 31, packed_pairs & UNBOUNDED, counts


def _compute_h_indexes(
    pages: np.ndarray, bounds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each page and its h-index, given a histogram of neighbour bounds.

    The h-index is the largest k such that at least k neighbours have a bound of k or more.
    """
    order = np.lexsort((-bounds, pages))
    unique_pages, offsets = find_runs(pages[order])
    prefix_sums = np.append(0, counts[order].cumsum())
    num_at_least = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return unique_pages, np.maximum.reduceat(
        np.minimum(num_at_least, bounds[order]), offsets[:-1]
    )


def _converge_local_bounds(
    block: Block, bounds: np.ndarray, target_bounds: np.ndarray
) -> None:
    """Tighten bounds in place until they converge within the block. Split hubs are skipped."""
    is_unsplit = ~block.split[block.sources]
    sources = block.sources[is_unsplit].astype(int)
    targets = block.targets[is_unsplit].astype(int)
    local_indices = block.own_targets()
    local_targets = np.flatnonzero(local_indices >= 0)
    while True:
        target_bounds[local_targets] = bounds[local_indices[local_targets]]
        neighbour_bounds = target_bounds[targets]
        support = np.bincount(sources, neighbour_bounds >= bounds[sources], len(bounds))
        active_links = np.flatnonzero((support < bounds)[sources])
        if not len(active_links):
            return
        pages, h_indexes = _compute_h_indexes(
            *_count_neighbour_bounds(
                sources[active_links], neighbour_bounds[active_links]
            )
        )
        bounds[pages] = h_indexes


def _update_bounds(block: Block, rows: pa.Table) -> list[pa.Table]:
    """Run one superstep: receive bounds from other blocks, tighten local bounds and send them out.

    A split hub's bound is computed in its home block from compact per-block histograms of its
    neighbours' bounds.
    """
    prev_bounds = kept(rows, "bounds")
    bounds = prev_bounds.copy()
    hub_messages = rows.filter(rows["votes"].is_valid())
    if hub_messages.num_rows:
        hubs, bins, counts = (
            concat_messages(hub_messages, name) for name in ("hubs", "bounds", "votes")
        )
        pages, h_indexes = _compute_h_indexes(
            np.searchsorted(block.pages, hubs), bins, counts
        )
        bounds[pages] = h_indexes
    received = concat_messages(rows.filter(rows["votes"].is_null()), "bounds")
    target_bounds = (
        received.copy()
        if len(received)
        else np.full_like(block.target_homes, UNBOUNDED)
    )
    _converge_local_bounds(block, bounds, target_bounds)
    is_hub_link = block.split[block.sources]
    histogram = _count_neighbour_bounds(
        block.sources[is_hub_link], target_bounds[block.targets[is_hub_link]]
    )
    home_order = np.argsort(block.homes[histogram[0]])
    hubs, bins, counts = (column[home_order] for column in histogram)
    unconverged = (bounds < prev_bounds) | (bounds == UNBOUNDED)
    return [
        block.keep(
            bounds=bounds, falling=unconverged[block.homes == block.number].any()
        ),
        block.send(block.readers, bounds=bounds[block.wanted]),
        block.send(
            block.homes[hubs], hubs=block.pages[hubs], bounds=bins, votes=counts
        ),
    ]


def _collect_page_bounds(block: Block, rows: pa.Table) -> list[pa.Table]:
    years = np.full(len(block.pages), block.year)
    columns = {
        "id": block.pages,
        "revision_year": years,
        "core_number": kept(rows, "bounds"),
    }
    return [pa.table(columns).filter(block.homes == block.number)]


def core_numbers(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the exact degree and core number of every page.

    Uses distributed k-core decomposition (Montresor, De Pellegrini and Miorandi, 2013). Upper
    bounds decrease monotonically, and each link block converges locally before sending its bounds
    to the others. A year with no changes has converged and is excluded from later iterations.
    """
    edges = materialize(neighbours(links))
    unconverged_years_agg = collect_set(when(col("falling"), col("revision_year")))
    with LinkBlocks(edges, split_hubs=True) as graph:
        messages = graph.rows.select(
            "block",
            lit(SOURCE_SENTINEL).alias("sender"),
            array_repeat(lit(UNBOUNDED), size("pages")).alias("bounds"),
            lit(None).cast("array<long>").alias("votes"),
        )
        results, stale_states, active_years = [messages.limit(0)], [], graph.years
        while active_years:
            for _ in range(STEPS_PER_WRITE):
                messages = graph.meet(
                    graph.deal(messages), _update_bounds, BOUNDS_SCHEMA
                )
            state, unconverged = materialize_measuring(messages, unconverged_years_agg)
            release_materialized(*stale_states)
            converged, active_years = (
                set(active_years) - set(unconverged or ()),
                unconverged or (),
            )
            if converged:
                results.append(
                    state.filter(graph.of_years(converged)).select(*results[0].columns)
                )
            messages, stale_states = state.filter(graph.of_years(active_years)), (
                [] if converged else [state]
            )
        final_state = graph.deal(
            reduce(DataFrame.union, results).filter(col("sender") == SOURCE_SENTINEL)
        )
        schema = "id long, revision_year int, core_number int"
        cores = materialize(graph.meet(final_state, _collect_page_bounds, schema))
    return (
        pages.select(*PAGE_KEY)
        .join(count_links(edges, "src", "degree"), PAGE_KEY, "left")
        .join(cores, PAGE_KEY, "left")
        .select("id", "revision_year", "degree", "core_number")
        .fillna(0)
    )


def triangles(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the degree, triangle count and clustering coefficient of every page.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. This caps out-degree
    at sqrt(2 * edges) and leaves hubs with almost no outgoing edges. Each triangle is found exactly
    once by intersecting two adjacency lists.
    """
    edges = materialize(neighbours(links))
    degrees = materialize(count_links(edges, "src", "degree"))
    oriented_adjacency = materialize(
        join_both_endpoints(edges, degrees, "degree")
        .filter(array("src_degree", "src") < array("dst_degree", "dst"))
        .groupBy("revision_year", col("src").alias("id"))
        .agg(collect_list("dst").alias("above"))
    )
    oriented_edges = oriented_adjacency.select(
        "revision_year",
        col("id").alias("src"),
        col("above").alias("above_src"),
        explode("above").alias("dst"),
    )
    triangle_counts = (
        join_endpoints(oriented_edges, dst=oriented_adjacency)
        .withColumn("apex", explode(array_intersect("above_src", "above")))
        .select("revision_year", explode(array("src", "dst", "apex")).alias("id"))
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("triangles"))
    )
    clustering = try_divide(
        2.0 * col("triangles"), col("degree") * (col("degree") - 1.0)
    )
    return (
        pages.select(*PAGE_KEY)
        .join(degrees, PAGE_KEY, "left")
        .join(triangle_counts, PAGE_KEY, "left")
        .fillna(0)
        .select(
            "id", "revision_year", "degree", "triangles", clustering.alias("clustering")
        )
    )
