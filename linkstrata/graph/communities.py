"""Louvain community detection and tracking of community evolution across yearly snapshots."""

import sys
from contextlib import nullcontext
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from linkstrata.graph.components import LABEL_KEYS, compose_labels, assign_group_ids
from linkstrata.graph.link_blocks import Block, NamedArrays
from linkstrata.graph.messages import Adjacency
from linkstrata.operators.links import LINK_KEY, PAGE_KEY, neighbours
from linkstrata.operators.years import Years
from linkstrata.runtime.ragged import find_runs
from linkstrata.runtime.scratch import release_materialized, materialize
from linkstrata.runtime.skew import skew_join

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVING_PERCENT = 70
# A year keeps iterating while its modularity gain per move round or level exceeds these thresholds.
MIN_MOVE_GAIN = 0.01
MIN_LEVEL_GAIN = 0.002
CANDIDATE_COLUMNS = ["label", "label_volume"]
CANDIDATES_SCHEMA = (
    "id long, revision_year int, volume long, total long, current long, "
    "options array<struct<label: long, label_volume: long, weight: double>>"
)


def _in_years(years: list[int]) -> Column:
    return col("revision_year").isin(years)


def _sum_by_year(df: DataFrame, value: Column) -> dict[int, float]:
    """Sum ``value`` per year, using decimals so the result does not depend on row order."""
    sums = df.groupBy("revision_year").agg(F.sum(value.cast("decimal(28, 20)")))
    return {year: float(total) for year, total in sums.collect()}


def _find_candidate_communities(
    block: Block, own: NamedArrays, linked: NamedArrays, split: bool
) -> pa.Table:
    """List each vertex's current and adjacent communities with its total edge weight to each.

    Covers only split hubs if ``split`` is true, and only unsplit vertices otherwise.
    """
    num_pages = len(block.pages)
    labels, volumes = (
        np.concatenate([own[name], linked[name]]) for name in CANDIDATE_COLUMNS
    )
    labels, first_indices, codes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    selected = np.flatnonzero(block.split == split)
    is_self_loop = block.own_targets()[block.targets] == block.sources
    link_mask = (block.split[block.sources] == split) & ~is_self_loop
    vertices = np.concatenate([selected, block.sources[link_mask]])
    candidate_codes = np.concatenate(
        [codes[selected], codes[num_pages:][block.targets[link_mask]]]
    )
    pairs, inverse = np.unique(
        vertices * len(labels) + candidate_codes, return_inverse=True
    )
    weights = np.bincount(
        inverse[len(selected) :], block.weights[link_mask], len(pairs)
    ).astype(float)
    vertices, candidate_codes = np.divmod(pairs, len(labels))
    candidates = pa.StructArray.from_arrays(
        [labels[candidate_codes], volumes[first_indices][candidate_codes], weights],
        [*CANDIDATE_COLUMNS, "weight"],
    )
    return pa.table(
        {
            "id": block.pages[selected],
            "revision_year": np.full(len(selected), block.year),
            "volume": own["volume"][selected],
            "total": own["total"][selected],
            "current": own["label"][selected],
            "options": pa.ListArray.from_arrays(find_runs(vertices)[1], candidates),
        }
    )


def _run_move_step(
    graph: Adjacency, state: DataFrame, seed: int, first: bool
) -> DataFrame:
    """Move a pseudo-random subset of vertices to the adjacent community with the highest gain.

    ``state`` holds each vertex's ``label``, its ``volume`` (weighted degree) and the year's
    ``total`` volume. Moving all vertices at once would make neighbours oscillate between labels.
    ``standing`` is the vertex's modularity contribution before the move, up to a constant.
    """
    volumes = state.groupBy(*LABEL_KEYS).agg(F.sum("volume").alias("label_volume"))
    vertex_cols = [*PAGE_KEY, "volume", "total"]
    vertices = skew_join(state, volumes, LABEL_KEYS, ["id"]).select(
        *vertex_cols, *CANDIDATE_COLUMNS
    )

    def is_current(candidate: Column) -> Column:
        return candidate["label"] == col("current")

    def compute_gain(candidate: Column) -> Column:
        other_volume = candidate["label_volume"] - when(
            is_current(candidate), col("volume")
        ).otherwise(0)
        return candidate["weight"] - other_volume / col("total") * col("volume")

    def score_candidate(candidate: Column) -> Column:
        label = candidate["label"]
        vertex_hash = xxhash64("id", lit(seed))
        can_move = pmod(vertex_hash, lit(100)) < MOVING_PERCENT
        if first:
            # Any singleton can move, but only to a label with a lower hash, to prevent swaps.
            can_move = xxhash64(label, lit(seed)) < vertex_hash
        sort_key = struct(
            compute_gain(candidate),
            is_current(candidate),
            xxhash64(label),
            label.alias("label"),
        )
        return when(is_current(candidate) | can_move, sort_key)

    def get_candidates(split: bool) -> DataFrame:
        return graph.blocks.meet_pages(
            vertices,
            CANDIDATE_COLUMNS,
            partial(_find_candidate_communities, split=split),
            CANDIDATES_SCHEMA,
        )

    best = array_max(transform("options", score_candidate))
    contribution = array_max(
        transform(F.filter("options", is_current), compute_gain)
    ) / col("total")
    next_state = get_candidates(split=False).select(
        *vertex_cols, best["label"], contribution
    )
    if graph.blocks.has_split_hubs:
        # Only split hubs' candidates are shuffled. Their partial weights are summed per label.
        next_state = next_state.union(
            get_candidates(split=True)
            .select(*vertex_cols, "current", inline("options"))
            .groupBy(*vertex_cols, "current", *CANDIDATE_COLUMNS)
            .agg(
                array(
                    struct(*CANDIDATE_COLUMNS, F.sum("weight").alias("weight"))
                ).alias("options")
            )
            .groupBy(*vertex_cols)
            .agg(F.max(best)["label"], F.max(contribution))
        )
    return next_state.toDF(*vertex_cols, "label", "standing")


def _label_link_endpoints(graph: Adjacency, labels: DataFrame) -> DataFrame:
    """Return links with the source vertex as ``id`` and endpoint labels as ``src`` and ``dst``."""

    def relabel(block: Block, own: NamedArrays, linked: NamedArrays) -> pa.Table:
        return pa.table(
            {
                "id": block.pages[block.sources],
                "revision_year": np.full(len(block.sources), block.year),
                "src": own["label"][block.sources],
                "dst": linked["label"][block.targets],
                "weight": block.weights.astype(np.int64),
            }
        )

    schema = "id long, revision_year int, src long, dst long, weight long"
    return graph.blocks.meet_pages(labels, ["label"], relabel, schema)


def _compute_vertex_volumes(weighted_links: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each vertex's ``volume`` and self-loop weight (``inside``), and join ``total``."""
    self_loop_weight = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
    return (
        weighted_links.groupBy("revision_year", col("src").alias("id"))
        .agg(F.sum("weight").alias("volume"), self_loop_weight.alias("inside"))
        .join(broadcast(totals), "revision_year")
    )


def _compute_modularity(
    weighted_links: DataFrame, totals: DataFrame
) -> dict[int, float]:
    """Compute modularity per year, treating each vertex as its own community."""
    return _sum_by_year(
        _compute_vertex_volumes(weighted_links, totals),
        expr("inside / total - pow(volume / total, 2)"),
    )


def _run_local_moves(graph: Adjacency, totals: DataFrame, level: int) -> DataFrame:
    """Run local moves from singleton communities until each year converges; return the labels."""
    state = materialize(
        _compute_vertex_volumes(graph.links, totals).withColumn("label", col("id"))
    )
    converged_labels, prev_scores = [], {}
    for step in count():
        state = materialize(
            _run_move_step(graph, state, level << 16 | step, first=step == 0)
        )
        scores = _sum_by_year(state, col("standing"))
        active_years = [
            year
            for year in scores
            if not prev_scores or scores[year] - prev_scores[year] > MIN_MOVE_GAIN
        ]
        if len(active_years) < len(scores) or not scores:
            converged_labels.append(
                state.filter(~_in_years(active_years)).select(*PAGE_KEY, "label")
            )
        if not active_years:
            return reduce(DataFrame.union, converged_labels)
        state, prev_scores = state.filter(_in_years(active_years)), scores


def _compute_community_labels(page_graph: Adjacency) -> DataFrame:
    weighted_links = page_graph.links
    totals = materialize(
        weighted_links.groupBy("revision_year").agg(F.count("*").alias("total"))
    )
    labels = materialize(
        page_graph.senders().select(*PAGE_KEY, col("id").alias("label"))
    )
    prev_scores = _compute_modularity(weighted_links, totals)
    for level in count():
        if not prev_scores:
            return labels
        with Adjacency(weighted_links) if level else nullcontext(page_graph) as graph:
            level_labels = _run_local_moves(graph, totals, level)
            weighted_links = materialize(
                _label_link_endpoints(graph, level_labels)
                .groupBy(*LINK_KEY)
                .agg(F.sum("weight").alias("weight"))
            )
        scores = _compute_modularity(weighted_links, totals)
        improved_years = [year for year in scores if scores[year] > prev_scores[year]]
        stale_labels = labels
        labels = materialize(
            compose_labels(labels, level_labels.filter(_in_years(improved_years)))
        )
        release_materialized(stale_labels)
        prev_scores = {
            year: scores[year]
            for year in scores
            if scores[year] - prev_scores[year] > MIN_LEVEL_GAIN
        }
        weighted_links = weighted_links.filter(_in_years(list(prev_scores)))


def detect_communities(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Detect communities in each year's undirected graph with a parallel Louvain algorithm.

    After each level's local moves, communities become the vertices of the next level (Blondel et
    al., 2008). Each year stops when its modularity stops improving. Randomness is hash-based, so a
    year's result depends only on that year's links.
    """
    with Adjacency(neighbours(links).withColumn("weight", lit(1))) as graph:
        labels = _compute_community_labels(graph)
        degrees = materialize(
            _label_link_endpoints(graph, labels)
            .groupBy(*PAGE_KEY)
            .agg(
                F.count("*").alias("degree"),
                count_if(col("src") == col("dst")).alias("inner_degree"),
            )
        )
    return (
        assign_group_ids(pages, labels, "community")
        .join(degrees, PAGE_KEY, "left")
        .select(
            "id",
            "revision_year",
            "degree",
            "community_id",
            "community_size",
            "inner_degree",
        )
        .fillna(0)
    )


def detect_community_events(
    memberships: DataFrame, min_size: int = 2, min_overlap: float = 0.3
) -> DataFrame:
    """Classify lifecycle events per snapshot for communities with at least ``min_size`` pages.

    Communities in consecutive snapshots match if they share at least a ``min_overlap`` fraction of
    the smaller one's pages. ``origin`` is birth, continuation, split (its predecessor has several
    successors) or merge. ``fate`` is end, continuation, merge (its successor has several
    predecessors), split, or open in the latest year. ``predecessor_id`` and ``successor_id``
    identify the matches with the most shared pages.
    """
    years = Years(memberships)
    community_key = ["revision_year", "community_id"]
    members = memberships.filter(col("community_size") >= min_size)
    parent_members = members.select(
        *PAGE_KEY,
        col("revision_year").alias("parent_year"),
        col("community_id").alias("parent_id"),
        col("community_size").alias("parent_size"),
    )
    matches = materialize(
        members.join(years.moved_to_next(parent_members), PAGE_KEY)
        .groupBy(
            *community_key, "community_size", "parent_year", "parent_id", "parent_size"
        )
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") >= min_overlap * least("community_size", "parent_size"))
    )
    parent_key = ["parent_year", "parent_id"]
    parent_counts = matches.groupBy(*community_key).agg(F.count("*").alias("parents"))
    child_counts = matches.groupBy(*parent_key).agg(F.count("*").alias("heirs"))
    matches = matches.join(parent_counts, community_key).join(child_counts, parent_key)
    is_merge = F.max("parents") > 1
    is_split = F.max("heirs") > 1
    origins = matches.groupBy(*community_key).agg(
        when(is_merge, "merge")
        .when(is_split, "split")
        .otherwise("continuation")
        .alias("origin"),
        min_by("parent_id", struct(-col("shared"), "parent_id")).alias(
            "predecessor_id"
        ),
    )
    outcomes = (
        matches.groupBy(*parent_key)
        .agg(
            when(is_split, "split").when(is_merge, "merge").otherwise("continuation"),
            min_by("community_id", struct(-col("shared"), "community_id")),
        )
        .toDF(*community_key, "fate", "successor_id")
    )
    default_outcome = when(col("revision_year") == years.from_end(), "open").otherwise(
        "end"
    )
    return (
        members.select(*community_key, "community_size")
        .distinct()
        .join(origins, community_key, "left")
        .join(outcomes, community_key, "left")
        .withColumns(
            {
                "origin": coalesce("origin", lit("birth")),
                "fate": coalesce("fate", default_outcome),
            }
        )
    )
