"""Page importance scores: PageRank, personalised PageRank and HITS."""

import math
import sys
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    size,
    struct,
    try_element_at,
)

from linkstrata.graph.link_blocks import (
    SOURCE_SENTINEL,
    Block,
    LinkBlocks,
    kept,
    concat_messages,
)
from linkstrata.graph.messages import Adjacency, iterate_with_checkpoints
from linkstrata.operators.links import (
    LINK_KEY,
    PAGE_KEY,
    as_graph_edges,
    resolve_multi_year_edges,
    reverse_links,
)
from linkstrata.operators.years import Years, page_versions
from linkstrata.runtime.ordering import top_per_group
from linkstrata.runtime.ragged import flat
from linkstrata.runtime.scratch import release_materialized, materialize, temporarily
from linkstrata.runtime.skew import skew_join

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESET_PROBABILITY = 0.15
TOLERANCE = 1e-4
STEPS_PER_WRITE = 8
STEPS_PER_PASS = 8
FLOW_SCHEMA = "block int, sender int, amounts array<double>"
STATE_SCHEMA = "block int, revision_year int, pages array<long>, ranks array<double>, changes array<double>"


def _build_transitions(edges: DataFrame, weight: Column) -> DataFrame:
    """Merge parallel edges and compute each link's ``share`` of its source's outgoing weight."""
    total_out_weight = F.sum("weight").over(Window.partitionBy("src", "revision_year"))
    return (
        edges.repartition("src")
        .groupBy(*LINK_KEY)
        .agg(F.sum(weight).alias("weight"))
        .filter(col("weight") > 0)
        .select(*LINK_KEY, (col("weight") / total_out_weight).alias("share"))
    )


def _solve_extrapolation_weights(dot_products: list[float]) -> list[float]:
    """Solve for weights that sum to 1 and minimise the norm of a pass's weighted sum of deltas."""
    gram = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    rows, columns = np.triu_indices(STEPS_PER_PASS)
    gram[rows, columns] = gram[columns, rows] = dot_products
    regularised = gram / (gram.trace() or 1) + 1e-10 * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(regularised, np.ones(STEPS_PER_PASS))
    return (weights / weights.sum()).tolist()


def _sum_incoming_deltas(block: Block, rows: pa.Table) -> np.ndarray:
    return np.bincount(block.wanted, concat_messages(rows, "amounts"), len(block.pages))


def _propagate_deltas(
    block: Block, rows: pa.Table, damping: float, offset: float | None = None
) -> list[pa.Table]:
    """Propagate the incoming rank deltas plus ``offset``, or the stored deltas if it is None."""
    deltas = (
        kept(rows, "amounts")
        if offset is None
        else _sum_incoming_deltas(block, rows) + offset
    )
    transition_probs = (
        block.weights / np.bincount(block.sources, block.weights)[block.sources]
    )
    target_sums = np.bincount(
        block.targets, damping * deltas[block.sources] * transition_probs
    )
    return [block.send(block.target_homes, amounts=target_sums)]


def _build_pass_history(block: Block, rows: pa.Table, offset: float) -> list[pa.Table]:
    """Return a pass's initial ranks, its per-step deltas and their pairwise dot products."""
    messages_by_step = (
        rows.filter(pc.equal(rows["step"], step)) for step in range(STEPS_PER_PASS)
    )
    deltas = np.array(
        [_sum_incoming_deltas(block, messages) for messages in messages_by_step], float
    )
    deltas[0] += offset
    row = block.keep(
        pages=block.pages,
        ranks=kept(rows, "amounts"),
        changes=deltas.ravel(),
        products=np.einsum("ip,jp->ij", deltas, deltas)[
            np.triu_indices(STEPS_PER_PASS)
        ],
        movement=np.abs(deltas[-1]).max(),
    )
    return [row]


@contextmanager
def _run_pass(
    graph: LinkBlocks, state: DataFrame, damping: float, offset: float
) -> Iterator[DataFrame]:
    """Run `STEPS_PER_PASS` steps and yield the output of `_build_pass_history`.

    The first step adds ``offset`` to each page. Each step's messages are cached in their
    destination partitions and reused by the next step and by the history.
    """

    def route_state(column: str) -> DataFrame:
        return graph.deal(
            state.selectExpr(
                "block", f"{SOURCE_SENTINEL} AS sender", f"{column} AS amounts"
            )
        )

    def cache_eagerly(rows: DataFrame) -> DataFrame:
        cleanup.callback(rows.persist().unpersist)
        rows.write.format("noop").mode("overwrite").save()
        return rows

    with ExitStack() as cleanup:
        messages, step_dfs = route_state("changes"), [
            route_state("ranks").withColumn("step", lit(-1))
        ]
        for step, step_offset in enumerate(
            [None, offset, *[0.0] * (STEPS_PER_PASS - 2)]
        ):
            messages = graph.meet(
                messages,
                partial(_propagate_deltas, damping=damping, offset=step_offset),
                FLOW_SCHEMA,
            )
            if step == STEPS_PER_PASS // 2:
                # Truncate the lineage, since each nested cache slows down query planning.
                messages = cleanup.enter_context(temporarily(messages))
            messages = cache_eagerly(graph.deal(messages))
            step_dfs.append(messages.withColumn("step", lit(step)))
        all_messages = reduce(DataFrame.union, step_dfs)
        schema = f"{STATE_SCHEMA}, products array<double>, movement double"
        yield cache_eagerly(
            graph.meet(
                all_messages, partial(_build_pass_history, offset=offset), schema
            )
        )


def _compute_yearly_extrapolation(
    history: DataFrame,
) -> tuple[dict[int, list[float]], float]:
    """Return each year's extrapolation weights and the last step's maximum absolute delta.

    Uses reduced rank extrapolation (Sidi, 2008) to minimise the residual. Only a few dozen sums per
    year are collected to the driver.
    """
    sums = (
        F.sum(col("products")[pair]) for pair in range(math.comb(STEPS_PER_PASS + 1, 2))
    )
    yearly_stats = (
        history.groupBy("revision_year").agg(array(*sums), F.max("movement")).collect()
    )
    weights_by_year = {
        year: _solve_extrapolation_weights(products)
        for year, products, _ in yearly_stats
    }
    return weights_by_year, max(
        (max_delta for *_, max_delta in yearly_stats), default=0.0
    )


def _extrapolate_ranks(
    history: DataFrame, weights_by_year: dict[int, list[float]]
) -> DataFrame:
    """Combine a pass's per-step ``ranks`` and ``changes`` using each year's weights."""

    def extrapolate_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            weights = np.array(weights_by_year[row["revision_year"][0].as_py()])[
                :, None
            ]
            deltas = flat(row["changes"]).reshape(STEPS_PER_PASS, -1)
            ranks = flat(row["ranks"]) + (
                weights[::-1].cumsum(axis=0)[::-1] * deltas
            ).sum(axis=0)
            row = row.drop_columns(["ranks", "changes"]).append_column(
                "ranks", pa.array([ranks])
            )
            yield row.append_column(
                "changes", pa.array([(weights * deltas).sum(axis=0)])
            )

    return history.drop("products", "movement").mapInArrow(
        extrapolate_blocks, STATE_SCHEMA
    )


def _solve_pagerank(
    graph: LinkBlocks, reset_prob: float, tolerance: float
) -> DataFrame:
    """Compute the unnormalised PageRank ``value`` of each linked page.

    Iterates until a step changes no value by more than ``tolerance``. Each step propagates only the
    previous step's deltas, pre-aggregated by target and block.

    Values are extrapolated between passes until progress stalls. This roughly halves the number of
    steps and does not affect correctness, since the iteration converges from any starting point.
    """
    ones = array_repeat(lit(1.0), size("pages"))
    state = graph.rows.select("block", ones.alias("ranks"), ones.alias("changes"))
    last_step_weights = [0.0] * (STEPS_PER_PASS - 1) + [1.0]
    max_delta = math.inf
    extrapolating = True
    offset = reset_prob - 1.0
    while max_delta > tolerance:
        with _run_pass(graph, state, 1 - reset_prob, offset) as history:
            prev_max_delta = max_delta
            weights_by_year, max_delta = _compute_yearly_extrapolation(history)
            extrapolating &= tolerance < max_delta < 0.9 * prev_max_delta
            weights_by_year = (
                weights_by_year
                if extrapolating
                else dict.fromkeys(weights_by_year, last_step_weights)
            )
            prev_state, state, offset = (
                state,
                materialize(_extrapolate_ranks(history, weights_by_year)),
                0.0,
            )
        release_materialized(prev_state)
    exploded_ranks = inline(arrays_zip("pages", "ranks")).alias("id", "value")
    return state.select("revision_year", exploded_ranks)


def pagerank(
    pages: DataFrame,
    edges: DataFrame,
    weight: Column | None = None,
    reset_prob: float = RESET_PROBABILITY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(id, revision_year, rank)`` for all ``pages``, scaled to a mean of 1 per year.

    Parallel edges each count, edges without a positive ``weight`` are ignored, and dangling pages
    do not redistribute their rank. Isolated pages are excluded from the iteration. The edges are
    read three times, so materialize them if they are expensive to compute.
    """
    if not (0 < reset_prob <= 1 and tolerance > 0):
        raise ValueError("reset must be in (0, 1] and tolerance positive")
    weighted_edges = edges.select(
        *LINK_KEY, (lit(1) if weight is None else weight).alias("weight")
    )
    with LinkBlocks(weighted_edges.filter(col("weight") > 0)) as graph:
        raw_ranks = _solve_pagerank(graph, reset_prob, tolerance)
    # Join on id alone to avoid reshuffling pages that were exploded by year.
    rank_by_year = map_from_entries(collect_list(struct("revision_year", "value")))
    ranks_by_page = (
        raw_ranks.repartition("id")
        .groupBy("id")
        .agg(rank_by_year.alias("by_year"))
        .hint("merge")
    )
    value = coalesce(try_element_at("by_year", "revision_year"), lit(float(reset_prob)))
    values = (
        pages.select(*PAGE_KEY)
        .join(ranks_by_page, "id", "left")
        .select(*PAGE_KEY, value.alias("value"))
    )
    means = values.groupBy("revision_year").agg(avg("value").alias("mean"))
    return values.join(broadcast(means), "revision_year").select(
        "id", "revision_year", (col("value") / col("mean")).alias("rank")
    )


def compute_yearly_ranks(
    snapshots: DataFrame, edges: DataFrame | None = None, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute PageRank for each year that has an edge, over the pages of all years.

    Using the same page set every year makes ranks comparable over time. Pass ``edges`` if they are
    already materialized.
    """
    if edges is None:
        multi_year_edges = resolve_multi_year_edges(
            snapshots.withColumn("years", array("revision_year"))
        )
        materialized_edges = materialize(
            multi_year_edges.select("id", "id_linked", "years")
        )
        edges = as_graph_edges(
            materialized_edges.withColumn("revision_year", explode("years"))
        )
    years = lit(Years(edges).values).cast("array<int>")
    pages = (
        snapshots.select("id").distinct().withColumn("revision_year", explode(years))
    )
    return pagerank(pages, edges, tolerance=tolerance)


def get_top_ranked_pages(
    snapshots: DataFrame, ranks: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` highest-ranked pages among those that exist in each year."""
    ranked_pages = snapshots.select(*PAGE_KEY, "title").join(ranks, PAGE_KEY)
    top_pages = top_per_group(
        ranked_pages, ["revision_year"], [desc("rank"), "id"], top_n
    )
    return top_pages.select("revision_year", "id", "title", "rank", "position")


def compute_rank_trajectories(snapshots: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute each page's first, last and peak rank over the ranked years in which it exists.

    Titles are joined to ranks on id alone, so the aggregation can reuse the join's partitioning.
    """
    matching_years = F.filter("years", lambda year: year == col("revision_year"))
    return (
        page_versions(snapshots, "title")
        .join(ranks, "id")
        .select("id", "title", "rank", explode(matching_years).alias("revision_year"))
        .groupBy("id")
        .agg(
            max_by("title", "revision_year").alias("title"),
            count("*").cast("int").alias("ranked_years"),
            F.min("revision_year").alias("first_year"),
            F.max("revision_year").alias("last_year"),
            min_by("rank", "revision_year").alias("first_rank"),
            max_by("rank", "revision_year").alias("last_rank"),
            F.max("rank").alias("peak_rank"),
        )
        .withColumn("growth", col("last_rank") / col("first_rank"))
    )


def personalized_pagerank(
    sources: DataFrame,
    links: DataFrame,
    steps: int = 30,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Compute one year's personalised PageRank per topic, seeded by ``(topic, id)`` sources."""
    key = ["topic", "id"]
    seed_weights = sources.groupBy("topic").agg((1 / count("*")).alias("score"))
    initial_scores = materialize(
        skew_join(sources, seed_weights, ["topic"], ["id"]).select(*key, "score")
    )
    reset_scores = initial_scores.withColumn("score", reset_prob * col("score"))
    contribution = ((1 - reset_prob) * col("score") * col("share")).alias("score")
    with Adjacency(
        _build_transitions(links, lit(1)).drop("revision_year"), scope=()
    ) as graph:

        def update_scores(scores: DataFrame) -> DataFrame:
            contributions = (
                graph.send(scores).select(*key, contribution).union(reset_scores)
            )
            return contributions.groupBy(*key).agg(F.sum("score").alias("score"))

        scores = iterate_with_checkpoints(
            initial_scores, update_scores, steps, STEPS_PER_WRITE
        )
    source_flags = initial_scores.select(*key, lit(True).alias("is_source"))
    return (
        scores.filter(col("score") > 0)
        .join(source_flags, key, "left")
        .fillna({"is_source": False})
    )


def _normalize_by_year(scores: DataFrame) -> DataFrame:
    totals = scores.groupBy("revision_year").agg(F.sum("value").alias("total"))
    normalized = (col("value") / col("total")).alias("value")
    return scores.join(broadcast(totals), "revision_year").select(*PAGE_KEY, normalized)


def compute_hits_scores(
    pages: DataFrame, links: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute HITS scores in ``steps`` iterations; each sums to 1 over a year that has links.

    The updates are linear, so normalising periodically gives the same result as normalising after
    every iteration, and is enough to prevent overflow.
    """

    def aggregate_messages(graph: Adjacency, scores: DataFrame) -> DataFrame:
        return graph.send(scores).groupBy(*PAGE_KEY).agg(F.sum("value").alias("value"))

    with Adjacency(links) as forward, Adjacency(
        reverse_links(forward.links)
    ) as backward:

        def update_authorities(authorities: DataFrame) -> DataFrame:
            return aggregate_messages(
                forward, aggregate_messages(backward, authorities)
            )

        authorities = materialize(
            aggregate_messages(
                forward, pages.select(*PAGE_KEY, lit(1.0).alias("value"))
            )
        )
        checkpoint_interval = STEPS_PER_WRITE // 2
        for completed_steps in range(1, steps, checkpoint_interval):
            prev_authorities = authorities
            authorities = iterate_with_checkpoints(
                _normalize_by_year(prev_authorities),
                update_authorities,
                min(checkpoint_interval, steps - completed_steps),
                checkpoint_interval,
            )
            release_materialized(prev_authorities)
        hubs = materialize(aggregate_messages(backward, authorities))
    return (
        pages.select(*PAGE_KEY)
        .join(
            _normalize_by_year(hubs).withColumnRenamed("value", "hub"), PAGE_KEY, "left"
        )
        .join(
            _normalize_by_year(authorities).withColumnRenamed("value", "authority"),
            PAGE_KEY,
            "left",
        )
        .select("id", "revision_year", "hub", "authority")
        .fillna(0.0, ["hub", "authority"])
    )
