"""Build a scored link graph, reports, exports and ranks from the snapshot job's yearly output."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from linkstrata.functions.similarity import DEFAULT_WEIGHTS, SimilarityWeights
from linkstrata.graph.ranking import TOLERANCE, compute_yearly_ranks
from linkstrata.operators import link_reports
from linkstrata.operators.links import (
    PAGE_KEY,
    as_graph_edges,
    latest_names,
    page_names,
)
from linkstrata.operators.scoring import score_edges
from linkstrata.plans.snapshot_job import SnapshotBuild, run_snapshot_job
from linkstrata.runtime.files import resolve_save_mode
from linkstrata.runtime.scratch import materialize
from linkstrata.sources import graph_files
from linkstrata.sources.reports import read_csv, write_csv

RANKING_SCHEMA = (
    "id long, name string, revision_year int, "
    "rank double, out_edges long, mean_similarity double"
)


class GraphBuild(NamedTuple):
    """Graph job result: the scored edges, and the named ranks read back from their CSV report."""

    scored_edges: DataFrame
    named_ranks: DataFrame

    def rankings(self) -> DataFrame:
        """Join each page's rank with its out-degree and mean outgoing edge similarity."""
        edge_stats = self.scored_edges.groupBy(*PAGE_KEY).agg(
            count("*").alias("out_edges"), avg("similarity").alias("mean_similarity")
        )
        joined = self.named_ranks.join(edge_stats, PAGE_KEY, "left").fillna(
            {"out_edges": 0}
        )
        return joined.select(*self.named_ranks.columns, "out_edges", "mean_similarity")


def _write_edge_outputs(
    snapshots: DataFrame, scored: DataFrame, output: str, mode: str
) -> None:
    edges = as_graph_edges(scored, "similarity")
    reports = {
        "edge_similarity": scored,
        "links_per_year": link_reports.edges_per_year(scored),
        "links_per_page": link_reports.edges_per_page(scored),
        "links_per_page_year": link_reports.edges_per_page_year(scored),
        "graph_store/nodes": graph_files.build_node_load_table(page_names(snapshots)),
        "graph_store/relationships": graph_files.build_relationship_load_table(edges),
    }
    for name, df in reports.items():
        write_csv(df, f"{output}/{name}", mode=mode)
    graph_files.write_graph_text(
        latest_names(snapshots), edges, f"{output}/graph_text", mode
    )


def run_graph_job(
    snapshots: DataFrame,
    output: str,
    overwrite: bool = False,
    weights: SimilarityWeights = DEFAULT_WEIGHTS,
    tolerance: float = TOLERANCE,
) -> GraphBuild:
    """Score the edges of all years once, and write every report and export under ``output``.

    A background thread writes the edge outputs, using idle time between PageRank's short stages.
    """
    spark = snapshots.sparkSession
    mode = resolve_save_mode(spark, output, overwrite)
    scored = score_edges(snapshots, weights)
    with ThreadPoolExecutor(max_workers=1) as pool:
        write_outputs = inheritable_thread_target(spark)(_write_edge_outputs)
        write_future = pool.submit(write_outputs, snapshots, scored, output, mode)
        ranks = materialize(
            compute_yearly_ranks(snapshots, as_graph_edges(scored), tolerance)
        )
        write_future.result()
    named_ranks = page_names(snapshots).join(ranks, "id")
    graph_files.write_rank_text(ranks, f"{output}/ranks", mode)
    write_csv(named_ranks, f"{output}/named_ranks", mode=mode)
    return GraphBuild(
        scored, read_csv(spark, f"{output}/named_ranks", named_ranks.schema)
    )


def run_both_jobs(
    records: DataFrame,
    stop_words: Sequence[str],
    output: str,
    overwrite: bool = False,
    **snapshot_options,
) -> tuple[SnapshotBuild, GraphBuild | None]:
    """Run the snapshot job into ``<output>/history`` and the graph job into ``<output>/graph``.

    The graph job reads the snapshot job's output, and is skipped if there are duplicate titles.
    """
    resolve_save_mode(records.sparkSession, output, overwrite)
    snapshot_build = run_snapshot_job(
        records, stop_words, f"{output}/history", overwrite, **snapshot_options
    )
    if snapshot_build.duplicate_titles:
        return snapshot_build, None
    return snapshot_build, run_graph_job(
        snapshot_build.snapshots, f"{output}/graph", overwrite
    )
