"""Queries that export the link graph for external tools and return the exported data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkstrata.graph.ranking import compute_yearly_ranks
from linkstrata.operators.links import as_graph_edges, latest_names
from linkstrata.operators.scoring import score_edges
from linkstrata.operators.years import Years
from linkstrata.plans.graph_job import run_graph_job
from linkstrata.plans.graph_updates import NODE_SCHEMA, StoredGraph, upsert_nodes
from linkstrata.runtime.files import Location
from linkstrata.runtime.scratch import materialize, resolve_output_folder
from linkstrata.sources import graph_files
from linkstrata.sources.reports import read_csv, write_csv
from linkstrata.sources.tables import read_page_snapshots, read_table


def _scored_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    snapshots = read_page_snapshots(spark, data_dir)
    scored_edges = score_edges(snapshots, with_names=False)
    return latest_names(snapshots), as_graph_edges(scored_edges, "similarity")


def _union_vertices_and_edges(
    vertices: DataFrame, edges: DataFrame, vertex_kind: str
) -> DataFrame:
    vertex_rows = vertices.select(lit(vertex_kind).alias("kind"), "*")
    edge_rows = edges.withColumnRenamed("src", "id").withColumn("kind", lit("edge"))
    return vertex_rows.unionByName(edge_rows, allowMissingColumns=True)


def build_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the graph job on the snapshots and return every page's rank per year."""
    output_dir = resolve_output_folder(spark, "build_link_graph", output)
    return run_graph_job(read_page_snapshots(spark, data_dir), output_dir).named_ranks


def graph_text_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the vertices and edges for all years as text files."""
    output_dir = resolve_output_folder(spark, "graph_text_export", output)
    graph_files.write_graph_text(*_scored_graph(spark, data_dir), output_dir)
    return _union_vertices_and_edges(
        *graph_files.read_graph_text(spark, output_dir), "vertex"
    )


def rank_text_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every page's PageRank as text files partitioned by year, skipping edge scoring."""
    path = resolve_output_folder(spark, "rank_text_export", output)
    graph_files.write_rank_text(
        compute_yearly_ranks(read_page_snapshots(spark, data_dir)), path
    )
    return graph_files.read_rank_text(spark, path)


def gexf_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph for all years as a GEXF document for visualisation tools."""
    path = resolve_output_folder(spark, "gexf_export", output)
    graph_files.write_gexf(*_scored_graph(spark, data_dir), path)
    elements = _union_vertices_and_edges(*graph_files.read_gexf(spark, path), "node")
    return elements.withColumnsRenamed(
        {"kind": "element", "name": "label", "dst": "target"}
    )


def graph_store_node_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pages into a graph store's node table and write it as CSV for bulk loading."""
    path = f"{resolve_output_folder(spark, 'graph_store', output)}/nodes"
    existing_nodes = read_table(spark, data_dir, "store_nodes")
    if Location(spark, path).children():
        existing_nodes = existing_nodes.union(
            read_csv(spark, path, NODE_SCHEMA).select(*existing_nodes.columns)
        )
    nodes = materialize(
        upsert_nodes(existing_nodes, read_page_snapshots(spark, data_dir))
    )
    write_csv(nodes, path, mode="overwrite")
    return read_csv(spark, path, NODE_SCHEMA)


def graph_store_edge_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one typed relationship per edge for bulk loading, overwriting any previous output."""
    path = f"{resolve_output_folder(spark, 'graph_store', output)}/relationships"
    _, edges = _scored_graph(spark, data_dir)
    relationships = graph_files.build_relationship_load_table(edges)
    write_csv(relationships, path, mode="overwrite")
    return read_csv(spark, path, relationships.schema)


def graph_append_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the graph for prior years, append the latest year and report edge count changes."""
    snapshots = read_page_snapshots(spark, data_dir)
    graph = StoredGraph(
        spark, resolve_output_folder(spark, "graph_append_year", output)
    )
    year_col = col("revision_year")
    latest_year = Years(snapshots).from_end()
    graph.add_years(snapshots.filter(year_col < latest_year))
    graph.add_years(snapshots)
    added_counts = graph.counts(year_col == latest_year).withColumnRenamed(
        "edges", "edges_added"
    )
    return (
        graph.totals()
        .join(added_counts, ["id", "title"], "left")
        .fillna({"edges_added": 0})
        .select(
            "id",
            "title",
            (col("edges") - col("edges_added")).alias("edges_before"),
            "edges_added",
            col("edges").alias("edges_total"),
        )
    )
