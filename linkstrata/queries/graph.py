"""Queries about the structure of the yearly link graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from linkstrata.graph import cohesion, communities, components, paths, ranking, two_hops
from linkstrata.operators.links import PAGE_KEY, as_graph_edges, resolve_links
from linkstrata.operators.scoring import score_edges
from linkstrata.operators.years import latest_snapshot
from linkstrata.queries.links import DEFAULT_TITLE
from linkstrata.runtime.scratch import materialize
from linkstrata.sources.tables import read_page_snapshots, read_table


def _load_yearly_graphs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = read_page_snapshots(spark, data_dir)
    return pages, resolve_links(pages)


def _load_latest_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = latest_snapshot(read_page_snapshots(spark, data_dir))
    return pages, resolve_links(pages)


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 pages by PageRank for each year."""
    snapshots = read_page_snapshots(spark, data_dir)
    return ranking.get_top_ranked_pages(
        snapshots, ranking.compute_yearly_ranks(snapshots)
    )


def rank_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each page's PageRank changed over time."""
    snapshots = read_page_snapshots(spark, data_dir)
    return ranking.compute_rank_trajectories(
        snapshots, ranking.compute_yearly_ranks(snapshots)
    )


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly PageRank with edges weighted by similarity."""
    snapshots = read_page_snapshots(spark, data_dir)
    edges = as_graph_edges(score_edges(snapshots), "similarity")
    return ranking.pagerank(snapshots, edges, weight=col("similarity"))


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each labelled topic in the latest snapshot."""
    pages, links = _load_latest_graph(spark, data_dir)
    seed_pages = (
        read_table(spark, data_dir, "page_topics")
        .dropna()
        .join(pages, "id", "left_semi")
    )
    return ranking.personalized_pagerank(seed_pages, links)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page and year."""
    return ranking.compute_hits_scores(*_load_yearly_graphs(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of each year's graph."""
    return components.weak_components(*_load_yearly_graphs(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and classify pages relative to the largest one."""
    return components.strong_components(*_load_yearly_graphs(spark, data_dir))


def distance_to_page(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Compute yearly shortest-path distances from every page to the page with the given title."""
    pages, links = _load_yearly_graphs(spark, data_dir)
    targets = pages.filter(lower("title") == lower(lit(title))).select(*PAGE_KEY)
    return paths.compute_distances_to(targets, pages, links)


def approx_reach_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of page pairs reachable within one to six hops in each year."""
    return paths.reachable_pairs(*_load_yearly_graphs(spark, data_dir))


def approx_bridge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality for pages in the latest snapshot."""
    pages, links = _load_latest_graph(spark, data_dir)
    return paths.betweenness(pages.select("id", "title"), links)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of each year's graph."""
    return cohesion.core_numbers(*_load_yearly_graphs(spark, data_dir))


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient per year."""
    return cohesion.triangles(*_load_yearly_graphs(spark, data_dir))


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five missing links for each page in the latest snapshot."""
    return two_hops.suggest_links(*_load_latest_graph(spark, data_dir))


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs co-cited by at least three pages, per year."""
    return two_hops.cocited_pages(resolve_links(read_page_snapshots(spark, data_dir)))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in each year's graph."""
    return communities.detect_communities(*_load_yearly_graphs(spark, data_dir))


def community_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report community formation, merge, split and dissolution events across years."""
    return communities.detect_community_events(
        materialize(link_communities(spark, data_dir))
    )
