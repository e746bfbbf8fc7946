"""Similarity queries for linked and unlinked pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from linkstrata.functions.sql import register_sql_functions
from linkstrata.functions.text import count_terms
from linkstrata.operators import similarity_reports
from linkstrata.operators.near_duplicates import find_similar_pages
from linkstrata.operators.nearest_pages import find_nearest_pages
from linkstrata.operators.scoring import content_drift, score_edges, score_links
from linkstrata.operators.years import latest_snapshot
from linkstrata.queries.links import DEFAULT_TITLE
from linkstrata.runtime.ordering import first_per_group
from linkstrata.runtime.scratch import materialize, resolve_output_folder
from linkstrata.runtime.skew import skew_join, repartition_if_small
from linkstrata.sources.reports import publish_csv
from linkstrata.sources.tables import read_page_snapshots

SIMILARITY_FUNCTIONS_QUERY = """
    WITH scored AS (
        SELECT id, revision_year,
               set_jaccard(map_keys(counts), map_keys(anchor_counts)) AS jaccard_similarity,
               set_jaccard(connected_pages, anchor_links) AS link_similarity,
               counts_cosine(counts, anchor_counts) AS cosine_similarity
        FROM {pairs}
    )
    SELECT *, blend_similarity(jaccard_similarity, link_similarity, cosine_similarity) AS similarity
    FROM scored
"""


def edge_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each year's edges by the text and link similarity of their source and target pages."""
    scored_edges = score_edges(read_page_snapshots(spark, data_dir))
    return publish_csv(
        scored_edges, resolve_output_folder(spark, "edge_similarity", output)
    )


def similarity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edge similarity scores by year."""
    return similarity_reports.similarity_by_year(
        score_edges(read_page_snapshots(spark, data_dir))
    )


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each year's edge similarity."""
    return similarity_reports.similarity_quantiles(
        score_edges(read_page_snapshots(spark, data_dir))
    )


def link_similarity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise similarity drift for each link scored in at least two years."""
    return similarity_reports.similarity_drift(
        score_links(read_page_snapshots(spark, data_dir))
    )


def top_related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar link targets per page and year."""
    return similarity_reports.top_related(
        score_links(read_page_snapshots(spark, data_dir))
    )


def page_content_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each page's content drift relative to its previous snapshot."""
    return content_drift(read_page_snapshots(spark, data_dir))


def sql_similarity_functions(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Score every page against the page named ``title`` in the same year using SQL functions."""
    register_sql_functions(spark)
    snapshots = read_page_snapshots(spark, data_dir)
    title_matches = snapshots.filter(lower("title") == lower(lit(title)))
    anchors = first_per_group(title_matches, ["revision_year"], "id").select(
        "revision_year",
        count_terms("token_clean").alias("anchor_counts"),
        col("connected_pages").alias("anchor_links"),
    )
    pages = repartition_if_small(snapshots, "id").withColumn(
        "counts", count_terms("token_clean")
    )
    pairs = skew_join(pages, materialize(anchors), ["revision_year"], ["id"])
    return spark.sql(SIMILARITY_FUNCTIONS_QUERY, pairs=pairs)


def similar_page_pairs(
    spark: SparkSession, data_dir: str, max_distance: float = 0.25
) -> DataFrame:
    """Find pairs of pages with near-duplicate text within each year."""
    snapshots = read_page_snapshots(spark, data_dir)
    return find_similar_pages(
        snapshots, max_distance=max_distance, within=["revision_year"]
    )


def similar_pages_across_years(
    spark: SparkSession,
    data_dir: str,
    old_year: int = 2010,
    new_year: int = 2018,
    max_distance: float = 0.5,
) -> DataFrame:
    """Match pages from ``old_year`` to pages with similar text in ``new_year``."""
    snapshots = read_page_snapshots(spark, data_dir)
    year_col = col("revision_year")
    return find_similar_pages(
        snapshots.filter(year_col == old_year),
        snapshots.filter(year_col == new_year),
        max_distance=max_distance,
    )


def approx_nearest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each page in the latest snapshot.

    Neighbours are ranked by the cosine similarity of their term vectors.
    """
    return find_nearest_pages(latest_snapshot(read_page_snapshots(spark, data_dir)))
