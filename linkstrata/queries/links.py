"""Queries that resolve and count links in the yearly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from linkstrata.operators import evolution, link_reports, link_text
from linkstrata.operators.links import explode_links, page_names, resolve_edges
from linkstrata.operators.scoring import EDGE_COLUMNS
from linkstrata.runtime.scratch import resolve_output_folder
from linkstrata.sources.reports import publish_csv, write_csv
from linkstrata.sources.tables import read_page_snapshots, read_stop_words, read_table

DEFAULT_TITLE = "velmora"


def page_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the graph's vertices: distinct pairs of page ID and lowercase title across all years."""
    return page_names(read_page_snapshots(spark, data_dir))


def link_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page's yearly links into one row per raw link target."""
    return explode_links(
        read_page_snapshots(spark, data_dir), "id", "revision_year", "title"
    )


def link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve link targets to pages by title within the same year, excluding self-links."""
    return resolve_edges(read_page_snapshots(spark, data_dir)).select(*EDGE_COLUMNS)


def links_per_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the number of edges at the end of each year."""
    path = resolve_output_folder(spark, "links_per_year", output)
    report = link_reports.edges_per_year(link_resolve(spark, data_dir))
    return publish_csv(report, path).orderBy("revision_year")


def links_per_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each page's outgoing edge count, summed over all years."""
    report = link_reports.edges_per_page(link_resolve(spark, data_dir))
    return publish_csv(report, resolve_output_folder(spark, "links_per_page", output))


def links_per_page_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each page's outgoing edge count per year."""
    report = link_reports.edges_per_page_year(link_resolve(spark, data_dir))
    return publish_csv(
        report, resolve_output_folder(spark, "links_per_page_year", output)
    )


def distinct_link_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List distinct link targets across all snapshots, including unresolved targets."""
    targets = link_reports.link_targets(read_page_snapshots(spark, data_dir))
    write_csv(
        targets,
        resolve_output_folder(spark, "distinct_link_targets", output),
        header=False,
    )
    return targets


def page_link_targets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    title: str = DEFAULT_TITLE,
) -> DataFrame:
    """List distinct link targets across all snapshots for the page with the given title."""
    targets = link_reports.link_targets(read_page_snapshots(spark, data_dir), title)
    write_csv(
        targets, resolve_output_folder(spark, "page_link_targets", output), header=False
    )
    return targets


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's incoming, outgoing and mutual links per year."""
    return link_reports.page_degrees(read_page_snapshots(spark, data_dir))


def graph_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and degree statistics for each year's link graph."""
    return link_reports.graph_growth(read_page_snapshots(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved link targets and the year a matching page was later created, if any."""
    return link_reports.wanted_pages(read_page_snapshots(spark, data_dir))


def unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that mention another page's title without linking to it, per year."""
    return link_text.find_unlinked_mentions(
        read_page_snapshots(spark, data_dir), read_stop_words(spark, data_dir)
    )


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages added, edited, carried forward, renamed and removed per year."""
    return evolution.compute_snapshot_turnover(read_page_snapshots(spark, data_dir))


def link_churn_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links added, retained and removed per year."""
    return evolution.compute_link_churn(read_page_snapshots(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that broke because their target was renamed or removed."""
    return evolution.broken_links(read_table(spark, data_dir, "link_snapshots"))


def captured_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that resolve to a different page because the target title was reassigned."""
    return evolution.find_retargeted_links(
        read_table(spark, data_dir, "link_snapshots")
    )


def link_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals of consecutive snapshot years in which each link existed."""
    return evolution.link_lifespans(read_page_snapshots(spark, data_dir))
