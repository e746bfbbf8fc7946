"""Counts of edges, links and link strings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    when,
)

from linkstrata.operators.links import (
    NAME_KEY,
    PAGE_KEY,
    symmetrize_links,
    explode_links,
    mentions,
    resolve_links,
    yearly_names,
)


def edges_per_year(edges: DataFrame) -> DataFrame:
    return edges.groupBy("revision_year").count().orderBy("revision_year")


def edges_per_page(edges: DataFrame) -> DataFrame:
    """Count outgoing edges across all years. ``years`` counts each edge once per year it exists."""
    return edges.groupBy("id", "title").agg(count("*").alias("years"))


def edges_per_page_year(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id", "revision_year", "title").agg(
        count("*").alias("number_of_links")
    )


def link_targets(snapshots: DataFrame, title: str | None = None) -> DataFrame:
    """Return distinct raw link strings, optionally filtered by page ``title``, ignoring case."""
    if title is not None:
        snapshots = snapshots.filter(lower("title") == lower(lit(title)))
    return explode_links(snapshots).distinct()


def page_degrees(snapshots: DataFrame) -> DataFrame:
    """Count each page's incoming, outgoing and mutual links, and flag orphans and dead ends."""
    incoming = col("incoming")
    outgoing = col("outgoing")
    conditions = {
        "in_degree": incoming,
        "out_degree": outgoing,
        "mutual_degree": incoming & outgoing,
    }
    degrees = (
        symmetrize_links(resolve_links(snapshots))
        .groupBy("revision_year", col("src").alias("id"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    is_orphan = col("in_degree") == 0
    is_dead_end = col("out_degree") == 0
    status = (
        when(is_orphan & is_dead_end, "isolated")
        .when(is_orphan, "orphan")
        .when(is_dead_end, "dead_end")
        .otherwise("linked")
    )
    return (
        snapshots.select(*PAGE_KEY, "title")
        .join(degrees, PAGE_KEY, "left")
        .fillna(0, list(conditions))
        .select("id", "revision_year", "title", *conditions, status.alias("status"))
    )


def _entries_per_year(snapshots: DataFrame) -> DataFrame:
    titles = (
        yearly_names(snapshots).select(*NAME_KEY, lit(True).alias("exists")).distinct()
    )
    return (
        explode_links(snapshots, "revision_year")
        .groupBy("revision_year", lower("linked_page").alias("name"))
        .count()
        .join(titles, NAME_KEY, "left")
        .groupBy("revision_year")
        .agg(
            F.sum("count").alias("entries"),
            F.sum(when(col("exists").isNull(), col("count"))).alias(
                "unresolved_entries"
            ),
        )
    )


def graph_growth(snapshots: DataFrame) -> DataFrame:
    """Summarize graph size, density, dead links, reciprocity, orphans and dead ends per year."""
    metrics = {
        "links": F.sum("out_degree"),
        "mutual_links": F.sum("mutual_degree"),
        "orphans": count_if(col("in_degree") == 0),
        "dead_ends": count_if(col("out_degree") == 0),
        "max_in_degree": F.max("in_degree"),
        "mean_degree": avg("out_degree"),
    }
    return (
        page_degrees(snapshots)
        .groupBy("revision_year")
        .agg(
            count("*").alias("pages"),
            *(expr.alias(name) for name, expr in metrics.items())
        )
        .join(_entries_per_year(snapshots), "revision_year", "left")
        .fillna(0)
        .select("revision_year", "pages", "entries", "unresolved_entries", *metrics)
    )


def wanted_pages(snapshots: DataFrame) -> DataFrame:
    """Find each year's unresolved link targets and the first later year a matching page exists."""
    linked_names = mentions(snapshots).select(*NAME_KEY, lit(False).alias("is_title"))
    titles = yearly_names(snapshots).select(*NAME_KEY, lit(True).alias("is_title"))
    lookahead_window = Window.partitionBy("name").orderBy(desc("revision_year"))
    created_year = F.min(when(col("exists"), col("revision_year"))).over(
        lookahead_window
    )
    return (
        linked_names.union(titles)
        .filter(col("name") != "")
        .groupBy(*NAME_KEY)
        .agg(
            count_if(~col("is_title")).alias("linking_pages"),
            bool_or("is_title").alias("exists"),
        )
        .withColumn("created_year", created_year)
        .filter(~col("exists"))
        .select("revision_year", "name", "linking_pages", "created_year")
    )
