"""Resolve the link strings in snapshots into the vertices and edges of the yearly graphs.

An *edge* is one link string resolved to one other page of the same year, so two spellings of a
title give parallel edges. A *link* is an ordered pair of pages with at least one edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    transform,
)

from linkstrata.functions.text import distinct_lowercase
from linkstrata.runtime.skew import skew_join

# The year comes last because Spark's sorts are fast only when the first key has high cardinality.
PAGE_KEY = ["id", "revision_year"]
NAME_KEY = ["name", "revision_year"]
LINK_KEY = ["src", "dst", "revision_year"]


def page_names(snapshots: DataFrame) -> DataFrame:
    """Return distinct ``(id, name)`` pairs across all years; ``name`` is the lowercased title."""
    return snapshots.select("id", lower("title").alias("name")).distinct()


def latest_names(snapshots: DataFrame) -> DataFrame:
    """Return one ``(id, name)`` per page, using the name from its latest year."""
    return snapshots.groupBy("id").agg(
        lower(max_by("title", "revision_year")).alias("name")
    )


def yearly_names(snapshots: DataFrame) -> DataFrame:
    """Return each page's name in each year as ``(id, revision_year, name)``."""
    return snapshots.select(*PAGE_KEY, lower("title").alias("name"))


def mentions(snapshots: DataFrame) -> DataFrame:
    """Return each page's distinct lowercased link strings as ``(revision_year, src, name)``."""
    names = explode(distinct_lowercase("connected_pages"))
    return snapshots.select(
        "revision_year", col("id").alias("src"), names.alias("name")
    )


def explode_links(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Explode each page's raw link strings into ``linked_page`` rows, keeping ``columns``."""
    return snapshots.select(*columns, explode("connected_pages").alias("linked_page"))


def _explode_link_names() -> Column:
    """Generate a ``(linked_page, name)`` row for each link string."""
    # Computing the names in a lambda also makes Spark pack each page's row once before exploding,
    # instead of rereading the pass-through columns from the scan for every entry.
    entries = transform(
        "connected_pages",
        lambda entry: struct(entry.alias("linked_page"), lower(entry).alias("name")),
    )
    return inline(entries)


def resolve_edges(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per edge with the raw ``linked_page`` and both pages' ``id`` and ``title``.

    ``extra_columns`` are also included for both pages. Target columns get the ``_linked`` suffix.
    """
    columns = ["id", "title", *extra_columns]
    sources = snapshots.select("revision_year", *columns, _explode_link_names())
    targets = snapshots.select(
        "revision_year",
        lower("title").alias("name"),
        *(col(column).alias(f"{column}_linked") for column in columns),
    )
    edges = skew_join(sources, targets, NAME_KEY, ["id"])
    return edges.filter(col("id") != col("id_linked")).drop("name")


def resolve_multi_year_edges(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Resolve the same edges as `resolve_edges`, each as one row with a ``years`` array.

    ``versions`` are snapshot rows with a ``years`` array. Most edits leave links unchanged, so each
    link string of a page is looked up once per combination of title and ``extra_columns`` values.
    """
    columns = ["id", "title", *extra_columns]

    def merge_years(df: DataFrame, *keys: str) -> DataFrame:
        years = sort_array(flatten(collect_list("years"))).alias("years")
        return df.repartition("id").groupBy(*columns, *keys).agg(years)

    entries = versions.select(*columns, "years", _explode_link_names())
    sources = merge_years(entries, "linked_page").withColumn(
        "name", lower("linked_page")
    )
    targets = merge_years(versions).select(
        lower("title").alias("name"),
        *(col(column).alias(f"{column}_linked") for column in (*columns, "years")),
    )
    edges = skew_join(
        sources, targets, ["name"], ["id"], sample_from=entries, exploded=True
    )
    shared_years = (
        "flatten(transform(years, own -> filter(years_linked, other -> other = own)))"
    )
    return (
        edges.filter(
            (col("id") != col("id_linked")) & arrays_overlap("years", "years_linked")
        )
        .withColumn("years", expr(shared_years))
        .drop("name", "years_linked")
    )


def as_graph_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Project resolved edges to the ``(revision_year, src, dst)`` schema for graph algorithms."""
    return edges.select(
        "revision_year",
        col("id").alias("src"),
        col("id_linked").alias("dst"),
        *extra_columns,
    )


def resolve_links(snapshots: DataFrame) -> DataFrame:
    """Return one ``(src, dst, revision_year)`` row per link.

    A page has one name per year, so deduplicating each array is enough and avoids a second shuffle.
    """
    targets = yearly_names(snapshots).withColumnRenamed("id", "dst")
    links = skew_join(mentions(snapshots), targets, NAME_KEY, ["src"])
    return links.filter(col("src") != col("dst")).select(*LINK_KEY)


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse each link by swapping ``src`` and ``dst``."""
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each linked pair once per direction, with ``outgoing`` and ``incoming`` flags."""
    src, dst = col("src"), col("dst")
    directions = array(
        struct(src, dst, lit(True).alias("forward")),
        struct(dst.alias("src"), src.alias("dst"), lit(False).alias("forward")),
    )
    return (
        links.select("revision_year", inline(directions))
        .groupBy(*LINK_KEY)
        .agg(
            bool_or("forward").alias("outgoing"),
            bool_or(~col("forward")).alias("incoming"),
        )
    )


def neighbours(links: DataFrame) -> DataFrame:
    """Return the undirected graph, with one row per direction of each pair."""
    return symmetrize_links(links).select(*LINK_KEY)


def count_links(links: DataFrame, endpoint: str, output_col: str) -> DataFrame:
    """Count links per year and ``endpoint`` page as ``(revision_year, id, <output_col>)``."""
    return links.groupBy("revision_year", col(endpoint).alias("id")).agg(
        count("*").alias(output_col)
    )


def join_endpoints(
    links: DataFrame,
    src: DataFrame | None = None,
    dst: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join per-page tables on the link source, target or both, using a skew join for hub pages."""
    joined = links
    for endpoint, other_endpoint, pages in (("src", "dst", src), ("dst", "src", dst)):
        if pages is not None:
            keys = [endpoint, "revision_year"]
            endpoint_pages = pages.withColumnRenamed("id", endpoint)
            joined = skew_join(
                joined, endpoint_pages, keys, [other_endpoint], how, sample_from=links
            )
    return joined


def join_both_endpoints(links: DataFrame, pages: DataFrame, column: str) -> DataFrame:
    """Add one column of ``pages`` for both endpoints, as ``src_<column>`` and ``dst_<column>``."""
    src, dst = (
        pages.select(*PAGE_KEY, col(column).alias(f"{endpoint}_{column}"))
        for endpoint in ("src", "dst")
    )
    return join_endpoints(links, src, dst)
