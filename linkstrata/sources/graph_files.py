"""Graph exchange formats: plain text, GEXF and bulk-load tables for a graph database.

Vertices are ``(id, name)`` and edges are ``(src, dst, revision_year, similarity)``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_xml,
    inline,
    lit,
    ltrim,
    regexp_extract,
    replace,
    rtrim,
)

# Regex patterns for vertex lines, edge lines and edge labels.
VERTEX_LINE = r"(?s)\A\((-?\d+),(.*)\)\z"
EDGE_LINE = r"\AEdge\((-?\d+),(-?\d+),(\(.*\))\)\z"
EDGE_LABEL = r"\A\((-?\d+),(.*)\)\z"

# Boilerplate for a static, directed GEXF 1.2 document.
GEXF_HEADER = """<?xml version="1.0" encoding="UTF-8"?>
<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">
<graph mode="static" defaultedgetype="directed">
<nodes>"""
GEXF_MIDDLE = "</nodes>\n<edges>"
GEXF_FOOTER = "</edges>\n</graph>\n</gexf>"

# Characters to escape in XML attributes. The ampersand must come first to avoid double escaping.
XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}

NODE_LABEL = "Page"
RELATIONSHIP_PREFIX = "revision_"


def _edge_label() -> Column:
    return format_string("(%s,%s)", "revision_year", "similarity")


def _parse_edge_label(label: Column) -> list[Column]:
    return [
        regexp_extract(label, EDGE_LABEL, 1).try_cast("int").alias("revision_year"),
        regexp_extract(label, EDGE_LABEL, 2).try_cast("double").alias("similarity"),
    ]


def write_graph_text(
    vertices: DataFrame, edges: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write ``(id,name)`` lines to ``vertices`` and ``Edge(src,dst,(year,score))`` to ``edges``."""
    vertex_lines = vertices.select(format_string("(%s,%s)", "id", "name"))
    edge_lines = edges.select(
        format_string("Edge(%s,%s,%s)", "src", "dst", _edge_label())
    )
    vertex_lines.write.mode(mode).text(f"{path}/vertices")
    edge_lines.write.mode(mode).text(f"{path}/edges")


def read_graph_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the vertices and edges written by `write_graph_text`."""
    vertices = spark.read.text(f"{path}/vertices").select(
        regexp_extract("value", VERTEX_LINE, 1).cast("long").alias("id"),
        regexp_extract("value", VERTEX_LINE, 2).alias("name"),
    )
    edges = spark.read.text(f"{path}/edges").select(
        regexp_extract("value", EDGE_LINE, 1).cast("long").alias("src"),
        regexp_extract("value", EDGE_LINE, 2).cast("long").alias("dst"),
        *_parse_edge_label(regexp_extract("value", EDGE_LINE, 3)),
    )
    return vertices, edges


def write_rank_text(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(id,rank)`` lines, partitioned by year."""
    lines = ranks.select(
        "revision_year", format_string("(%s,%s)", "id", "rank").alias("line")
    )
    lines.write.mode(mode).partitionBy("revision_year").text(path)


def read_rank_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the ranks written by `write_rank_text`."""
    raw_df = spark.read.csv(path, "opening string, closing string, revision_year int")
    return raw_df.select(
        ltrim("opening", lit("(")).cast("long").alias("id"),
        "revision_year",
        rtrim("closing", lit(")")).cast("double").alias("rank"),
    )


def _escape_xml_attribute(value: Column) -> Column:
    for character, entity in XML_ESCAPES.items():
        value = replace(value, lit(character), lit(entity))
    return value


def write_gexf(
    vertices: DataFrame, edges: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write GEXF in parallel as part files that form one document when concatenated in name order.

    A union numbers its partitions, and thus the files, in section order, so no sort is needed.
    """
    node = format_string(
        '<node id="%s" label="%s" />', "id", _escape_xml_attribute(col("name"))
    )
    edge = format_string(
        '<edge source="%s" target="%s" label="%s" />', "src", "dst", _edge_label()
    )
    single_row_df = vertices.sparkSession.range(1, numPartitions=1)
    sections = [
        single_row_df.select(lit(GEXF_HEADER)),
        vertices.select(node),
        single_row_df.select(lit(GEXF_MIDDLE)),
        edges.select(edge),
        single_row_df.select(lit(GEXF_FOOTER)),
    ]
    reduce(DataFrame.union, sections).toDF("line").write.mode(mode).text(path)


def read_gexf(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the vertices and edges written by `write_gexf`."""
    lines = spark.read.text(path)

    def parse_elements(tag: str, schema: str) -> DataFrame:
        parsed = from_xml("value", schema, {"ignoreSurroundingSpaces": "false"})
        return lines.filter(col("value").startswith(f"<{tag} ")).select(
            inline(array(parsed))
        )

    vertices = parse_elements("node", "_id long, _label string").toDF("id", "name")
    edge_elements = parse_elements("edge", "_source long, _target long, _label string")
    edges = edge_elements.toDF("src", "dst", "label")
    return vertices, edges.select("src", "dst", *_parse_edge_label(col("label")))


def build_node_load_table(nodes: DataFrame) -> DataFrame:
    """Build ``(page_id, title, label)`` rows for a graph database's bulk loader."""
    return nodes.select(
        col("id").alias("page_id"),
        col("name").alias("title"),
        lit(NODE_LABEL).alias("label"),
    )


def build_relationship_load_table(edges: DataFrame) -> DataFrame:
    """Build ``(src, dst, rel_type, similarity)`` rows, with one relationship type per year."""
    rel_type = concat(lit(RELATIONSHIP_PREFIX), col("revision_year").cast("string"))
    return edges.select("src", "dst", rel_type.alias("rel_type"), "similarity")
