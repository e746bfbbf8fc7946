"""TF-IDF keywords per page and trending terms per year. Empty tokens are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    desc,
    explode,
    log,
)

from linkstrata.functions.text import count_terms
from linkstrata.operators.links import PAGE_KEY
from linkstrata.operators.similarity_reports import TIE_DECIMALS
from linkstrata.operators.years import Years
from linkstrata.runtime.ordering import top_per_group
from linkstrata.runtime.skew import skew_join, repartition_if_small

TERM_KEY = ["term", "revision_year"]


def postings(pages: DataFrame, *keys: str) -> DataFrame:
    """Return one row per page and distinct term, with ``keys``, ``term`` and ``term_count``."""
    term_counts = count_terms(array_remove("token_clean", ""))
    return pages.select(*keys, explode(term_counts).alias("term", "term_count"))


def pages_per_term(snapshots: DataFrame, output_col: str) -> DataFrame:
    """Return each term's yearly document frequency as ``(term, revision_year, <output_col>)``."""
    terms = explode(array_distinct(array_remove("token_clean", "")))
    return (
        snapshots.select("revision_year", terms.alias("term"))
        .groupBy(*TERM_KEY)
        .agg(count("*").alias(output_col))
    )


def page_keywords(snapshots: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` terms of each page by TF-IDF, with IDF computed per year."""
    pages_per_year = snapshots.groupBy("revision_year").agg(count("*").alias("pages"))
    snapshots = repartition_if_small(snapshots, *PAGE_KEY)
    idf = (
        pages_per_term(snapshots, "doc_count")
        .join(broadcast(pages_per_year), "revision_year")
        .select(
            *TERM_KEY,
            "doc_count",
            log((col("pages") + 1) / (col("doc_count") + 1)).alias("idf")
        )
    )
    scored = skew_join(
        postings(snapshots, *PAGE_KEY), idf, TERM_KEY, ["id"], exploded=True
    ).withColumns(
        {
            "score": col("term_count") * col("idf"),
            "term_count": col("term_count").cast("long"),
        }
    )
    top_terms = top_per_group(
        scored, PAGE_KEY, [F.round("score", TIE_DECIMALS).desc(), "term"], top_k
    )
    return top_terms.select(
        "id", "revision_year", "position", "term", "term_count", "doc_count", "score"
    )


def rising_terms(snapshots: DataFrame, top_k: int = 50) -> DataFrame:
    """Return each year's ``top_k`` terms by document frequency growth since the prior snapshot."""
    years = Years(snapshots)
    current = pages_per_term(snapshots, "pages")
    previous = years.moved_to_next(current.withColumnRenamed("pages", "previous_pages"))
    rising = (
        current.join(previous, TERM_KEY, "left")
        .fillna({"previous_pages": 0})
        .withColumn("growth", (col("pages") + 1) / (col("previous_pages") + 1))
        .filter((col("growth") > 1) & (years.ordinal() > 1))
    )
    top_terms = top_per_group(
        rising, ["revision_year"], [desc("growth"), desc("pages"), "term"], top_k
    )
    return top_terms.select(
        "revision_year", "position", "term", "pages", "previous_pages", "growth"
    )
