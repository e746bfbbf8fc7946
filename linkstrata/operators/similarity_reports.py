"""Summary reports for scored edges and links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    when,
)

from linkstrata.operators.links import PAGE_KEY, as_graph_edges
from linkstrata.runtime.ordering import top_per_group

TIE_DECIMALS = 9


def similarity_by_year(scored_edges: DataFrame) -> DataFrame:
    """Aggregate edge scores by year. Each mean ignores only the nulls in its own column."""
    return scored_edges.groupBy("revision_year").agg(
        count("*").alias("edges"),
        count("similarity").alias("scored_edges"),
        avg("jaccard_similarity").alias("mean_jaccard"),
        avg("link_similarity").alias("mean_link"),
        avg("cosine_similarity").alias("mean_cosine"),
        avg("similarity").alias("mean_similarity"),
        F.max("similarity").alias("max_similarity"),
    )


def similarity_quantiles(
    scored_edges: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate yearly similarity percentiles using mergeable sketches (rank error 1 / accuracy)."""
    quantiles = percentile_approx(
        "similarity", [p / 100 for p in percentiles], accuracy
    )
    return (
        scored_edges.groupBy("revision_year")
        .agg(count("similarity").alias("scored_edges"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("index", "similarity"))
        .withColumn("percent", get(lit(list(percentiles)), "index"))
        .select("revision_year", "percent", "scored_edges", "similarity")
    )


def similarity_drift(scored_links: DataFrame) -> DataFrame:
    """Return the first, last, min, mean and max score of each link scored in at least two years."""
    scored_year = when(col("similarity").isNotNull(), col("revision_year"))
    return (
        as_graph_edges(scored_links, "similarity")
        .groupBy("src", "dst")
        .agg(
            count(scored_year).cast("int").alias("scored_years"),
            F.min(scored_year).alias("first_year"),
            F.max(scored_year).alias("last_year"),
            min_by("similarity", scored_year).alias("first_similarity"),
            max_by("similarity", scored_year).alias("last_similarity"),
            F.min("similarity").alias("min_similarity"),
            avg("similarity").alias("mean_similarity"),
            F.max("similarity").alias("max_similarity"),
        )
        .filter(col("scored_years") >= 2)
    )


def top_related(scored_links: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` most similar link targets for each page and year."""
    order_by = [F.round("similarity", TIE_DECIMALS).desc_nulls_last(), "id_linked"]
    # Null scores sort last and are dropped after ranking; filtering first would compute scores twice.
    return (
        top_per_group(scored_links, PAGE_KEY, order_by, top_k)
        .filter(col("similarity").isNotNull())
        .select(
            "id", "revision_year", "position", "id_linked", "title_linked", "similarity"
        )
    )
