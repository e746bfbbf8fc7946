"""Approximate distinct counts and frequent items for high-cardinality terms and link targets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    xxhash64,
)

from linkstrata.functions.markup import wiki_links
from linkstrata.functions.text import distinct_lowercase
from linkstrata.operators.history import distinct_revisions
from linkstrata.runtime.scratch import materialize_measuring


def _yearly_sketch(
    snapshots: DataFrame, array_col: Column, name: str, precision: int
) -> DataFrame:
    # Hash the values first because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("entry"), precision)
    exploded = snapshots.select("revision_year", explode(array_col).alias("entry"))
    return exploded.groupBy("revision_year").agg(sketch.alias(name))


def distinct_by_year(snapshots: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of terms and link targets.

    Only HyperLogLog sketches are shuffled, and the running totals merge one sketch per year. The
    standard error is about 1.04 / sqrt(2 ** precision), which is 0.8% by default.
    """
    arrays = {
        "terms": col("token_clean"),
        "link_targets": distinct_lowercase("connected_pages"),
    }
    yearly_stats = snapshots.groupBy("revision_year").agg(count("*").alias("pages"))
    for name, array_col in arrays.items():
        yearly_stats = yearly_stats.join(
            _yearly_sketch(snapshots, array_col, name, precision),
            "revision_year",
            "left",
        )

    def estimate(sketch: Column | str) -> Column:
        return coalesce(hll_sketch_estimate(sketch), lit(0))

    cumulative_window = Window.orderBy("revision_year")
    return yearly_stats.select(
        "revision_year",
        "pages",
        *(estimate(name).alias(name) for name in arrays),
        *(
            estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in arrays
        ),
    )


def frequent_links(revisions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return link targets that account for at least ``min_share`` of mentions in all revisions.

    Deduplicating revisions already shuffles the link arrays. The pre-aggregated count that follows
    is cheaper than that shuffle, so a sketch would save little and exact counts are used instead.
    """
    links = revisions.select(
        "revision_id", distinct_lowercase(wiki_links("text")).alias("names")
    )
    mention_counts, total_mentions = materialize_measuring(
        distinct_revisions(links)
        .select(explode("names").alias("name"))
        .groupBy("name")
        .agg(count("*").alias("mentions")),
        F.sum("mentions"),
    )
    frequent = mention_counts.filter(
        try_divide("mentions", lit(total_mentions)) >= min_share
    )
    return frequent.withColumn("total_mentions", lit(total_mentions).cast("long"))
