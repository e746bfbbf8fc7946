"""Resolve current redirects to their final target pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, lower, struct, when

from linkstrata.functions.markup import parse_redirect_target
from linkstrata.operators.history import filter_dated_revisions, latest_edits
from linkstrata.runtime.ordering import first_per_group
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import skew_join


def _first_hops(pages: DataFrame) -> DataFrame:
    targets = first_per_group(pages, ["name"], "id").select(
        col("name").alias("target"),
        col("id").alias("reached"),
        when(col("target").isNull(), "resolved").otherwise("open").alias("status"),
    )
    redirects = pages.filter(col("target").isNotNull()).select("id", "target")
    hops = skew_join(redirects, targets, ["target"], ["id"], "left").fillna(
        {"status": "broken"}
    )
    return hops.select(
        "id", "target", "reached", "status", lit(1).cast("long").alias("hops")
    )


def _double_hops(chains: DataFrame) -> DataFrame:
    is_open = col("status") == "open"
    next_segments = chains.select(
        col("id").alias("reached"), struct("reached", "status", "hops").alias("rest")
    )
    extended = skew_join(
        chains.filter(is_open), next_segments, ["reached"], ["id"]
    ).select(
        "id",
        "target",
        "rest.reached",
        "rest.status",
        (col("hops") + col("rest.hops")).alias("hops"),
    )
    return chains.filter(~is_open).unionByName(extended)


def resolve_redirects(revisions: DataFrame) -> DataFrame:
    """Follow each redirect chain and classify it as resolved, broken or loop.

    Uses pointer jumping: each iteration doubles the number of hops followed. If no chain terminates
    in an iteration, all remaining chains lead into a cycle, so no depth limit is needed.
    """
    edits = filter_dated_revisions(revisions).select(
        "id",
        "edit_time",
        "revision_id",
        lower("title").alias("name"),
        parse_redirect_target(col("text")).alias("target"),
    )
    pages = materialize(latest_edits(edits, ["id"]).select("id", "name", "target"))
    is_open = col("status") == "open"
    is_resolved = col("status") == "resolved"
    chains, open_count = materialize_measuring(_first_hops(pages), count_if(is_open))
    prev_open_count = None
    while open_count not in (0, prev_open_count):
        prev_chains, prev_open_count = chains, open_count
        chains, open_count = materialize_measuring(
            _double_hops(prev_chains), count_if(is_open)
        )
        release_materialized(prev_chains)
    return chains.select(
        "id",
        "target",
        when(is_open, "loop").otherwise(col("status")).alias("status"),
        when(is_resolved, col("reached")).alias("final_id"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )
