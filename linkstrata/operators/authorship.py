"""Attribute the current text of each page to its contributors.

Each nested history is a single row, so words are attributed within the row, in one pass over its
revisions. Only the per-contributor counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    col,
    concat,
    get,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from linkstrata.functions.text import content_words, number_occurrences, evaluate_once
from linkstrata.functions.times import parse_edit_time

CONTRIBUTIONS_SCHEMA = "array<struct<contributor: string, edits: int, words: int>>"


def _sorted_visible_revisions(revisions: str) -> Column:
    """Return the deduplicated revisions with a non-null edit time and text, oldest first."""

    def to_sortable_struct(revision: Column) -> Column:
        return struct(
            parse_edit_time(revision["timestamp"]).alias("edit_time"),
            revision["id"].alias("id"),
            revision["contributor"].alias("contributor"),
            revision["text"]["_value"].alias("text"),
        )

    def deduplicate(edits: Column) -> Column:
        return F.filter(
            edits, lambda edit, i: ~edit["id"].eqNullSafe(get(edits, i + 1)["id"])
        )

    visible = F.filter(
        transform(revisions, to_sortable_struct),
        lambda edit: edit["edit_time"].isNotNull() & edit["text"].isNotNull(),
    )
    return evaluate_once(sort_array(visible), deduplicate)


def _contribution_struct(edit: Column, num_edits: int, num_words: Column) -> Column:
    return struct(
        edit["contributor"].alias("contributor"),
        lit(num_edits).alias("edits"),
        num_words.alias("words"),
    )


def _attribute_words(edits: str, stop_words: Sequence[str]) -> Column:
    """Return a contribution for each edit that introduced word occurrences in the latest text."""

    def extract_occurrences(edit: Column) -> Column:
        return number_occurrences(content_words(edit["text"], stop_words))

    def build_state(unattributed: Column, contributions: Column) -> Column:
        return struct(unattributed.alias("unclaimed"), contributions.alias("credits"))

    def attribute_edit(state: Column, edit: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            num_words = size(state["unclaimed"]) - size(remaining)
            contributions = concat(
                state["credits"], array(_contribution_struct(edit, 0, num_words))
            )
            return when(num_words > 0, build_state(remaining, contributions)).otherwise(
                state
            )

        remaining = array_except(state["unclaimed"], extract_occurrences(edit))
        return when(
            size(state["unclaimed"]) > 0, evaluate_once(remaining, update_state)
        ).otherwise(state)

    initial_state = build_state(
        extract_occurrences(try_element_at(edits, lit(-1))),
        array().cast(CONTRIBUTIONS_SCHEMA),
    )
    return aggregate(
        edits, initial_state, attribute_edit, lambda state: state["credits"]
    )


def compute_authorship(histories: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return ``(record_id, contributor, id, edits, words, share)`` for histories with contributors.

    The k-th occurrence of a word in the current text is attributed to the earliest revision that
    contains the word at least k times, so reverts get no word credit. Stop words, undated revisions
    and hidden texts are ignored. ``share`` is null if the current text has no words.
    """
    edit_counts = transform(
        "visible", lambda edit: _contribution_struct(edit, 1, lit(0))
    )
    total_words = aggregate("credits", lit(0), lambda acc, x: acc + x["words"])
    return (
        histories.select(
            "record_id", "id", _sorted_visible_revisions("revision").alias("visible")
        )
        .withColumn("credits", _attribute_words("visible", stop_words))
        .select(
            "record_id",
            "id",
            total_words.alias("total"),
            concat("credits", edit_counts).alias("all"),
        )
        # A non-outer inline would add an empty-array filter that re-evaluates the attribution.
        .select("record_id", "id", "total", inline_outer("all"))
        .filter(col("edits").isNotNull())
        .groupBy("record_id", "contributor", "id")
        .agg(
            F.sum("edits").alias("edits"),
            F.sum("words").alias("words"),
            try_divide(F.sum("words"), F.max("total")).alias("share"),
        )
    )
