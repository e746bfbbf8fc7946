"""Link changes, word diffs and reverts for each edit, relative to earlier edits of its page.

Texts are reduced to links, words or a digest before the first shuffle. To avoid skew, no step puts
all edits of a page in one partition, since a single page may hold a large share of the history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    unix_seconds,
)

from linkstrata.functions.diff import count_word_changes
from linkstrata.functions.markup import wiki_links
from linkstrata.functions.text import clean_text, digest
from linkstrata.functions.times import utc_year
from linkstrata.operators.history import filter_dated_revisions, distinct_revisions
from linkstrata.runtime.ordering import lag_by_position, with_position, with_previous
from linkstrata.runtime.skew import repartition_if_small

EDIT_ORDER = ("edit_time", "revision_id")


def _visible_edits(revisions: DataFrame, *extra_columns: Column) -> DataFrame:
    visible = filter_dated_revisions(revisions).filter(col("text").isNotNull())
    return distinct_revisions(visible.select("id", *EDIT_ORDER, *extra_columns))


def link_changes(revisions: DataFrame) -> DataFrame:
    """Return one row for each link that an edit ``added`` or ``removed``."""
    edits = _visible_edits(revisions, wiki_links("text").alias("links"))
    previous_links = coalesce("previous.links", array())
    changes = create_map(
        lit("added"),
        array_except("links", previous_links),
        lit("removed"),
        array_except(previous_links, "links"),
    )
    return (
        with_previous(edits, ["id"], EDIT_ORDER, ["links"])
        .select("id", *EDIT_ORDER, explode(changes).alias("action", "changed"))
        .select(
            "revision_id",
            explode("changed").alias("linked_page"),
            "id",
            "edit_time",
            "action",
        )
    )


def word_diffs(revisions: DataFrame) -> DataFrame:
    """Count the words each edit kept in order, added and removed, relative to the previous edit.

    Undated edits and hidden texts are skipped, and a page's first edit is diffed against empty
    text. Edits are sorted without their texts, which are then joined back and compared in
    fixed-size blocks.
    """
    positions = with_position(_visible_edits(revisions), "id", *EDIT_ORDER)
    texts = _visible_edits(
        repartition_if_small(revisions, "revision_id"),
        clean_text("text").alias("words"),
    )
    edits = texts.join(positions.select("revision_id", "position"), "revision_id")
    changes = count_word_changes(col("previous.words"), col("words"))
    return (
        lag_by_position(edits, ["id"], ["revision_id", "words"])
        .withColumns(
            {"previous_revision_id": col("previous.revision_id"), "changes": changes}
        )
        .select("revision_id", "id", "previous_revision_id", "changes.*")
    )


def identity_reverts(revisions: DataFrame) -> DataFrame:
    """Find edits that restore an earlier text of their page, and summarise what they reverted."""
    edits = _visible_edits(revisions, digest("text").alias("digest"))
    numbered = with_position(edits, "id", *EDIT_ORDER).withColumnRenamed(
        "position", "serial"
    )
    reverts = (
        with_previous(numbered, ["id", "digest"], ["serial"], ["serial", "revision_id"])
        .withColumn("first_undone", col("previous.serial") + 1)
        .filter(col("first_undone") < col("serial"))
    )
    edit_times = numbered.select(
        col("serial").alias("first_undone"), col("edit_time").alias("since")
    )
    return reverts.join(edit_times, "first_undone").select(
        "revision_id",
        "id",
        col("previous.revision_id").alias("restored_revision_id"),
        (col("serial") - col("first_undone")).alias("undone"),
        (unix_seconds("edit_time") - unix_seconds("since")).alias("seconds_standing"),
        (utc_year("edit_time") != utc_year("since")).alias("crosses_year_end"),
    )
