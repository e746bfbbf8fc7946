"""Incrementally update stored revisions and snapshots from a newer nested export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, struct, when
from pyspark.sql.types import StructType

from linkstrata.functions.text import digest
from linkstrata.operators import history
from linkstrata.operators.history import DEFAULT_YEARS, YearRange
from linkstrata.operators.years import Years
from linkstrata.runtime.ordering import first_per_group
from linkstrata.runtime.scratch import (
    release_materialized,
    materialize,
    materialize_measuring,
)
from linkstrata.runtime.skew import skew_join
from linkstrata.sources.keyed_table import KeyedTable
from linkstrata.sources.reports import (
    read_by_year,
    overwrite_year_partitions,
    write_by_year,
)

REVISION_SCHEMA = (
    "revision_id long, id long, title string, timestamp string, text string"
)
STATE_SCHEMA = (
    "id long, title string, revision_year int, "
    "revision_id long, revision_date date, text_chars int"
)
STATE_KEY = ["id", "title", "revision_year"]


def revision_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, REVISION_SCHEMA, ["revision_id"])


def revision_changes(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Return an export's new and changed revisions, with ``action`` set to inserted or updated.

    An existing revision keeps its page ID, title and timestamp but takes the export's text, even if
    null. Export rows are deduplicated by revision ID, keeping the greatest (id, title, timestamp,
    text). Stored texts are hashed before being shuffled and compared.
    """
    export_revisions = history.explode_revisions(export).dropna(subset="revision_id")
    incoming = first_per_group(
        export_revisions,
        ["revision_id"],
        *map(desc, ("id", "title", "timestamp", "text")),
    )
    metadata = struct("id", "title", "timestamp")
    existing = history.distinct_revisions(
        stored.select(
            "revision_id", metadata.alias("known"), digest("text").alias("known_text")
        ).join(
            export_revisions.select("revision_id").distinct(),
            "revision_id",
            "left_semi",
        )
    )
    is_new = col("known").isNull()
    return (
        incoming.join(existing, "revision_id", "left")
        .filter(is_new | ~digest("text").eqNullSafe(col("known_text")))
        .withColumns(
            {
                "facts": coalesce("known", metadata),
                "action": when(is_new, "inserted").otherwise("updated"),
            }
        )
        .select("revision_id", "facts.*", "text", "action")
    )


def merge_export(table: KeyedTable, export: DataFrame) -> DataFrame:
    """Upsert only an export's new and changed rows into a revision table, and return them."""
    changes, change_count = materialize_measuring(
        revision_changes(table.read(), export), count("*")
    )
    if change_count:
        table.upsert(changes, table.next_version())
    return changes


def with_actions(df: DataFrame, changes: DataFrame, join_keys: list[str]) -> DataFrame:
    """Add the ``action`` column from ``changes``, defaulting to unchanged for unmatched rows."""
    return df.join(changes.select(*join_keys, "action"), join_keys, "left").fillna(
        {"action": "unchanged"}
    )


def read_page_states(spark: SparkSession, path: str) -> DataFrame:
    return read_by_year(spark, path, StructType.fromDDL(STATE_SCHEMA))


def write_page_states(
    revisions: DataFrame, path: str, bounds: YearRange = DEFAULT_YEARS
) -> None:
    """Write each page's latest revision as of each year end, partitioned by year."""
    states = history.yearly_snapshots(history.edit_sizes(revisions), bounds)
    write_by_year(states.select(*StructType.fromDDL(STATE_SCHEMA).names), path)


def refresh_page_states(
    path: str, table: KeyedTable, export: DataFrame, bounds: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Apply an export to a revision table and its derived page states; return the changed states.

    Existing years are recomputed only for pages with a new or changed revision; a year with no
    snapshot yet is built for all pages. Only year partitions with changed rows are overwritten.
    Revisions are upserted last, so a failed refresh is safe to retry.
    """
    stored_states = read_page_states(export.sparkSession, path)
    revisions = table.read()
    changed_revisions, change_count = materialize_measuring(
        revision_changes(revisions, export), count("*")
    )
    changed_edits = materialize(history.edit_sizes(changed_revisions))
    edits = (
        history.edit_sizes(revisions)
        .join(changed_edits, "revision_id", "left_anti")
        .unionByName(changed_edits)
    )
    existing_years = Years(stored_states).values
    new_years = [
        year
        for year in history.snapshot_years(edits, bounds)
        if year not in existing_years
    ]

    affected_page_edits = skew_join(
        edits,
        changed_edits.select("id").distinct(),
        ["id"],
        ["revision_id"],
        "left_semi",
    )
    recomputed_states = history.forward_fill_years(
        history.year_end_edits(affected_page_edits, bounds), existing_years
    )
    if new_years:
        recomputed_states = recomputed_states.unionByName(
            history.forward_fill_years(history.year_end_edits(edits, bounds), new_years)
        )

    compared_fields = struct("revision_id", "text_chars")
    action = when(col("before").isNull(), "inserted").otherwise("updated")
    changed_states = materialize(
        recomputed_states.join(
            stored_states.select(*STATE_KEY, compared_fields.alias("before")),
            STATE_KEY,
            "left",
        )
        .filter(~compared_fields.eqNullSafe(col("before")))
        .select(*stored_states.columns, action.alias("action"))
    )
    if changed_years := Years(changed_states).values:
        affected_partitions = stored_states.filter(
            col("revision_year").isin(changed_years)
        )
        unchanged_states = affected_partitions.join(
            changed_states, STATE_KEY, "left_anti"
        )
        merged_states = materialize(
            unchanged_states.unionByName(changed_states.drop("action"))
        )
        overwrite_year_partitions(merged_states, path)
        release_materialized(merged_states)
    if change_count:
        table.upsert(changed_revisions, table.next_version())
    return changed_states
