"""Queries over the revision feed: timestamps, page states, audits and diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from linkstrata.functions.markup import wiki_links
from linkstrata.functions.sql import register_sql_functions
from linkstrata.functions.times import epoch_millis, millis_to_date, utc_date, utc_year
from linkstrata.operators import (
    audits,
    edit_log,
    history,
    link_text,
    redirects,
    sketches,
)
from linkstrata.plans import history_updates
from linkstrata.runtime.files import Location
from linkstrata.runtime.scratch import resolve_output_folder
from linkstrata.runtime.skew import repartition_if_small
from linkstrata.sources.reports import publish_csv
from linkstrata.sources.tables import read_page_revisions, read_table

REVISION_FUNCTIONS_QUERY = """
    WITH parsed AS (
        SELECT revision_id, clean_text(text) AS text_clean, wiki_links(text) AS links,
               iso_to_millis(timestamp) AS epoch_ms
        FROM {revisions}
    )
    SELECT revision_id, text_clean, array_join(links, '|') AS links, size(links) AS link_count,
           epoch_ms, millis_to_date(epoch_ms) AS epoch_date
    FROM parsed
"""


def revision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw timestamp into UTC times, dates and epoch milliseconds."""
    edits = history.with_edit_time(read_page_revisions(spark, data_dir)).select(
        "revision_id", "edit_time"
    )
    return history.distinct_revisions(edits).withColumns(
        {
            "revision_date": utc_date("edit_time"),
            "revision_year": utc_year("edit_time"),
            "epoch_ms": epoch_millis("edit_time"),
            "epoch_date": millis_to_date(epoch_millis("edit_time")),
        }
    )


def revisions_per_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report revision counts per year and flag the snapshot years."""
    report = audits.revisions_per_year(read_page_revisions(spark, data_dir))
    return publish_csv(
        report, resolve_output_folder(spark, "revisions_per_year", output)
    )


def revision_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, undated, hidden and late-arriving revisions per publication month."""
    return audits.audit_feed(read_page_revisions(spark, data_dir))


def latest_revision(spark: SparkSession, data_dir: str, year: int = 2010) -> DataFrame:
    """Return the latest revision of each page as of the end of ``year``."""
    edits = history.filter_dated_revisions(read_page_revisions(spark, data_dir)).select(
        "id", "title", "revision_id", "edit_time", "text"
    )
    return history.state_at_year_end(edits, year)


def yearly_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the year-end state of every page, partitioned by year, and read it back."""
    path = resolve_output_folder(spark, "yearly_snapshots", output)
    history_updates.write_page_states(read_page_revisions(spark, data_dir), path)
    return history_updates.read_page_states(spark, path)


def revision_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the incremental export into a revision table, bootstrapped from the feed if new."""
    table = history_updates.revision_table(
        spark, resolve_output_folder(spark, "revision_upsert", output)
    )
    if table.next_version() == 0:
        table.upsert(
            history.distinct_revisions(read_page_revisions(spark, data_dir)), version=0
        )
    changes = history_updates.merge_export(
        table, read_table(spark, data_dir, "history_updates")
    )
    return history_updates.with_actions(table.read(), changes, table.keys)


def snapshot_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the incremental export to the stored revisions and yearly page states.

    Both are bootstrapped from the feed if they do not exist yet.
    """
    output_dir = resolve_output_folder(spark, "snapshot_refresh", output)
    path = f"{output_dir}/states"
    table = history_updates.revision_table(spark, f"{output_dir}/revisions")
    if table.next_version() == 0:
        table.upsert(
            history.distinct_revisions(read_page_revisions(spark, data_dir)), version=0
        )
    if not Location(spark, f"{path}/_SUCCESS").exists():
        history_updates.write_page_states(table.read(), path)
    changes = history_updates.refresh_page_states(
        path, table, read_table(spark, data_dir, "history_updates")
    )
    states = history_updates.read_page_states(spark, path).drop("revision_date")
    return history_updates.with_actions(states, changes, history_updates.STATE_KEY)


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct link strings from the markup of every revision."""
    links = read_page_revisions(spark, data_dir).select(
        "revision_id", wiki_links("text").alias("links")
    )
    return (
        history.distinct_revisions(links)
        .select("revision_id", posexplode("links").alias("link_index", "linked_page"))
        .select("revision_id", "linked_page", "link_index")
    )


def link_markup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted and skipped link markup per year, broken down by skip reason."""
    return audits.audit_markup(
        repartition_if_small(read_page_revisions(spark, data_dir), "revision_id")
    )


def link_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed by each revision."""
    return edit_log.link_changes(read_page_revisions(spark, data_dir))


def revision_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed words in each revision."""
    return edit_log.word_diffs(read_page_revisions(spark, data_dir))


def link_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each current link label (anchor text) points to each target page."""
    return link_text.build_label_dictionary(read_page_revisions(spark, data_dir))


def identity_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that revert a page to the exact text of an earlier revision."""
    return edit_log.identity_reverts(read_page_revisions(spark, data_dir))


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each current redirect to its final target, flagging broken redirects and loops."""
    return redirects.resolve_redirects(read_page_revisions(spark, data_dir))


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent link targets by revision count across the full history."""
    return sketches.frequent_links(read_page_revisions(spark, data_dir))


def sql_revision_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text, extract links and convert timestamps using the registered SQL functions."""
    register_sql_functions(spark)
    revisions = history.distinct_revisions(
        repartition_if_small(read_page_revisions(spark, data_dir), "revision_id")
    )
    return spark.sql(REVISION_FUNCTIONS_QUERY, revisions=revisions)
