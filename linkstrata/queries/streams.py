"""Queries that backfill a streaming job from a full table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from linkstrata.runtime.scratch import resolve_output_folder
from linkstrata.sources.tables import read_page_revisions, read_stop_words, read_table
from linkstrata.streaming.activity import DailyEdits, EditBursts
from linkstrata.streaming.ingest import DumpIngest, RevisionIngest
from linkstrata.streaming.page_state import (
    BacklinkCounts,
    CurrentPages,
    YearlySnapshots,
)


def stream_dump_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest XML records as they arrive and count them per export file."""
    job = DumpIngest(spark, resolve_output_folder(spark, "stream_dump_files", output))
    return job.backfill(read_table(spark, data_dir, "dump_pages"))


def stream_revision_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each revision exactly once, either extracting its features or quarantining it."""
    output_dir = resolve_output_folder(spark, "stream_revision_ingest", output)
    job = RevisionIngest(spark, output_dir, read_stop_words(spark, data_dir))
    return job.backfill(read_page_revisions(spark, data_dir))


def stream_current_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current state of each page from the revision stream."""
    job = CurrentPages(
        spark, resolve_output_folder(spark, "stream_current_pages", output)
    )
    return job.backfill(read_page_revisions(spark, data_dir))


def stream_yearly_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain yearly snapshots from the revision stream, applying late data to closed years."""
    job = YearlySnapshots(
        spark, resolve_output_folder(spark, "stream_yearly_snapshots", output)
    )
    return job.backfill(read_page_revisions(spark, data_dir))


def stream_daily_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count edits and distinct edited pages per day from the revision stream."""
    job = DailyEdits(spark, resolve_output_folder(spark, "stream_daily_edits", output))
    return job.backfill(read_page_revisions(spark, data_dir))


def stream_edit_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of rapid edits per page in the revision stream."""
    job = EditBursts(spark, resolve_output_folder(spark, "stream_edit_bursts", output))
    return job.backfill(read_page_revisions(spark, data_dir))


def stream_backlink_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running count of the pages that link to each target name."""
    job = BacklinkCounts(
        spark, resolve_output_folder(spark, "stream_backlink_counts", output)
    )
    return job.backfill(read_page_revisions(spark, data_dir))
