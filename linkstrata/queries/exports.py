"""Queries over XML and nested history exports, including the end-to-end snapshot and graph jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, lit, size

from linkstrata.operators import audits
from linkstrata.operators.history import explode_revisions
from linkstrata.operators.text_features import with_token_totals
from linkstrata.plans.authorship_job import run_authorship_job
from linkstrata.plans.export_job import read_exported_revisions, write_export
from linkstrata.plans.graph_job import RANKING_SCHEMA, run_both_jobs
from linkstrata.plans.snapshot_job import convert_export, run_snapshot_job, scan_export
from linkstrata.runtime.scratch import resolve_output_folder
from linkstrata.runtime.skew import repartition_if_small
from linkstrata.sources.dump import accepted_pages, parse_pages
from linkstrata.sources.reports import publish_csv
from linkstrata.sources.tables import read_page_revisions, read_stop_words, read_table


def xml_page_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the parse status of each page record and quarantine rejected records."""
    records = read_table(spark, data_dir, "dump_pages")
    parsed = scan_export(records, resolve_output_folder(spark, "xml_page_scan", output))
    return parsed.select(
        "record_id",
        "status",
        "id",
        "title",
        array_size("revision.id").alias("revision_count"),
    )


def dump_to_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the XML export into a flat Parquet table of revisions."""
    records = read_table(spark, data_dir, "dump_pages")
    return convert_export(
        records, resolve_output_folder(spark, "dump_to_revisions", output)
    )


def revisions_to_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page revisions as XML export files and read them back."""
    output_dir = resolve_output_folder(spark, "revisions_to_dump", output)
    return read_exported_revisions(
        spark, write_export(read_page_revisions(spark, data_dir), output_dir)
    )


def text_authorship(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the words in each page's current text attributed to each contributor."""
    return run_authorship_job(
        read_table(spark, data_dir, "dump_pages"),
        read_stop_words(spark, data_dir),
        resolve_output_folder(spark, "text_authorship", output),
    )


def revision_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested page histories into one row per revision."""
    return explode_revisions(read_table(spark, data_dir, "history_updates"))


def duplicate_titles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report titles that appear in multiple page rows, ignoring case."""
    duplicates = audits.duplicate_titles(read_table(spark, data_dir, "history_updates"))
    return publish_csv(
        duplicates,
        resolve_output_folder(spark, "duplicate_titles", output),
        header=False,
    )


def unique_title_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export passes the title uniqueness check required to build snapshots."""

    def check_source(source: str, pages: DataFrame) -> DataFrame:
        return audits.check_title_uniqueness(pages).select(
            lit(source).alias("source"), "*"
        )

    records = repartition_if_small(
        read_table(spark, data_dir, "dump_pages"), "record_id"
    )
    nested_pages = read_table(spark, data_dir, "history_updates")
    valid_pages = accepted_pages(parse_pages(records))
    return check_source("dump_pages", valid_pages).union(
        check_source("history_updates", nested_pages)
    )


def build_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the snapshot job on the XML export and summarise each output row."""
    build = run_snapshot_job(
        read_table(spark, data_dir, "dump_pages"),
        read_stop_words(spark, data_dir),
        resolve_output_folder(spark, "build_snapshots", output),
    )
    return with_token_totals(build.snapshots).select(
        "id",
        "title",
        "revision_year",
        "revision_id",
        "revision_date",
        "token_count",
        "clean_count",
        size("term_counts").alias("vector_terms"),
        array_join("connected_pages", "|").alias("links"),
    )


def dump_to_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the snapshot and graph jobs on raw XML; return yearly page ranks and link similarity."""
    _, graph = run_both_jobs(
        read_table(spark, data_dir, "dump_pages"),
        read_stop_words(spark, data_dir),
        resolve_output_folder(spark, "dump_to_rankings", output),
    )
    return graph.rankings() if graph else spark.createDataFrame([], RANKING_SCHEMA)
