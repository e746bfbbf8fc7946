"""First pipeline job: build validated yearly snapshots with text features from an XML export."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linkstrata.functions.markup import wiki_links
from linkstrata.operators import audits, history
from linkstrata.operators.history import DEFAULT_YEARS, YearRange
from linkstrata.operators.text_features import (
    VOCABULARY_SIZE,
    fit_vocabulary,
    term_vectors,
    with_text_features,
)
from linkstrata.runtime.files import Location, resolve_save_mode
from linkstrata.runtime.scratch import materialize, materialize_measuring
from linkstrata.runtime.skew import repartition_if_small
from linkstrata.sources.dump import accepted_pages, parse_pages, rejected_pages
from linkstrata.sources.reports import read_by_year, write_by_year, write_csv

SNAPSHOT_SCHEMA = (
    "id long, title string, revision_id long, tokens array<string>, token_clean array<string>, "
    "term_counts map<string, int>, connected_pages array<string>, revision_date date, "
    "revision_year int"
)
OUTDATED_MARKER = "_OUTDATED"


class SnapshotBuild(NamedTuple):
    """Snapshot job result. ``snapshots`` is empty if ``duplicate_titles`` is nonzero."""

    snapshots: DataFrame
    duplicate_titles: int


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read stored snapshots, raising if a later run failed the title uniqueness check."""
    if Location(spark, f"{path}/{OUTDATED_MARKER}").exists():
        raise ValueError(f"{path} is outdated: the last run found duplicate titles")
    return spark.read.parquet(path)


def scan_export(
    records: DataFrame, output: str, mode: str = "errorifexists"
) -> DataFrame:
    """Parse all records once, writing rejected records to ``<output>/quarantine``."""
    parsed = materialize(parse_pages(repartition_if_small(records, "record_id")))
    rejected_pages(parsed).write.parquet(f"{output}/quarantine", mode)
    return parsed


def convert_export(
    records: DataFrame, output: str, overwrite: bool = False
) -> DataFrame:
    """Write revisions to ``<output>/revisions`` as Parquet so downstream jobs skip XML parsing."""
    spark = records.sparkSession
    mode = resolve_save_mode(spark, output, overwrite)
    revisions = (
        history.explode_revisions(accepted_pages(scan_export(records, output, mode)))
        .select("record_id", "revision_id", "id", "title", "timestamp", "text")
        .dropDuplicates(["record_id", "revision_id"])
    )
    revisions.write.parquet(f"{output}/revisions", mode)
    return spark.read.schema(revisions.schema).parquet(f"{output}/revisions")


def _with_limited_features(
    year_end_edits: DataFrame, stop_words: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Apply `with_text_features`, restricting ``term_counts`` to terms in the vocabulary."""
    join_keys = ["id", "title", "edit_year"]
    year_end_edits = materialize(year_end_edits)
    vectors = term_vectors(
        with_text_features(year_end_edits, stop_words),
        vocabulary,
        join_keys,
        entry="term",
    )
    features = with_text_features(year_end_edits.join(vectors, join_keys), stop_words)
    return features.drop("term_counts").withColumnRenamed("vector", "term_counts")


def run_snapshot_job(
    records: DataFrame,
    stop_words: Sequence[str],
    output: str,
    overwrite: bool = False,
    bounds: YearRange = DEFAULT_YEARS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> SnapshotBuild:
    """Build ``<output>/snapshots`` from ``(record_id, file_name, page_xml)`` records.

    Also writes ``quarantine``, ``duplicate_titles``, ``revisions_per_year`` and ``vocabulary``.
    Duplicate titles make links ambiguous, so if any are found the job reports them, marks existing
    snapshots as outdated and returns early. Only vocabulary fitting processes every revision's
    text. Features are larger than the text, so they are computed for year-end edits after their
    last shuffle.
    """
    spark = records.sparkSession
    mode = resolve_save_mode(spark, output, overwrite)
    empty_snapshots = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    pages = accepted_pages(scan_export(records, output, mode)).select(
        "id", "title", "revision"
    )

    duplicates, duplicate_count = materialize_measuring(
        audits.duplicate_titles(pages), count("*")
    )
    write_csv(duplicates, f"{output}/duplicate_titles", header=False, mode=mode)
    if duplicate_count:
        if Location(spark, f"{output}/snapshots").exists():
            Location(spark, f"{output}/snapshots/{OUTDATED_MARKER}").touch()
        return SnapshotBuild(empty_snapshots, duplicate_count)

    revisions = history.explode_revisions(pages)
    yearly_counts = materialize(audits.revisions_per_year(revisions, bounds))
    write_csv(
        yearly_counts.orderBy("revision_year"),
        f"{output}/revisions_per_year",
        mode=mode,
    )
    years = sorted(
        row.revision_year for row in yearly_counts.filter("is_snapshot_year").collect()
    )

    vocabulary = fit_vocabulary(
        with_text_features(revisions, stop_words), vocabulary_size
    )
    vocabulary.write.parquet(f"{output}/vocabulary", mode)
    vocabulary = spark.read.schema(vocabulary.schema).parquet(f"{output}/vocabulary")

    validity_intervals = history.with_successor_year(
        history.year_end_edits(history.filter_dated_revisions(revisions), bounds)
    )
    if vocabulary.count() == vocabulary_size:
        validity_intervals = _with_limited_features(
            validity_intervals, stop_words, vocabulary
        )
    else:
        validity_intervals = with_text_features(validity_intervals, stop_words)
    validity_intervals = validity_intervals.withColumn(
        "connected_pages", wiki_links("text")
    )
    snapshots = history.explode_active_years(validity_intervals, years).select(
        *empty_snapshots.columns
    )
    write_by_year(snapshots, f"{output}/snapshots", mode)
    return SnapshotBuild(
        read_by_year(spark, f"{output}/snapshots", empty_snapshots.schema), 0
    )
