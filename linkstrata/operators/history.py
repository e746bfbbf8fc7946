"""Build point-in-time page snapshots from the edit history."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    length,
    lit,
)

from linkstrata.functions.times import parse_edit_time, utc_date, utc_year
from linkstrata.runtime.ordering import first_per_group
from linkstrata.runtime.scratch import materialize


class YearRange(NamedTuple):
    """Inclusive range of years eligible for a snapshot."""

    first: int = 2000
    last: int = 2018


DEFAULT_YEARS = YearRange()


def explode_revisions(history: DataFrame) -> DataFrame:
    """Explode each page's ``revision`` array into one row per revision, keeping page columns."""
    page_columns = [name for name in history.columns if name != "revision"]
    return history.select(*page_columns, explode("revision").alias("entry")).select(
        *page_columns,
        col("entry.id").alias("revision_id"),
        col("entry.timestamp").alias("timestamp"),
        col("entry.text._value").alias("text"),
    )


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate by ``revision_id``. This shuffles, so shrink the text first where possible."""
    return revisions.dropDuplicates(["revision_id"])


def with_dedup_weights(revisions: DataFrame) -> DataFrame:
    """Give every row ``weight`` 1 and append an offsetting row for each duplicated revision.

    Weighted sums equal sums over `distinct_revisions`, but only duplicated texts are shuffled.
    """
    adjustments = revisions.groupBy("revision_id").agg((1 - count("*")).alias("weight"))
    duplicates = revisions.join(
        materialize(adjustments.filter("weight < 0")), "revision_id"
    )
    return revisions.withColumn("weight", lit(1)).unionByName(
        distinct_revisions(duplicates)
    )


def with_edit_time(revisions: DataFrame) -> DataFrame:
    """Add ``edit_time``, which is null where the raw ``timestamp`` is invalid."""
    return revisions.withColumn("edit_time", parse_edit_time("timestamp"))


def filter_dated_revisions(revisions: DataFrame) -> DataFrame:
    """Add ``edit_time`` and keep only revisions with a valid timestamp."""
    return with_edit_time(revisions).filter(col("edit_time").isNotNull())


def latest_edits(edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest edit per key, breaking same-second ties by highest ``revision_id``."""
    return first_per_group(edits, keys, desc("edit_time"), desc("revision_id"))


def state_at_year_end(edits: DataFrame, year: int) -> DataFrame:
    """Return the latest edit for each ``(id, title)`` as of the end of ``year``."""
    return latest_edits(edits.filter(utc_year("edit_time") <= year), ["id", "title"])


def snapshot_years(edits: DataFrame, bounds: YearRange = DEFAULT_YEARS) -> list[int]:
    """Return the years within ``bounds`` that have at least one edit, in ascending order."""
    years = edits.select(utc_year("edit_time").alias("year")).filter(
        col("year").between(*bounds)
    )
    return sorted(row.year for row in years.distinct().collect())


def year_end_edits(edits: DataFrame, bounds: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Return the last edit per ``(id, title, edit_year)``; only these can appear in a snapshot.

    Years before ``bounds`` are collapsed into one, so even heavily edited pages produce few rows.
    """
    edit_year = greatest(utc_year("edit_time"), lit(bounds.first - 1))
    eligible_edits = edits.withColumn("edit_year", edit_year).filter(
        col("edit_year") <= bounds.last
    )
    return latest_edits(eligible_edits, ["id", "title", "edit_year"])


def with_successor_year(yearly_edits: DataFrame) -> DataFrame:
    """Add ``superseded`` to `year_end_edits` rows: the next edit's year, or null if none."""
    year_window = Window.partitionBy("id", "title").orderBy("edit_year")
    return yearly_edits.withColumn("superseded", lead("edit_year").over(year_window))


def explode_active_years(intervals: DataFrame, years: Sequence[int]) -> DataFrame:
    """Explode each `with_successor_year` row across the ``years`` in which it is active."""

    def is_active(year: Column) -> Column:
        return (year >= col("edit_year")) & coalesce(
            year < col("superseded"), lit(True)
        )

    all_years = lit(list(years)).cast("array<int>")
    return (
        intervals.withColumn("revision_date", utc_date("edit_time"))
        .withColumn("revision_year", explode(F.filter(all_years, is_active)))
        .drop("superseded", "edit_year")
    )


def forward_fill_years(yearly_edits: DataFrame, years: Sequence[int]) -> DataFrame:
    """Forward-fill each `year_end_edits` row across ``years`` until it is superseded."""
    return explode_active_years(with_successor_year(yearly_edits), years)


def yearly_snapshots(edits: DataFrame, bounds: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Compute each page's state at the end of every snapshot year in a single pass."""
    return forward_fill_years(
        year_end_edits(edits, bounds), snapshot_years(edits, bounds)
    )


def edit_sizes(revisions: DataFrame) -> DataFrame:
    """Return edits with a valid timestamp, replacing the text with its length, ``text_chars``."""
    return filter_dated_revisions(revisions).select(
        "id", "title", "revision_id", "edit_time", length("text").alias("text_chars")
    )
